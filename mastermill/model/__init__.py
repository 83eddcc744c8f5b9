"""Document, staging and target schemas, and market configuration."""
