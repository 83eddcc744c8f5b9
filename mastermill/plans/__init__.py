"""Pipeline transformations from documents to target rows. This package performs no writes."""
