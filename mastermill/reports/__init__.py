"""Read-only audits and reports for data stewards."""
