"""Models for missing-value imputation and outlier detection in master data."""
