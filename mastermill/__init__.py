"""Load nested product master data into flat, keyed tables with Spark."""

__version__ = "0.1.0"
