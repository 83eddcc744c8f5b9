"""Readers and writers for landing folders, JSON, CSV, versioned tables and databases."""
