"""Structured Streaming load jobs and feed monitors."""
