"""Batch jobs that each execute plans and publish the result in a single commit."""
