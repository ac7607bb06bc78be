"""Batch jobs. Each takes a session and a source and returns a DataFrame."""
