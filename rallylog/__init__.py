"""Batch and streaming analytics over event logs entered by courtside tennis scorers."""

__version__ = "0.1.0"
