"""Structured Streaming jobs over the live feed. Each keeps an output table up to date."""
