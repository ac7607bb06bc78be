"""Column expressions: everything that can be worked out from a single row."""
