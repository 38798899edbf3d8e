"""Column expressions: each takes columns and returns a column built from Spark's built-in functions."""
