"""Column and join helpers built from Spark's built-in functions."""
