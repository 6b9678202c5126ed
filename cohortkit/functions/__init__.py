"""Column expressions for claims data, using only built-in Spark functions."""
