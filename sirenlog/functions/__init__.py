"""Column expressions for parsing individual posts, using only Spark built-in functions."""
