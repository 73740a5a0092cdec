"""Build incident tables from the public posts of emergency dispatch accounts, using Spark."""

__version__ = "0.1.0"
