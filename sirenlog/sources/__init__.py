"""Data sources and sinks for any file system that Spark supports."""
