"""Structured Streaming jobs that update tables incrementally as files land.

Posts can arrive weeks late and must still be counted, so no job drops rows behind a watermark
unless configured to. Every job can be stopped at any point and restarted from its checkpoint
directory.
"""
