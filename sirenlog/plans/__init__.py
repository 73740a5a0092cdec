"""Core pipeline jobs (ingest, normalise, curate and report) and their supplementary tables."""
