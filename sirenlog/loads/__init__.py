"""Jobs that export curated data or update stored tables."""
