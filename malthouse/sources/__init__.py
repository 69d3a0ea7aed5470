"""Data sources: stored tables and the paginated listing API."""
