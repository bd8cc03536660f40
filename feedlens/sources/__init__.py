"""Data sources: stored tables, landed pages and remote feeds."""
