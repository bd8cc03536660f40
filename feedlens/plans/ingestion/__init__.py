"""Ingest remote feeds into typed, audited tables."""
