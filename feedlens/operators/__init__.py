"""Reusable DataFrame operators. Jobs apply them to specific tables and columns."""
