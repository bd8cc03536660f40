"""Monitoring jobs for loads and the warehouse."""
