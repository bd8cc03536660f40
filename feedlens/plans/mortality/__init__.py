"""Mortality jobs that deduplicate reloaded and revised records to avoid double counting."""
