"""Chronic-disease jobs: table maintenance, state comparisons and models."""
