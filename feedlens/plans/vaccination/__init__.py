"""Vaccination jobs that use readings deduplicated by location and date."""
