"""Reusable DataFrame -> DataFrame steps of the migration jobs."""
