"""Data quality queries for Silver."""
