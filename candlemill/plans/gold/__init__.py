"""Queries on the version history and data quality of Gold."""
