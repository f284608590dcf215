"""Queries on the raw feed."""
