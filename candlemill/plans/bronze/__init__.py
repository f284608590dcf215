"""Queries on the Bronze topic."""
