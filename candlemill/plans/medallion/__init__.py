"""Queries that run several pipeline stages together."""
