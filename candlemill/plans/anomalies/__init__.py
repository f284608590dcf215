"""Queries that use the anomaly detector."""
