"""Serving queries for dashboards."""
