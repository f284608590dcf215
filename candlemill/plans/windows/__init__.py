"""Windowed streaming queries on Silver."""
