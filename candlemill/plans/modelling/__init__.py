"""Queries that fit other models."""
