"""Batch jobs that read tables, apply operators, and write tables or serve requests."""
