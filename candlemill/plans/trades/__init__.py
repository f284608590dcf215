"""Trade-level analytics."""
