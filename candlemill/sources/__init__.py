"""Data sources and sinks: archives, Bronze topics, versioned tables and scratch space."""
