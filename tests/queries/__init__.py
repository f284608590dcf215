"""Test every built-in query on the recorded, edge-case and empty archives."""
