"""Column expressions, and the small NumPy kernels that run inside Arrow tasks."""
