"""Column expressions, and the small NumPy kernels that operators call inside tasks."""
