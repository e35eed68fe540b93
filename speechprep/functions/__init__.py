"""Column expressions, plus small NumPy kernels for operations with no Spark built-in."""
