"""NumPy kernels that each Spark task runs on its local block of data."""
