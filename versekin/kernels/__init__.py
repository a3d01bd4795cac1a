"""NumPy kernels that operate on bounded batches of rows within a Spark task."""
