"""NumPy kernels that process a single image or mini-batch inside a Spark task."""
