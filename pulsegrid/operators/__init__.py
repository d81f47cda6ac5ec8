"""DataFrame -> DataFrame building blocks for monitoring series."""
