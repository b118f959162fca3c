"""Kernels that run on a single batch or shard. Spark handles partitioning, shuffles and merging."""
