"""Executor-side kernels that process one bounded batch, block, shard or tile at a time."""
