"""Structured Streaming versions of the workloads: results kept current as input files arrive.

Every stream keeps its progress in a checkpoint folder, and every micro-batch writes its
output to a location named by the batch id, overwriting it, so a batch replayed after a
restart replaces its own output instead of adding to it.
"""
