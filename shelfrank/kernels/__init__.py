"""Numerical kernels that a task runs on a single bounded-size block of rows.

Spark builds, shuffles and combines the blocks; see `operators.blocks`. These modules import only
NumPy and Arrow and are serialized with each task, so executors don't need this library installed.
"""
