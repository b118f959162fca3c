"""Data contracts and profiling for source tables."""
