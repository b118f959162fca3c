"""Descriptive statistics for clickstream, catalogue and price data."""
