"""Readers for the shop's source data and storage for job outputs."""
