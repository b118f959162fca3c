"""Offline evaluation of recommendation lists."""
