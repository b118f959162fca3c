"""Experiment tracking for training runs and the model version registry."""
