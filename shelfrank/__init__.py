"""Spark jobs for recommendation analytics on e-commerce clickstream data."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
