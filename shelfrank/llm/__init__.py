"""Operators that turn raw documents into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is
treated as empty, and an empty input produces an empty result. Columns added by an operator
overwrite input columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
