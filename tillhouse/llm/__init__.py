"""Operators that turn a text corpus into training data for language models.

All operators follow the same contract. Null text is treated as an empty string. Each input row, including
duplicates, yields one output row with the input columns followed by the operator's own. An input column with the same
name as an output column is overwritten; no other names are reserved. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
