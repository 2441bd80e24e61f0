"""Text corpus preprocessing for language-model training.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Unless
documented otherwise, other columns pass through, and an output column overwrites any input column
of the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
