"""Operators that prepare text corpora for training language models.

A document DataFrame has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* Each input row produces one output row with all its columns. Operator output columns overwrite
  input columns of the same name. Empty input produces empty output.
* Null text is treated as an empty string, but stays null wherever text is returned.
* When IDs are compared, rows with the same ID are treated as one document, and rows with a null ID
  are treated as one document that sorts last.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
