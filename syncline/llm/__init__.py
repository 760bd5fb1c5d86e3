"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` columns,
treats null text as empty, and returns one row per input row.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
