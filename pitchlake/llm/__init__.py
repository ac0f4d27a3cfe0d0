"""Operators that prepare a text corpus for training language models.

They take a DataFrame with a bigint ``doc_id`` and a string ``text``, and ignore other columns unless documented.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks need by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
