"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.

An operator's result may be backed by an intermediate table in the session's shared directory.
Operators that accept ``keep`` use it to materialize that table, so the caller can clean it up later.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
