"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need its dependencies installed, but not the library itself.

Document operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
Each operator's docstring describes how it handles nulls, duplicates, ties and empty input.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
