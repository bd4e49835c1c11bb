"""Corpus preparation for language-model training: dedup, filters, mixing, archives and tokens.

Every operator takes a DataFrame of documents and returns a DataFrame.  The
functions in :mod:`chunkwise.llm.queries` apply them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
