"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or lines.
``jobs`` applies them to landed tables. Functions that run inside Spark tasks
are shipped by value, so workers need the third-party packages but not this
library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
