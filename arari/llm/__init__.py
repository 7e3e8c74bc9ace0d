"""Operators for preparing text corpora: tokenising, de-duplication, filtering, mixing, sharding and archives.

Functions of this package travel to the executors by value, so workers need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
