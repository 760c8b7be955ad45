"""Operators that prepare a text corpus for training: filters, scans, deduplication, mixing and sharding.

Every operator returns its input rows with result columns added. An input column with the same name as a result
column is overwritten; all others pass through regardless of name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
