"""Operators that turn a crawled text corpus into training data: filters, de-duplication, scoring and packing.

Functions of this package travel to the executors with the job, so the package
need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
