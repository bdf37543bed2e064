"""Operators for preparing large text corpora: near duplicates, packing, search, scoring, archives."""

import sys

from pyspark import cloudpickle

# Worker functions travel with their job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
