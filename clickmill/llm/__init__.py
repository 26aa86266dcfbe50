"""Prepare a text corpus for language model training: filtering, deduplication, redaction and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
