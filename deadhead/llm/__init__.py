"""Operators that prepare a text corpus for language model training. See README.md in this directory for a list."""

import sys

from pyspark import cloudpickle

# Serialize helpers by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
