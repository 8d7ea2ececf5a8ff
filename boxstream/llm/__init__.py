"""Operators that turn raw documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the jobs that run them, so Python workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
