"""Operators that prepare text, page, chat and embedding tables for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job that uses them, so that
# a cluster need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
