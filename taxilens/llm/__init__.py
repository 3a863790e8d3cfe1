"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Ship the code of these modules with each task, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
