"""Operators that prepare text for language-model training.

Functions that run on executors are pickled by value, so executors need only
PySpark, numpy, pandas, pyarrow and tokenizers, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
