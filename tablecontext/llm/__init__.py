"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. It is pickled by value, so executors need
NumPy, PyArrow, xxhash and the tokenizer libraries, but no copy of the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
