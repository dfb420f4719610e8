"""Text corpus preparation for language model training: archives, extraction, filtering, mixing and tokenization.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
