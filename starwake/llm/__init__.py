"""Operators that prepare a text corpus for training language models.

The package builds on the general helpers of ``starwake``, and nothing else in ``starwake`` depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
