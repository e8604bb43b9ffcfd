"""Read, clean, mix and encode text and vectors for language model training.

Nothing else in the library depends on this package. See ``jobs`` for the entry points.
"""

import sys

from pyspark import cloudpickle

# Pickle the package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
