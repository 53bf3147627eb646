"""Text and embedding operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` binds them to a
folder of tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with their helpers, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
