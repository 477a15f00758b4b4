"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

Each operator takes a DataFrame and reads only the columns listed in its docstring. When an operator adds
columns to its input, they overwrite existing columns of the same name and all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
