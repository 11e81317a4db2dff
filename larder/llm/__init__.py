"""Text corpus preprocessing for language model training. See README.md in this folder.

Operators take DataFrames with conventional column names (`doc_id` and `text` for documents) and
ignore or pass through any other column. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
