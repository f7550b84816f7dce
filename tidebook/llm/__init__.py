"""Operators that turn a raw text corpus into training data for language models.

They accept any DataFrame with an integer `doc_id` and a `text` column. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
