"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Null text is always treated as an empty string.
Operators that add a column overwrite any column of the same name and preserve the others. The remaining
operators read only the columns they specify, so extra columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
