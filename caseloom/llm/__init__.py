"""Operators that prepare text for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only the
columns they specify. Extra columns never affect results, regardless of name, and filters pass them through.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
