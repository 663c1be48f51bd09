"""Operators that turn a raw text corpus into training data for language models.

All operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. They
read no other columns unless documented, so extra columns may have any name. See this package's
``README.md``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
