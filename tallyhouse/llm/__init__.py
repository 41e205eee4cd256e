"""Operators that turn a raw text corpus into training data for language models.

Documents have the columns ``doc_id`` (long) and ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task: executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
