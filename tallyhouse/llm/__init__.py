"""Operators that turn a table of documents into training data for language models.

All operators follow these conventions:

- ``docs`` is a DataFrame with a ``text`` column and, where needed, a ``doc_id``. Both may contain duplicates or
  nulls. Null text is treated as empty, and texts are never truncated.
- Other columns pass through unchanged, except that an output column replaces an input column of the same name.
- Empty input produces an empty DataFrame with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
