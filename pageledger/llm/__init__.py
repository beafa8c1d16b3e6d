"""Prepare language model training data from crawled pages, documents and conversations.

This package requires the ``llm`` extra and is not imported by the rest of the library. A *document* is a row with
``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated. Invalid UTF-8 does not raise errors.
- Empty input produces an empty result with the usual schema.
- ``with_...`` functions return every input row, including duplicates, with result columns added. Input
  columns with the same name as a result column are replaced; all others pass through, regardless of name.
- ``drop_...`` functions return a subset of the input rows with exactly the input's columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
