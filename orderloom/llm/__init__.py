"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
They all follow these conventions, and each documents any additional behavior:

- Null text is treated as an empty string, and text is never truncated.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct
  documents, ordered by a hash of the text.
- Columns that an operator does not mention pass through unchanged. Output columns overwrite input
  columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
