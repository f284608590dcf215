"""Text corpus preprocessing for language model training: filtering, deduplication, tokenisation and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text``, and handle edge cases consistently:

* ``doc_id`` is the document key. Rows with a null key are dropped, and rows that share a key are deduplicated,
  keeping the lexicographically greatest text (see :func:`candlemill.llm.corpus.deduplicate_by_key`).
* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Operators read only the columns they require, so extra input columns cannot cause name collisions.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
