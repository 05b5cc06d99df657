"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with at least ``doc_id`` (long) and ``text``. They share
these conventions:

* A *word* is a run of characters other than the space and U+0009 to U+000D.
* Columns that an operator does not reference pass through unchanged. An output column overwrites
  an input column of the same name.
* Text is never truncated, so a task's memory usage scales with its longest document.
* Intermediate tables are written to the shared ``spark.checkpoint.dir`` and survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
