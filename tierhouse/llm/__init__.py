"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Other columns pass through unchanged, but are overwritten by output columns of the same name.
- Duplicate rows are preserved and produce identical results; a null `doc_id` is passed through.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
