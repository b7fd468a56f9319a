"""Prepare text corpora for training language models: filter, deduplicate, score and tokenize.

Unless documented otherwise, every operator takes a DataFrame with an integer `doc_id` and a string `text`.
All operators follow these rules:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Extra columns are ignored regardless of their names. Filters pass them through unchanged.
- Duplicate rows count as one document and all get the same result. Rows with the same id but different
  text, or with a null id, are separate documents and sort last where order matters.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
