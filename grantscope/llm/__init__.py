"""Prepare a text corpus for training language models: filter, deduplicate, redact, tokenize and pack it.

Operators take a DataFrame of documents with an integer `doc_id` and a `text`. Null text is treated as
empty, text is never truncated, and empty input produces empty output. Other columns never affect a
result, regardless of their names: reports omit them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
