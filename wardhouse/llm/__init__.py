"""Operators that turn a raw text corpus into training data for language models.

They take document DataFrames with an integer `doc_id` and a `text` column, plus `source` or `lang`
where needed. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
