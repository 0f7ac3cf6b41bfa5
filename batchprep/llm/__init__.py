"""Operators for preparing language-model training data.

Each module holds one operator as a function over DataFrames: quality
classification, deduplication, decontamination, personal data, toxicity,
language-model scoring, mixing, chat formatting and vector search.
``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with each job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
