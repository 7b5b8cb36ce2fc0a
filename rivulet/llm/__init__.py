"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`rivulet.llm.queries`
applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
