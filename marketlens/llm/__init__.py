"""Preparing text, page and vector tables for language-model training.

Each module holds one operator as functions over DataFrames; ``queries`` runs
them over a folder of Parquet tables.  Functions of this package that run in
Python workers travel with the job, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
