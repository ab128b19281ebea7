"""Operators that turn raw documents and embeddings into training data.

Each module holds one operator with its own interface and a query function of
(spark, tables_dir) that applies it to a folder of Parquet tables. Nothing else
in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Ship the package's code with the tasks that call it, so executors need only
# pyspark, pyarrow, numpy and xxhash installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
