"""Build listing datasets and market metrics from rental search pages with Apache Spark.

Each layer depends only on the layers listed before it:

* ``functions`` builds row-level expressions that parse card text, URLs and dates.
* ``sources`` reads the input tables and writes datasets, snapshots and reports.
* ``operators`` provides DataFrame transformations.
* ``plans`` and ``streaming`` define the jobs, each called as ``job(spark, tables_dir)``.
* ``llm`` (optional) prepares text corpora for language model training.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
