"""Clickstream anomaly analytics on Spark, from event ingestion to the analyst review queue.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` handles external I/O, ``jobs`` and ``streaming`` maintain the ``Lakehouse`` tables,
and ``plans`` combines them into named queries over a directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
