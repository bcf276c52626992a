"""Spark-native analytics over news click logs.

The library turns raw article catalogs, impression logs, entity-vector files, a
feature store, a telemetry feed and a model registry into bronze, silver and gold
tables, statistics, features, rankings and evaluations.  Everything is expressed
with the DataFrame API so that Catalyst and AQE plan the work for a cluster.

Layout:
    functions/  column expressions (parsers, text measures, vector math, word lists)
    sources/    explicit-schema readers of the input tables and raw files
    operators/  DataFrame -> DataFrame building blocks
    plans/      one job per published result, each taking (spark, data_dir)
    streaming/  Structured Streaming jobs over the telemetry feed and impression logs
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Python code that runs inside Spark tasks (Arrow batch functions, pandas UDFs) is
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
