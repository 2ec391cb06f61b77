"""Workforce analytics on Spark.

Typed ingest of HR tables, their join and four workforce reports, change-feed
application, feature preparation, data-parallel training and batch or streaming
scoring of a small attrition network, and its training history as tables.

Every function takes and returns DataFrames (or writes tables) and leaves the
SparkSession to the caller. Functions that run inside tasks travel to the
executors with their code, so a cluster needs no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
