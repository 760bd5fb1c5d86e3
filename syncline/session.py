"""Spark session setup for the CLI."""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Polled content is repetitive and compresses about 20x in Parquet, so input splits are sized for
# the uncompressed data. Adaptive query execution selects join strategies and handles skewed join keys.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Static settings, read at Spark startup. Jobs build many small plans, so cache generated code
# and avoid the overhead of recording the Python call site of every expression.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, unless overridden by the cluster or ``options``."""
    builder = SparkSession.builder.appName("syncline").config(
        map={**STARTUP_SETTINGS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
