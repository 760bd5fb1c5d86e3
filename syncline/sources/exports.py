"""Readers for per-server user table exports. The exported data has no column identifying the server."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.sources.listings import USER_FIELDS


def read_export(spark: SparkSession, path: str, origin: str) -> DataFrame:
    """Read one server's Parquet export and add an ``origin`` column."""
    return (
        spark.read.schema(USER_FIELDS).parquet(path).withColumn("origin", F.lit(origin))
    )


def read_export_folders(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Read all exports in one scan, taking ``origin`` from the ``origin=NAME`` partition folders.

    If names are not path-safe, all folders may instead use ``origin_hex=`` with the hex-encoded name.
    """
    users = spark.read.schema(
        f"{USER_FIELDS}, origin string, origin_hex string"
    ).parquet(exports_dir)
    origin = F.coalesce(F.unhex("origin_hex").cast("string"), "origin", F.lit(""))
    return users.withColumn("origin", origin).drop("origin_hex")
