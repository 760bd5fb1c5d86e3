"""Keyed tables stored as plain Parquet, partitioned by hash bucket.

Each bucket folder contains exactly that bucket's current rows. Changes are joined with the affected
buckets, which are then rewritten (copy-on-write); other buckets are neither read nor written.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.times import HOUR, to_whole_units
from syncline.sources.folders import (
    COMMIT_MARKER,
    MARK_COMMITS_OPTION,
    Version,
    find_paths,
    is_local,
    make_folder,
    make_marker,
)
from syncline.sources.schemas import TableSpec

BUCKETS_SETTING = "spark.syncline.buckets"
BUCKET = "bucket"


def resolve_bucket_count(
    spark: SparkSession, spec: TableSpec, versions: list[Version]
) -> int:
    """Return the bucket count. Precedence: table setting, global setting, existing count, task parallelism."""
    setting = spark.conf.get(f"{BUCKETS_SETTING}.{spec.name}", None) or spark.conf.get(
        BUCKETS_SETTING, None
    )
    tasks = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = int(setting or (versions and versions[-1].n_buckets) or tasks)
    if n_buckets < 1:
        raise ValueError(f"{BUCKETS_SETTING} must be positive")
    return n_buckets


def bucket_id(spec: TableSpec, n_buckets: int) -> Column:
    """Return a row's bucket ID. The hash matches Spark's hash partitioning, so clustered tables avoid a shuffle."""
    bucket_key = (
        to_whole_units(F.unix_micros(spec.time), HOUR)
        if spec.time
        else F.hash(*spec.lookup_columns)
    )
    return F.pmod(F.coalesce(bucket_key, F.lit(0)), F.lit(n_buckets)).alias(BUCKET)


def find_affected_buckets(rows: DataFrame, spec: TableSpec, n_buckets: int) -> set[int]:
    """Return the distinct bucket IDs of ``rows``. Collects at most ``n_buckets`` values to the driver."""
    return {
        bucket
        for (bucket,) in rows.select(bucket_id(spec, n_buckets)).distinct().collect()
    }


def current_bucket_folders(
    spark: SparkSession, versions: list[Version]
) -> dict[int, str]:
    """Map each bucket ID to its folder in the latest version that wrote it."""
    folders = {}
    for version in reversed(versions):
        for bucket, folder in _get_bucket_folders(spark, version.path).items():
            folders.setdefault(bucket, folder)
        if version.is_whole:
            break
    return folders


def read_buckets(
    spark: SparkSession,
    spec: TableSpec,
    versions: list[Version],
    buckets: Collection[int] | None = None,
) -> DataFrame:
    """Read the current rows of ``buckets`` (default: all). Files in other buckets are not listed or opened."""
    bucket_folders = current_bucket_folders(spark, versions)
    folders = [
        path
        for bucket, path in bucket_folders.items()
        if buckets is None or bucket in buckets
    ]
    if not (spec.is_clustered and folders):
        return spark.read.schema(spec.schema).parquet(*folders)
    table_dir = versions[-1].path.rpartition("/")[0]
    pattern = (
        table_dir
        + "/{"
        + ",".join(path.removeprefix(f"{table_dir}/") for path in folders)
        + "}"
    )
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    keys = ", ".join(spec.keys)
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({spec.schema}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {versions[-1].n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def cluster(rows: DataFrame, spec: TableSpec, n_buckets: int) -> DataFrame:
    """Repartition by key if the table is clustered, so that each bucket is joined and written in one task."""
    return rows.repartition(n_buckets, *spec.keys) if spec.is_clustered else rows


def merge_changes(
    stored: DataFrame, changes: DataFrame, removed: Column, spec: TableSpec
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, deleting the keys whose change matches ``removed``.

    Clustered tables use a single full outer join, which does not shuffle rows already partitioned by bucket.
    """
    keys = list(spec.keys)
    if not spec.is_clustered:
        return (
            changes.filter(~removed)
            .select(spec.columns)
            .unionByName(stored.join(changes, keys, "left_anti"))
        )
    value_columns = [name for name in spec.columns if name not in keys]
    change = F.col("change")
    incoming = changes.select(
        *keys, F.struct(*value_columns, removed.alias("_goes")).alias("change")
    )
    joined = stored.join(incoming, keys, "full").filter(
        ~change["_goes"].eqNullSafe(True)
    )
    merged_columns = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in value_columns
    }
    return joined.withColumns(merged_columns).select(spec.columns)


def write_buckets(
    rows: DataFrame,
    spec: TableSpec,
    version: Version,
    rewritten: Collection[int] | None,
) -> None:
    """Write and commit a version with all rows of the ``rewritten`` buckets, or of the full table if None.

    ``rows`` should be partitioned as by :func:`cluster`. A rewritten bucket with no rows gets an empty folder.
    """
    spark = rows.sparkSession
    bucketed = rows.select(*spec.columns, bucket_id(spec, version.n_buckets))
    options = {MARK_COMMITS_OPTION: "false", "path": version.path}
    has_rows = rewritten is None or len(rewritten) > 0
    if has_rows and spec.is_clustered:
        writer = (
            bucketed.write.partitionBy(BUCKET)
            .bucketBy(version.n_buckets, *spec.keys)
            .sortBy(*spec.keys)
        )
        with _temporary_table_name(spark) as name:
            writer.options(**options).saveAsTable(name, "parquet")
    elif has_rows:
        # Rebalance so that multiple tasks can write a bucket skewed by a hot key.
        rebalanced = bucketed.hint("rebalance", BUCKET).sortWithinPartitions(
            BUCKET, *spec.lookup_columns
        )
        rebalanced.write.partitionBy(BUCKET).options(**options).save(format="parquet")
    for bucket in set(rewritten or ()) - set(_list_buckets(spark, version.path)):
        make_folder(spark, f"{version.path}/{BUCKET}={bucket}")
    make_marker(spark, f"{version.path}/{COMMIT_MARKER}")


@lru_cache(maxsize=2**16)
def _get_bucket_folders(spark: SparkSession, version_path: str) -> dict[int, str]:
    """Map a version's bucket IDs to folders. Safe to cache because a committed version never gains buckets."""
    return {
        bucket: f"{version_path}/{BUCKET}={bucket}"
        for bucket in _list_buckets(spark, version_path)
    }


def _list_buckets(spark: SparkSession, version_path: str) -> list[int]:
    return [
        int(folder.rpartition("=")[2])
        for folder in find_paths(spark, f"{version_path}/{BUCKET}=*")
    ]


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit without deleting its files.

    Spark only tracks bucketing metadata for catalog tables.
    """
    name = f"syncline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
