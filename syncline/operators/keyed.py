"""Skew-tolerant lookup joins and latest-row-per-key selection."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hot keys are detected by sampling. A key below the minimum row count fits in one task, regardless of its share.
SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 2_000
# Salt buckets hash to arbitrary tasks, so keep each well below the average task size.
SALTS_PER_TASK = 8

_KEY_HASH = "_key_hash"
_SALT = "_piece"

# Narrow columns that identify a row, used where present.
_ROW_ID_COLUMNS = ("origin", "username", "request_id", "fetch_id")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which must have one row per key.

    Adaptive query execution (AQE) splits a skewed partition, or broadcasts a side found to be small at
    runtime, only if both sides come directly from a shuffle. A table just grouped by the join key
    would not. Adding the key hash to the join keys forces a shuffle on each side, and lets the
    sort compare numbers instead of URLs with a common prefix. Rows with a null key never match,
    so they are distributed by their row id columns.
    """
    key_hash = F.xxhash64(*keys)
    return _join_by_hash(
        df, key_hash, lookup_df.withColumn(_KEY_HASH, key_hash), keys, how
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup` that salts hot keys instead of relying on AQE skew handling.

    Each hot key gets salt buckets in proportion to its row count, and its ``lookup_df`` row is replicated
    to each bucket. No other rows are replicated. The salt is derived from the row's values, so task retries
    are deterministic. Duplicate rows get the same salt and should be dropped or aggregated first.

    Hot keys are detected eagerly, in ``probe`` if given: a cheaper DataFrame with a similar key distribution.
    Detection only affects performance, and is skipped if either side is small enough to broadcast.
    """
    salt_counts = (
        {}
        if is_broadcastable(lookup_df)
        else _compute_salt_counts(df if probe is None else probe, keys)
    )
    if not salt_counts:
        return lookup(df, lookup_df, keys, how)
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(list(salt_counts))
    n_salts = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )[key_hash]
    hashable_cols = (f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype)
    row_salt = F.when(is_hot, F.pmod(F.hash(*hashable_cols), n_salts))
    replicated = lookup_df.withColumn(
        _SALT, F.explode_outer(F.when(is_hot, F.sequence(F.lit(0), n_salts - 1)))
    )
    salted = replicated.withColumn(_KEY_HASH, F.xxhash64(*keys, _SALT)).drop(_SALT)
    return _join_by_hash(df, F.xxhash64(*keys, row_salt), salted, keys, how)


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``lookup_df``, which must have one row per key.

    Uses :func:`salted_lookup` if ``probe`` is given.
    """
    flags = lookup_df.select(*keys, F.lit(True).alias(flag_col))
    joined = (
        lookup(df, flags, keys)
        if probe is None
        else salted_lookup(df, flags, keys, probe=probe)
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Uses an aggregate rather than a window, so each map task shuffles only one row per key.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.max_by(values, F.struct(*order)).alias("_newest")
    )
    return latest.select(
        *(name if name in keys else f"_newest.{name}" for name in df.columns)
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys. A join repartitions them to match its other side, never the reverse."""
    return df.select(F.xxhash64(*keys), *keys).dropna().distinct().select(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], n_tasks: int, fraction: float, min_rows: int
) -> dict[int, float]:
    """Return sample-based row count estimates, by key hash, for keys that exceed the average rows per task.

    Fewer than ``n_tasks`` keys can qualify, which bounds the data collected to the driver.
    """
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    counts = sample.rollup("key").agg((F.count("*") / fraction).alias("n_rows"))
    top_counts = dict(
        counts.filter(F.col("n_rows") >= min_rows)
        .orderBy(F.desc("n_rows"))
        .take(n_tasks + 1)
    )
    total = top_counts.pop(None, 0)
    return {
        key: n_rows for key, n_rows in top_counts.items() if n_rows > total / n_tasks
    }


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the total size of the sources of ``df`` is within the broadcast threshold. Runs no Spark job."""
    remaining_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while remaining_bytes >= 0 and sources.hasNext():
        remaining_bytes -= sources.next().stats().sizeInBytes()
    return remaining_bytes >= 0


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salt buckets for each hot key, by key hash."""
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        {}
        if is_broadcastable(df)
        else find_hot_keys(df, keys, n_tasks, SAMPLE_FRACTION, MIN_HOT_ROWS)
    )
    return {
        key: ceil(SALTS_PER_TASK * n_tasks * n_rows / sum(hot_keys.values()))
        for key, n_rows in hot_keys.items()
    }


def _join_by_hash(
    df: DataFrame, row_hash: Column, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    null_key_hash = F.xxhash64(
        *keys, *(name for name in _ROW_ID_COLUMNS if name in df.columns)
    )
    row_hash = F.when(
        F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys)), null_key_hash
    ).otherwise(row_hash)
    return (
        df.withColumn(_KEY_HASH, row_hash)
        .join(lookup_df, [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )
