"""Deduplication for tables with large text columns, without holding a scan's text in memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.operators.bloom import might_contain

_KEY_HASH = "_key_hash"
_DEDUP_GROUP = "_lot"


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows. ``key`` should be a narrow, mostly unique column, but may have duplicates or nulls.

    Keys are counted eagerly. Rows with a unique key cannot be duplicates and skip the shuffle. The rest are
    compared on all columns, in partitions that adaptive execution sizes by bytes. Input split size is unreliable
    for this, since a split may decompress to many times its size. Duplicates are removed within each split first,
    then across splits. ``df`` is evaluated three times, so it should come directly from a scan.
    """
    hashed = df.withColumn(_KEY_HASH, F.xxhash64(key))
    maybe_duplicate = might_contain(
        hashed.groupBy(_KEY_HASH).count().filter("count > 1"), _KEY_HASH
    )
    candidates = hashed.filter(maybe_duplicate).withColumn(
        _DEDUP_GROUP, F.xxhash64(_KEY_HASH, F.spark_partition_id())
    )
    deduplicated = (
        candidates.hint("rebalance", _DEDUP_GROUP).select(df.columns).distinct()
    )
    return hashed.filter(~maybe_duplicate).select(df.columns).union(deduplicated)
