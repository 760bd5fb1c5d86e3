"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a join key that identifies a document even if its ``doc_id`` is null or duplicated.

    Rows with the same id and text share a key and count as one document. Keys sort by id.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element in a higher-order function that references it.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def hash_windows(items: Column, window_size: int) -> Column:
    """Compute a 64-bit hash of each sliding window of ``window_size`` items by recursive doubling."""
    if window_size == 1:
        return F.transform(items, lambda item: F.xxhash64(item))
    shift = window_size // 2

    def hash_pairs(subwindows: Column) -> Column:
        n_windows = F.greatest(F.size(subwindows) - shift, F.lit(0))
        left = F.slice(subwindows, 1, n_windows)
        right = F.slice(subwindows, shift + 1, n_windows)
        return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

    return bind_once(
        items if window_size == 2 else hash_windows(items, window_size - shift),
        hash_pairs,
    )
