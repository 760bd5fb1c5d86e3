"""Extract content from recorded fetches of subscription URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.functions.calls import is_usable_response
from syncline.functions.text import byte_length, digest, fingerprint, empty_to_null
from syncline.operators.keyed import latest_per_key
from syncline.sources.schemas import FETCH_ORDER


def read_contents(fetches: DataFrame) -> DataFrame:
    """Return the usable fetches, with ``body`` renamed to ``content``."""
    return (
        fetches.filter(is_usable_response())
        .withColumnRenamed("body", "content")
        .drop("status", "elapsed_ms")
    )


def fingerprint_contents(contents: DataFrame) -> DataFrame:
    """Add ``new_hash`` and ``n_bytes``; both are null when ``content`` is null or empty."""
    text = empty_to_null("content")
    return contents.withColumns(
        {"new_hash": fingerprint(text), "n_bytes": byte_length(text)}
    )


def distinct_contents(fetches: DataFrame) -> DataFrame:
    """Return distinct usable ``content`` with its digest as ``text``. Duplicates are dropped before the shuffle."""
    return (
        read_contents(fetches)
        .select("content")
        .distinct()
        .withColumn("text", digest("content"))
    )


def latest_contents(fetches: DataFrame) -> DataFrame:
    """Return ``content``, ``new_hash`` and ``n_bytes`` for each ``url`` whose latest fetch is usable.

    A failed fetch never falls back to an older one. Only the latest content per URL is hashed.
    """
    latest = latest_per_key(
        _select_fetch_attempts(fetches), ["url"], FETCH_ORDER
    ).filter(F.col("content").isNotNull())
    return fingerprint_contents(latest.select("url", "content"))


def latest_fingerprints(fetches: DataFrame) -> DataFrame:
    """Return :func:`latest_contents` without ``content``, which is hashed during the scan and never shuffled."""
    latest = latest_per_key(
        fingerprint_contents(_select_fetch_attempts(fetches)).drop("content"),
        ["url"],
        FETCH_ORDER,
    )
    return latest.filter(F.col("new_hash").isNotNull()).select(
        "url", "new_hash", "n_bytes"
    )


def _select_fetch_attempts(fetches: DataFrame) -> DataFrame:
    return fetches.select(
        "url",
        *FETCH_ORDER,
        F.when(is_usable_response(), F.col("body")).alias("content")
    )
