"""Transformations on account tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.functions.notes import extract_doc_id, extract_content_hash
from syncline.functions.text import empty_to_null, null_to_empty
from syncline.operators.keyed import lookup, salted_lookup
from syncline.settings import DEFAULT_CHECK_INTERVAL_S
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS


def has_subscription_url() -> Column:
    """Return whether an account has a non-empty ``subscription_url``. The result is never null."""
    return null_to_empty("subscription_url") != ""


def add_skip_reason(accounts: DataFrame) -> DataFrame:
    """Add ``skip_reason``: ``invalid`` without a username, ``skip_no_url`` without a URL, else null."""
    reason = F.when(F.col("username").isNull(), "invalid").when(
        ~has_subscription_url(), "skip_no_url"
    )
    return accounts.withColumn("skip_reason", reason)


def resolve_urls(accounts: DataFrame, origins: DataFrame) -> DataFrame:
    """Add ``url``: the subscription URL, prefixed with the origin's ``base_url`` if it starts with a slash.

    The two are concatenated as is. An empty URL, or a relative URL with an unknown origin, gives null.
    """
    raw_url = F.col("subscription_url")
    url = F.when(raw_url.startswith("/"), F.concat("base_url", raw_url)).otherwise(
        empty_to_null(raw_url)
    )
    with_base_url = salted_lookup(
        accounts, origins.select("origin", "base_url"), ["origin"]
    )
    return with_base_url.withColumn("url", url).drop("base_url")


def with_check_interval(df: DataFrame, origins: DataFrame) -> DataFrame:
    """Add the origin's ``check_interval``, using the default if it is unset or the origin is unknown."""
    with_interval = lookup(df, origins.select("origin", "check_interval"), ["origin"])
    return with_interval.fillna({"check_interval": DEFAULT_CHECK_INTERVAL_S})


def extract_state(accounts: DataFrame) -> DataFrame:
    """Add the sync state stored in the note: ``doc_id`` and ``old_hash``, each null if absent."""
    return accounts.withColumns(
        {"doc_id": extract_doc_id("note"), "old_hash": extract_content_hash("note")}
    )


def get_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts whose note references a document, with their sync state."""
    return extract_state(accounts).filter(F.col("doc_id").isNotNull())


def get_referenced_doc_ids(accounts: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` values referenced in account notes."""
    return get_linked_accounts(accounts).select("doc_id").distinct()


def reset_notes(accounts: DataFrame, origin: str | None = None) -> DataFrame:
    """Clear the notes, including any free text, for one origin or for all origins."""
    in_scope = F.lit(True) if origin is None else F.col("origin") == origin
    return accounts.withColumn("note", F.when(in_scope, "").otherwise(F.col("note")))


def merge_notes(accounts: DataFrame, notes: DataFrame) -> DataFrame:
    """Update account notes with the non-null values in ``notes``, leaving everything else unchanged."""
    merged = accounts.join(
        notes.select(*ACCOUNT_KEY, F.col("note").alias("new_note")),
        list(ACCOUNT_KEY),
        "left",
    )
    return merged.withColumn("note", F.coalesce("new_note", "note")).select(
        accounts.columns
    )


def upsert_accounts(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``accounts`` by account key, deduplicating the existing rows that are retained."""
    unchanged = accounts.join(updates, list(ACCOUNT_KEY), "left_anti").distinct()
    return updates.select(ACCOUNTS.columns).unionByName(
        unchanged.select(ACCOUNTS.columns)
    )


def union_origins(exports: Iterable[DataFrame]) -> DataFrame:
    """Union and deduplicate user exports, each labelled with its ``origin``. A username in two origins is two accounts."""
    combined = reduce(
        DataFrame.unionByName, (users.select(ACCOUNTS.columns) for users in exports)
    )
    return combined.filter(F.col("username").isNotNull()).distinct()
