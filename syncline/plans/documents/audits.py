"""Detect issues that a sync pass misses because it compares content with the note's hash, never the document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.names import sanitize_name, document_title, build_qualified_name
from syncline.functions.notes import extract_doc_id
from syncline.functions.text import fingerprint, null_to_empty
from syncline.operators.accounts import get_linked_accounts, resolve_urls
from syncline.operators.changes import attach_contents
from syncline.operators.keyed import latest_per_key, lookup, flag_matches
from syncline.operators.store import PUBLIC_SHARING, is_public
from syncline.sources.fetches import latest_fingerprints
from syncline.sources.folders import staged
from syncline.sources.listings import valid_listings, latest_listings, named_users
from syncline.sources.schemas import (
    ACCOUNT_KEY,
    ACCOUNTS,
    DOCS,
    FETCHES,
    LISTING_ORDER,
    LISTINGS,
    ORIGINS,
)
from syncline.sources.tables import cached, read_table


def broken_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts whose linked document is missing, trashed, unshared or blank."""
    doc_status = (
        F.when(F.col("trashed"), "trashed")
        .when(~F.col("sharing").eqNullSafe(PUBLIC_SHARING), "unshared")
        .when(null_to_empty("content") == "", "blank")
        .otherwise("healthy")
    )
    docs = read_table(spark, input_dir, DOCS).select(
        "doc_id", doc_status.alias("problem")
    )
    links = lookup(_read_linked_accounts(spark, input_dir), docs, ["doc_id"]).fillna(
        {"problem": "missing"}
    )
    return (
        links.filter(F.col("problem") != "healthy")
        .select(*ACCOUNT_KEY, "doc_id", "problem")
        .distinct()
    )


def contested_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find document IDs referenced by multiple accounts.

    If the accounts have different URLs, they overwrite and leak each other's content.
    """
    links = resolve_urls(
        _read_linked_accounts(spark, input_dir), read_table(spark, input_dir, ORIGINS)
    )
    multi_account_docs = (
        links.select("doc_id", *ACCOUNT_KEY, "url")
        .distinct()
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_distinct("origin").alias("n_origins"),
            F.count_distinct("url").alias("n_urls"),
        )
        .filter(F.col("n_accounts") > 1)
    )
    flagged = flag_matches(
        multi_account_docs, read_table(spark, input_dir, DOCS), ["doc_id"], "in_store"
    )
    return flagged.withColumn("conflicting", F.col("n_urls") > 1)


def drifted_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts whose document no longer matches the hash in their note.

    ``unnoticed`` flags those whose latest fetched content still matches that hash, so no sync pass will
    repair the document.
    """
    docs = read_table(spark, input_dir, DOCS).select(
        "doc_id", fingerprint("content").alias("doc_hash")
    )
    drifted = lookup(_read_linked_accounts(spark, input_dir), docs, ["doc_id"]).filter(
        F.col("doc_hash") != F.col("old_hash")
    )
    with_urls = resolve_urls(drifted.distinct(), read_table(spark, input_dir, ORIGINS))
    return attach_contents(
        with_urls, latest_fingerprints(read_table(spark, input_dir, FETCHES))
    ).select(
        *ACCOUNT_KEY,
        "doc_id",
        F.col("old_hash").alias("note_hash"),
        "doc_hash",
        F.col("new_hash").eqNullSafe(F.col("old_hash")).alias("unnoticed"),
    )


def title_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find linked, untrashed documents whose title does not match the current naming convention.

    ``kind`` is ``legacy`` if the title still has the origin prefix, otherwise ``other``.
    """
    docs = (
        read_table(spark, input_dir, DOCS)
        .filter(~F.col("trashed"))
        .select("doc_id", "title")
    )
    with_titles = lookup(
        _read_linked_accounts(spark, input_dir), docs, ["doc_id"], "inner"
    ).select(
        *ACCOUNT_KEY,
        "doc_id",
        "title",
        document_title(build_qualified_name()).alias("expected_title"),
        F.when(F.col("title") == sanitize_name(build_qualified_name()), "legacy")
        .otherwise("other")
        .alias("kind"),
    )
    return with_titles.filter(F.col("title") != F.col("expected_title")).distinct()


def departed_account_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find documents that are still public although their user is absent from the latest valid listing.

    ``still_named`` flags documents that are also referenced by a current user on any origin.
    """
    with cached(valid_listings(read_table(spark, input_dir, LISTINGS))) as listings:
        user_history = named_users(listings, spread=False).select(
            *ACCOUNT_KEY, *LISTING_ORDER, "element_no", "note"
        )
        last_seen = latest_per_key(
            user_history, ACCOUNT_KEY, [*LISTING_ORDER, "element_no"]
        )
        current_listings = latest_listings(listings.drop("users"))
        users = flag_matches(last_seen, current_listings, ["listing_id"], "is_present")
        links = staged(
            users.withColumn("doc_id", extract_doc_id("note")).dropna(subset="doc_id")
        )

    public_docs = read_table(spark, input_dir, DOCS).filter(is_public())
    removed_users = lookup(
        links.filter(~F.col("is_present")), public_docs, ["doc_id"], "left_semi"
    )
    referenced_ids = links.filter("is_present").select("doc_id").distinct()
    return flag_matches(
        removed_users, referenced_ids, ["doc_id"], "still_named"
    ).select(
        *ACCOUNT_KEY,
        "doc_id",
        F.col("listed_at").alias("last_listed_at"),
        "still_named",
    )


def _read_linked_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    return get_linked_accounts(read_table(spark, input_dir, ACCOUNTS))
