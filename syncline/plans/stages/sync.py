"""Sync pass stages that can be run individually."""

from pyspark.sql import DataFrame, SparkSession

from syncline.operators.accounts import extract_state, resolve_urls, add_skip_reason
from syncline.operators.changes import (
    attach_contents,
    build_requests,
    classify_changes,
    plan_changes,
)
from syncline.operators.repeats import deduplicate
from syncline.operators.store import store_checksum
from syncline.sources.fetches import (
    fingerprint_contents,
    latest_contents,
    latest_fingerprints,
    read_contents,
)
from syncline.sources.listings import decode_listings, latest_listings, explode_users
from syncline.sources.schemas import (
    ACCOUNT_KEY,
    ACCOUNTS,
    DOCS,
    FETCHES,
    LISTINGS,
    ORIGINS,
)
from syncline.sources.tables import read_table


def listed_elements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each origin's latest listing into the user records that a sync pass takes as input."""
    listings = decode_listings(latest_listings(read_table(spark, input_dir, LISTINGS)))
    return explode_users(listings).select(
        "origin", "element_no", "username", "subscription_url", "note"
    )


def screened_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account with the reason, if any, that a sync pass skips it before fetching."""
    return add_skip_reason(read_table(spark, input_dir, ACCOUNTS).distinct())


def resolved_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the absolute URL to fetch for each account."""
    accounts = read_table(spark, input_dir, ACCOUNTS).drop("note").distinct()
    return resolve_urls(accounts, read_table(spark, input_dir, ORIGINS))


def usable_contents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the deduplicated fetches that have usable content."""
    contents = read_contents(read_table(spark, input_dir, FETCHES))
    return deduplicate(contents.select("fetch_id", "url", "content"), "fetch_id")


def content_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the content fingerprint and size in bytes of each distinct usable fetch."""
    contents = fingerprint_contents(
        read_contents(read_table(spark, input_dir, FETCHES))
    )
    return contents.select("fetch_id", "url", "new_hash", "n_bytes").distinct()


def account_contents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the content a sync pass would use for each account, or null if its latest fetch was unusable."""
    contents = latest_contents(read_table(spark, input_dir, FETCHES))
    return attach_contents(resolved_urls(spark, input_dir), contents).select(
        *ACCOUNT_KEY, "url", "content"
    )


def listed_decisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sync decision for each element of the latest listings, including invalid and duplicate ones."""
    accounts = extract_state(
        resolve_urls(
            listed_elements(spark, input_dir), read_table(spark, input_dir, ORIGINS)
        )
    )
    decisions = classify_changes(
        attach_contents(
            accounts, latest_fingerprints(read_table(spark, input_dir, FETCHES))
        )
    )
    return decisions.select(
        "origin", "element_no", "username", "decision", "doc_id", "old_hash", "new_hash"
    )


def pass_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the typed requests for the next sync pass, with the request IDs used to derive new document IDs."""
    contents = latest_contents(read_table(spark, input_dir, FETCHES))
    plan = plan_changes(
        read_table(spark, input_dir, ACCOUNTS),
        read_table(spark, input_dir, ORIGINS),
        contents,
    )
    return build_requests(plan, store_checksum(read_table(spark, input_dir, DOCS)))
