"""Maintain a directory of accounts across all origins from a stream of listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.operators.keyed import flag_matches
from syncline.sources.listings import (
    decode_listings,
    latest_listings,
    named_users,
    rejected_listings,
)
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, LISTINGS, TableSpec
from syncline.sources.tables import Workspace
from syncline.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream

ARRIVALS_TABLE = "arrived_listings"
QUARANTINE = TableSpec(
    "quarantined_listings",
    "listing_id bigint, origin string, listed_at timestamp, reason string, payload string",
    ("listing_id",),
    time="listed_at",
)
LAST_LISTINGS = TableSpec(
    "last_listings",
    "origin string, listing_id bigint, listed_at timestamp",
    ("origin",),
)
DIRECTORY = TableSpec(
    "account_directory",
    f"{ACCOUNTS.schema}, first_listed_at timestamp, last_listed_at timestamp, is_present boolean, listing_id bigint",
    ACCOUNT_KEY,
    sought_by=("origin",),
)


def account_directory_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest record of every account ever listed in ``account_directory``.

    ``is_present`` is true if the account is in its origin's latest valid listing. Invalid listings go to
    ``quarantined_listings`` and remove no accounts. A late listing never overwrites a newer one.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    listings = decode_listings(read_stream(workspace, LISTINGS, pace))
    start_stream(
        workspace, listings, ARRIVALS_TABLE, _merge_listings, pace
    ).awaitTermination()
    return workspace.stored(DIRECTORY).drop("listing_id")


def _merge_listings(step: Workspace, batch: DataFrame) -> None:
    """Merge the batch's accounts into the directory for each origin that has a valid listing in the batch."""
    staged = step.write(ARRIVALS_TABLE, batch)
    valid_headers = staged.filter(F.col("listing_state") == "ok").select(
        LAST_LISTINGS.columns
    )
    last_listings = latest_listings(
        valid_headers.unionByName(step.matching(LAST_LISTINGS, valid_headers))
    )

    listed_at = F.col("listed_at")
    listed_accounts = named_users(staged).withColumns(
        {"first_listed_at": listed_at, "last_listed_at": listed_at}
    )
    merged = (
        listed_accounts.unionByName(
            step.matching(DIRECTORY, valid_headers), allowMissingColumns=True
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.min("first_listed_at").alias("first_listed_at"),
            F.max(
                F.struct(
                    "last_listed_at",
                    "listing_id",
                    "element_no",
                    "subscription_url",
                    "note",
                )
            ).alias("last"),
        )
        .select(*ACCOUNT_KEY, "first_listed_at", "last.*")
    )
    entries = flag_matches(merged, last_listings, ["listing_id"], "is_present")
    step.upsert_together(
        (DIRECTORY, entries),
        (LAST_LISTINGS, last_listings),
        (QUARANTINE, rejected_listings(staged)),
    )
