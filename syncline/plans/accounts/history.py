"""Changes between an origin's consecutive valid listings. Invalid listings never cause account removals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.notes import extract_doc_id
from syncline.functions.text import empty_to_null, null_to_empty
from syncline.operators.accounts import has_subscription_url
from syncline.operators.as_of import match_as_of
from syncline.operators.keyed import lookup
from syncline.operators.timeline import (
    Timeline,
    analyse_timelines,
    last_in_run,
    first_in_run,
)
from syncline.sources.folders import staged
from syncline.sources.listings import HEADER, valid_listings, named_users
from syncline.sources.schemas import ACCOUNT_KEY, FETCHES, LISTING_ORDER, LISTINGS
from syncline.sources.tables import Workspace, read_table


def account_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the account additions, removals, URL changes and note changes in each listing."""
    listings = staged(valid_listings(read_table(spark, input_dir, LISTINGS)))
    before, after = F.col("before"), F.col("after")

    def field_changed(field: str) -> Column:
        return (
            before.isNotNull()
            & after.isNotNull()
            & (null_to_empty(before[field]) != null_to_empty(after[field]))
        )

    changes = F.array(
        F.when(before.isNull(), "added"),
        F.when(after.isNull(), "removed"),
        F.when(field_changed("subscription_url"), "url_changed"),
        F.when(field_changed("note"), "note_changed"),
    )
    transitions = analyse_timelines(
        listings, ["origin"], LISTING_ORDER, user_transitions
    ).filter(~F.col("is_first"))
    change = F.explode(F.array_compact(changes)).alias("change")
    return transitions.select("listing_id", "username", change, "origin", "listed_at")


def account_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``account_history``, an SCD Type 2 table of each account's URL and document.

    Each row covers consecutive listings in which both are unchanged. An account that reappears starts a new row.
    """
    workspace = Workspace(spark, input_dir, output_dir)

    def build_validity_intervals(listings: DataFrame, timeline: Timeline) -> DataFrame:
        state = {
            "is_listed": F.col("after").isNotNull(),
            "subscription_url": empty_to_null("after.subscription_url"),
            "doc_id": extract_doc_id("after.note"),
        }
        return timeline.within("username").runs(
            user_transitions(listings, timeline).withColumns(state),
            list(state),
            first_in_run("listing_id").alias("first_listing_id"),
            F.min("listed_at").alias("valid_from"),
            last_in_run("next_listed_at").alias("valid_to"),
            F.count("*").alias("n_listings"),
            following={"next_listed_at": "listed_at"},
        )

    runs = analyse_timelines(
        staged(valid_listings(workspace.read(LISTINGS))),
        ["origin"],
        LISTING_ORDER,
        build_validity_intervals,
    )
    history = runs.filter("is_listed").select(
        "first_listing_id",
        "username",
        "origin",
        "subscription_url",
        "doc_id",
        "valid_from",
        "valid_to",
        "n_listings",
    )
    return workspace.write("account_history", history)


def poll_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that every user listed with a URL was polled before the origin's next valid listing.

    ``n_unexpected`` counts the usernames that were polled in that period without being due.
    """
    listings = staged(valid_listings(read_table(spark, input_dir, LISTINGS)))
    headers = listings.select(*HEADER).distinct()
    polls = read_table(spark, input_dir, FETCHES).select(*ACCOUNT_KEY, "fetched_at")
    matched_polls = match_as_of(
        polls, headers, ["origin"], "fetched_at", LISTING_ORDER
    ).dropna(subset="listing_id")

    # Union the headers so that listings with no users or polls still appear in the result.
    users = (
        named_users(listings, spread=False)
        .select(*HEADER, "username", "element_no", has_subscription_url().alias("due"))
        .unionByName(matched_polls, allowMissingColumns=True)
        .unionByName(headers, allowMissingColumns=True)
        .groupBy(*HEADER, "username")
        .agg(
            F.max_by("due", "element_no").eqNullSafe(True).alias("due"),
            (F.count("fetched_at") > 0).alias("polled"),
        )
    )
    is_due, was_polled = F.col("due"), F.col("polled")
    return users.groupBy(*HEADER).agg(
        F.count_if(is_due).alias("n_due"),
        F.count_if(is_due & was_polled).alias("n_polled"),
        F.count_if(is_due & ~was_polled).alias("n_missed"),
        F.count_if(was_polled & ~is_due).alias("n_unexpected"),
    )


def user_transitions(listings: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each user in a listing or the previous one, with their ``before`` and ``after`` fields.

    Only the listing headers are sorted. Each user row is then emitted for both its own listing and the
    next, so a single aggregation by listing and username pairs the two versions.
    """
    sort_key = F.struct(*LISTING_ORDER)
    headers = timeline.distinct(listings.select("origin", *LISTING_ORDER))
    neighbours = timeline.neighbours(
        headers, previous={"previous": sort_key}, following={"next": sort_key}
    )
    neighbours = neighbours.select(
        "listing_id", F.col("previous").isNull().alias("is_first"), "next"
    )
    users = named_users(lookup(listings, neighbours, ["listing_id"]), spread=False)
    exploded = users.select(
        "*", F.posexplode(F.array(sort_key, "next")).alias("ahead", "at")
    ).dropna(subset="at")

    fields = F.struct("element_no", "subscription_url", "note")
    is_current = F.col("ahead") == 0
    return exploded.groupBy("at.listing_id", "at.listed_at", *ACCOUNT_KEY).agg(
        F.max(F.when(~is_current, fields)).alias("before"),
        F.max(F.when(is_current, fields)).alias("after"),
        F.bool_or(is_current & F.col("is_first")).alias("is_first"),
    )
