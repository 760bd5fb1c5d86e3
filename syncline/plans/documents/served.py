"""Reconstruct the content each link served over time from listings, polls and the store's request log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.notes import extract_doc_id
from syncline.functions.text import digest
from syncline.operators.as_of import add_max_before
from syncline.operators.keyed import latest_per_key, salted_lookup
from syncline.operators.polls import observe
from syncline.operators.store import (
    ACTIONS,
    is_accepted,
    is_public,
    with_target_doc_ids,
)
from syncline.plans.endpoint.routing import read_routed_requests
from syncline.sources.folders import scratch_space, staged
from syncline.sources.listings import HEADER, valid_listings, named_users
from syncline.sources.schemas import (
    ACCOUNT_KEY,
    DOCS,
    FETCH_ORDER,
    FETCHES,
    LISTINGS,
    REQUEST_ORDER,
)
from syncline.sources.tables import read_table


def served_text_history(
    spark: SparkSession, input_dir: str, *, secret: str | None = None
) -> DataFrame:
    """For each user in each valid listing, classify what the note's link served just before the listing time.

    ``state`` is ``no_link``; ``broken`` if the document was missing, trashed or unshared; ``unpolled`` if there
    was no usable fetch yet; ``current`` if the content matches the latest fetch (``fetch_id``); ``outdated`` if it
    matches an earlier fetch for the account; ``foreign`` if it matches another account's fetch; otherwise ``other``.

    Content is hashed at scan time. To avoid many-to-many joins, account and document history is computed
    with running maxima, and previously fetched content is detected by looking up its first fetch time.
    """
    user_rows = named_users(
        valid_listings(read_table(spark, input_dir, LISTINGS)), spread=False
    )
    links = user_rows.select(
        *HEADER, "username", "element_no", extract_doc_id("note").alias("doc_id")
    )
    with scratch_space(spark) as stage:
        users = stage(
            latest_per_key(links, ["listing_id", "username"], ["element_no"]).drop(
                "element_no"
            )
        )
        polls = stage(
            observe(read_table(spark, input_dir, FETCHES), {"text": digest("content")})
        )
        fetches = polls.select(
            *ACCOUNT_KEY, "fetched_at", F.struct(*FETCH_ORDER, "text").alias("poll")
        )
        with_latest_poll = stage(
            add_max_before(users, fetches, ACCOUNT_KEY, "listed_at", "fetched_at")
        )
        events = stage(
            _document_events(
                read_table(spark, input_dir, DOCS),
                read_routed_requests(spark, input_dir, secret),
            )
        )
        served = stage(_with_served_texts(with_latest_poll, events))

        account_first_seen = stage(
            polls.groupBy(*ACCOUNT_KEY, "text").agg(
                F.min("fetched_at").alias("own_since")
            )
        )
        first_seen = account_first_seen.groupBy("text").agg(
            F.min("own_since").alias("known_since")
        )
        joined = salted_lookup(
            salted_lookup(served, account_first_seen, [*ACCOUNT_KEY, "text"]),
            first_seen,
            ["text"],
            probe=served,
        )
        return staged(
            joined.select(
                "listing_id",
                "username",
                *HEADER[1:],
                "doc_id",
                "poll.fetch_id",
                _link_state(),
            )
        )


def _document_events(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Union accepted commands (one column per action) with snapshot documents (in ``stored``, with no timestamp)."""
    command = F.struct(
        F.struct(*REQUEST_ORDER).alias("place"), digest("content").alias("text")
    )
    commands = with_target_doc_ids(requests.filter(is_accepted())).filter(
        F.col("doc_id").isNotNull()
    )
    action_cols = (
        F.when(F.col("action") == action, command).alias(action) for action in ACTIONS
    )
    snapshot_state = F.struct(
        is_public().alias("is_public"), digest("content").alias("text")
    ).alias("stored")
    return commands.select("doc_id", "received_at", *action_cols).unionByName(
        docs.select("doc_id", snapshot_state), allowMissingColumns=True
    )


def _with_served_texts(users: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``is_served`` and the ``text`` digest for each user's link. Only the latest command per action matters."""
    in_snapshot = F.col("stored").isNotNull()

    def took_effect(action: str) -> Column:
        return F.col(action).isNotNull() & (
            in_snapshot | (F.col(f"{action}.place") > F.col("create.place"))
        )

    was_public = F.coalesce("stored.is_public", F.col("create").isNotNull())
    initial_digest = F.when(in_snapshot, F.col("stored.text")).otherwise(
        F.col("create.text")
    )
    linked_users = add_max_before(
        users.filter("doc_id IS NOT NULL"),
        events,
        ["doc_id"],
        "listed_at",
        "received_at",
    ).select(
        *users.columns,
        (was_public & ~took_effect("delete")).alias("is_served"),
        F.when(took_effect("update"), F.col("update.text"))
        .otherwise(initial_digest)
        .alias("text"),
    )
    return linked_users.unionByName(
        users.filter("doc_id IS NULL"), allowMissingColumns=True
    )


def _link_state() -> Column:
    return (
        F.when(F.col("doc_id").isNull(), "no_link")
        .when(~F.col("is_served"), "broken")
        .when(F.col("poll.fetch_id").isNull(), "unpolled")
        .when(F.col("text") == F.col("poll.text"), "current")
        .when(F.col("own_since") < F.col("listed_at"), "outdated")
        .when(F.col("known_since") < F.col("listed_at"), "foreign")
        .otherwise("other")
        .alias("state")
    )
