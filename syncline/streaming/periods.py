"""Incremental replay of only the polls affected by a batch of listings and fetches.

A valid listing starts a *period*, which lasts until the origin's next valid listing. A listing replaces the users
and their notes, so poll outcomes within a period depend on nothing outside it. A fetch, however late, therefore
triggers a replay of one user in one period. A listing triggers a replay of its own period and the one it truncates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.functions.names import (
    build_account_request_id,
    derive_doc_id,
    document_title,
    build_qualified_name,
)
from syncline.operators.accounts import extract_state, resolve_urls
from syncline.operators.as_of import match_as_of
from syncline.operators.bloom import might_contain
from syncline.operators.keyed import distinct_keys, lookup, flag_matches
from syncline.operators.timeline import Timeline, analyse_timelines
from syncline.sources.folders import Stage
from syncline.sources.listings import HEADER
from syncline.sources.schemas import (
    ACCOUNT_KEY,
    DOCS,
    FETCH_ORDER,
    LISTING_ORDER,
    ORIGINS,
    TableSpec,
)
from syncline.sources.tables import Workspace
from syncline.streaming.history import HistoryTable
from syncline.streaming.runner import estimate_task_count

HEADER_SCHEMA = "listing_id bigint, origin string, listed_at timestamp"
LISTED_USER = ("listing_id", "username")

HEADERS = TableSpec(
    "listing_headers", HEADER_SCHEMA, ("listing_id",), sought_by=("origin",)
)
SEEN_USERS = HistoryTable(
    "seen_users",
    f"{HEADER_SCHEMA}, username string, subscription_url string, note string, element_no int",
    "listed_at",
)
SEEN_FETCHES = HistoryTable(
    "seen_fetches",
    "origin string, username string, fetched_at timestamp, fetch_id bigint, url string, new_hash string, "
    "content string",
    "fetched_at",
)

_MAX_TIME_MICROS = 2**62
# Listed users have a null fetch id, so they sort before fetches with the same timestamp.
_EVENT_ORDER = ("at", "fetch_id", "listing_id", "element_no", "url", "new_hash")


def replay_periods(
    step: Workspace, headers: DataFrame, fetches: DataFrame, stage: Stage
) -> DataFrame:
    """Return one row per listed user affected by new ``headers`` of valid listings or by new ``fetches``.

    Each row has the user as listed, whether the listing ``is_current``, the poll outcome counts, the target
    ``doc_id``, its ``title`` if the polls created it, and the fetch time, fetch id and hash of the latest write.
    The new users and fetches must already be in their history tables.
    """
    periods = stage(_build_periods(step, headers, fetches))
    polled_users = stage(_polled_users(fetches, periods))
    affected_periods = flag_matches(
        periods, distinct_keys(polled_users, ["listing_id"]), ["listing_id"], "has_news"
    )
    affected_periods = affected_periods.filter("is_recut OR has_news")

    listed_users = SEEN_USERS.during(
        step, affected_periods.withColumn("end", F.col("start"))
    )
    users = lookup(
        listed_users,
        affected_periods.select("listing_id", "end", "is_recut"),
        ["listing_id"],
        "inner",
    )
    users = flag_matches(users, polled_users, LISTED_USER, "was_polled").filter(
        "is_recut OR was_polled"
    )
    users = users.drop("is_recut", "was_polled")

    account_hash = F.xxhash64(*ACCOUNT_KEY).alias("account")
    polls = SEEN_FETCHES.during(step, affected_periods).select("*", account_hash)
    polls = polls.filter(might_contain(users.select(account_hash), "account")).drop(
        "account", "content"
    )
    events = _union_events(resolve_urls(users, step.read(ORIGINS)), polls)
    probe = _union_events(listed_users, polls)
    # A few late listings can force a replay of many fetches, so batch size is a poor guide to the task count.
    summaries = analyse_timelines(
        events,
        ACCOUNT_KEY,
        _EVENT_ORDER,
        _summarise_polls,
        probe,
        estimate_task_count(step.spark, probe.count()),
    )
    return _compute_outcomes(step, extract_state(stage(summaries)), stage)


def _build_periods(
    step: Workspace, headers: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Build the periods of the batch's origins: ``start`` and ``end`` in microseconds, and whether either is new."""

    def add_next_listing(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.neighbours(
            df, following={"next_at": "listed_at", "next_is_new": "is_new"}
        )

    stored_headers = step.matching(
        HEADERS, headers.select("origin").union(fetches.select("origin"))
    )
    flagged = headers.withColumn("is_new", F.lit(True)).unionByName(
        stored_headers.withColumn("is_new", F.lit(False))
    )
    listings = flagged.groupBy(*HEADER).agg(F.bool_and("is_new").alias("is_new"))
    return analyse_timelines(
        listings, ["origin"], LISTING_ORDER, add_next_listing, probe=flagged
    ).select(
        *HEADER,
        F.unix_micros("listed_at").alias("start"),
        F.coalesce(F.unix_micros("next_at"), F.lit(_MAX_TIME_MICROS)).alias("end"),
        (F.col("is_new") | F.col("next_is_new").eqNullSafe(True)).alias("is_recut"),
    )


def _polled_users(fetches: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the users affected by ``fetches``. May omit those in ``is_recut`` periods, which are replayed in full."""
    start, end = (
        periods.filter("NOT is_recut").agg(F.min("start"), F.max("end")).first()
    )
    fetch_times = fetches.select(*ACCOUNT_KEY, "fetched_at").filter(
        F.unix_micros("fetched_at").between(start, end)
    )
    return distinct_keys(
        match_as_of(fetch_times, periods, ["origin"], "fetched_at", LISTING_ORDER),
        LISTED_USER,
    )


def _union_events(users: DataFrame, fetches: DataFrame) -> DataFrame:
    """Union listed users and fetches, with their event time in ``at``."""
    polls = fetches.withColumnRenamed("fetched_at", "at")
    return users.withColumnRenamed("listed_at", "at").unionByName(
        polls, allowMissingColumns=True
    )


def _filter_to_periods(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Keep listed users and the distinct fetches matching their URL and period, adding the note's hash as ``noted``."""
    is_listed = F.col("fetch_id").isNull()
    note_hash = F.when(F.col("doc_id").isNotNull(), F.col("old_hash"))
    period = F.when(
        is_listed, F.struct("listing_id", "end", "url", note_hash.alias("noted"))
    )
    forward_filled = timeline.running(
        extract_state(timeline.distinct(events)), fills={"period": period}
    )
    matches_period = (F.unix_micros("at") < F.col("period.end")) & (
        F.col("url") == F.col("period.url")
    )
    period_columns = {name: F.col("period")[name] for name in ("listing_id", "noted")}
    return (
        forward_filled.filter(is_listed | matches_period)
        .withColumns(period_columns)
        .drop("period")
    )


def _summarise_polls(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Aggregate each listed user's polls, comparing each hash with both the previous poll's and the note's.

    Every step operates within an account, so all share one shuffle. For duplicate usernames, the last element is kept.
    """
    new_hash = F.col("new_hash")
    is_usable = F.col("is_usable")
    is_listed = F.col("fetch_id").isNull()
    flagged = _filter_to_periods(events, timeline).withColumn(
        "is_usable", new_hash.isNotNull()
    )
    polls = timeline.within("listing_id", "is_usable").neighbours(
        flagged, previous={"previous_hash": new_hash}
    )

    is_current = (F.col("end") == _MAX_TIME_MICROS).alias("is_current")
    user = F.struct(
        "element_no",
        F.col("at").alias("listed_at"),
        "subscription_url",
        "note",
        is_current,
    )
    is_change = is_usable & ~new_hash.eqNullSafe(F.coalesce("previous_hash", "noted"))
    change = F.struct(F.col("at").alias("fetched_at"), "fetch_id", new_hash)
    summaries = polls.groupBy(*ACCOUNT_KEY, "listing_id").agg(
        F.max(F.when(is_listed, user)).alias("user"),
        F.count_if(~is_listed & ~is_usable).alias("n_skipped"),
        F.count_if(is_usable).alias("n_usable"),
        F.count_if(is_change).alias("n_changes"),
        F.count_if(new_hash == F.col("noted")).alias("n_as_noted"),
        F.max(F.when(is_change, change)).alias("last_change"),
    )
    return summaries.select("*", "user.*").drop("user", "element_no")


def _compute_outcomes(step: Workspace, users: DataFrame, stage: Stage) -> DataFrame:
    """Compute poll outcomes. If a note references an unknown document, writes fail and its hash stays the baseline."""
    creates_doc = F.col("doc_id").isNull() & (F.col("n_usable") > 0)
    new_id = derive_doc_id(
        build_account_request_id(F.concat(F.lit("listing"), "listing_id"))
    )
    existing_ids = (
        step.matching(DOCS, users)
        .select("doc_id")
        .union(users.filter(creates_doc).select(new_id))
    )
    referenced_ids = users.select("doc_id", F.lit(False).alias("in_store")).dropna()
    doc_ids = referenced_ids.union(existing_ids.withColumn("in_store", F.lit(True)))
    # Staging gives Spark the table's size, so it avoids shuffling the users when few documents are unknown.
    unknown_ids = stage(
        doc_ids.groupBy("doc_id")
        .agg(F.bool_or("in_store").alias("in_store"))
        .filter("NOT in_store")
    )

    is_writable = ~F.col("is_unknown")
    n_attempts = F.when(is_writable, F.col("n_changes")).otherwise(
        F.col("n_usable") - F.col("n_as_noted")
    )
    return flag_matches(
        users, unknown_ids, ["doc_id"], "is_unknown", probe=users
    ).select(
        *HEADER,
        "username",
        "subscription_url",
        "note",
        "is_current",
        "n_skipped",
        creates_doc.cast("long").alias("n_created"),
        (F.col("n_usable") - n_attempts).alias("n_unchanged"),
        F.when(is_writable, n_attempts - creates_doc.cast("long"))
        .otherwise(0)
        .alias("n_updated"),
        F.when(is_writable, 0).otherwise(n_attempts).alias("n_update_failed"),
        F.coalesce("doc_id", new_id).alias("doc_id"),
        F.when(creates_doc, document_title(build_qualified_name())).alias("title"),
        F.inline(F.array(F.when(is_writable, F.col("last_change")))),
    )
