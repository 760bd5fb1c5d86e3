"""Streaming sync service driven by the panels' user listings, with a per-cycle report.

Each batch replays the listed users it affects (:mod:`syncline.streaming.periods`). Their new tallies replace
the stored ones, and documents, notes, totals and the report are updated from the delta. This means a
late-arriving row can also revert a write.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncline.functions.calls import is_usable_response
from syncline.functions.notes import (
    doc_link,
    extract_doc_id,
    extract_content_hash,
    build_synced_note,
)
from syncline.functions.text import byte_length, fingerprint
from syncline.operators.bloom import might_contain
from syncline.operators.changes import OUTCOME_COUNTS
from syncline.operators.keyed import distinct_keys, lookup
from syncline.operators.store import PUBLIC_SHARING
from syncline.plans.sync.passes import open_state
from syncline.settings import EXAMPLE_LINK_BASE, require_settings
from syncline.sources.folders import Stage, scratch_space
from syncline.sources.listings import (
    HEADER,
    decode_listings,
    named_users,
    rejected_listings,
)
from syncline.sources.schemas import (
    ACCOUNT_KEY,
    ACCOUNTS,
    DOCS,
    FETCH_ORDER,
    FETCHES,
    LISTING_ORDER,
    LISTINGS,
    TableSpec,
)
from syncline.sources.tables import Workspace
from syncline.streaming.directory import QUARANTINE
from syncline.streaming.journal import log_batch
from syncline.streaming.periods import (
    HEADER_SCHEMA,
    HEADERS,
    LISTED_USER,
    SEEN_FETCHES,
    SEEN_USERS,
    replay_periods,
)
from syncline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    batch_settings,
    read_stream,
    start_stream,
)

_COUNTS = ", ".join(f"{name} bigint" for name in OUTCOME_COUNTS)
# Listings with at most this many users are small enough to parse in the task that read them.
_USERS_PER_TASK = 10_000

ARRIVALS_TABLE = "arrived_listings_and_fetches"
REPORT = TableSpec(
    "service_report",
    f"{HEADER_SCHEMA}, n_users bigint, {_COUNTS}",
    ("listing_id",),
    time="listed_at",
)
# Poll outcome counts per listing and user, with the fetch id of the latest write.
TALLIES = TableSpec(
    "listed_user_tallies",
    f"listing_id bigint, username string, listed_at timestamp, fetch_id bigint, {_COUNTS}",
    LISTED_USER,
    time="listed_at",
)
# The latest write per listing and user, looked up by document. Only the creator's row has the title.
WRITES = TableSpec(
    "document_writes",
    "doc_id string, listing_id bigint, username string, fetched_at timestamp, fetch_id bigint, title string",
    LISTED_USER,
    sought_by=("doc_id",),
)
# Each written document's content before its first write. ``existed`` is false if the service created it.
ORIGINALS = TableSpec(
    "original_contents", "doc_id string, existed boolean, original string", ("doc_id",)
)
# Write counts per account, and the latest listing that included the account.
TOTALS = TableSpec(
    "account_totals",
    "origin string, username string, is_present boolean, n_created bigint, n_updated bigint, "
    "listed_at timestamp, listing_id bigint",
    ACCOUNT_KEY,
)


def start_listing_sync(
    workspace: Workspace, link_base: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start the service, which by default checks for new listings and fetches every 60 seconds.

    A fetch syncs its account if the account was listed with that URL at fetch time. Removed users keep their
    notes and documents, and a cleared note gets a new document. Invalid listings go to ``quarantined_listings``.
    """
    require_settings(link_base=link_base)
    fetches = read_stream(workspace, FETCHES, pace).dropna(
        subset=[*ACCOUNT_KEY, *FETCH_ORDER, "url"]
    )
    polls = fetches.select(
        *ACCOUNT_KEY,
        *FETCH_ORDER,
        "url",
        F.when(is_usable_response(), F.col("body")).alias("content"),
    )
    listings = decode_listings(
        read_stream(workspace, LISTINGS, pace).dropna(subset=list(HEADER))
    )
    events = listings.unionByName(polls, allowMissingColumns=True)
    with batch_settings(workspace.spark):
        workspace.together(
            partial(workspace.adopt, DOCS),
            partial(workspace.adopt, ACCOUNTS, missing_ok=True),
        )
        return start_stream(
            workspace,
            events,
            ARRIVALS_TABLE,
            partial(_sync_batch, link_base=link_base),
            pace,
        )


def sync_from_listings_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the listing-driven sync service until it stops, then return the state of every account ever listed.

    Each row has ``is_present``, the account's document create and update counts, its note's hash and its
    document's content. The result matches processing all listings and fetches one by one in event-time order.
    """
    workspace = open_state(spark, input_dir, output_dir)
    start_listing_sync(workspace, link_base, pace).awaitTermination()
    totals = workspace.stored(TOTALS).drop(*LISTING_ORDER)
    accounts = totals.join(workspace.stored(ACCOUNTS), list(ACCOUNT_KEY)).withColumn(
        "doc_id", extract_doc_id("note")
    )
    accounts_with_docs = lookup(accounts, workspace.stored(DOCS), ["doc_id"])
    return accounts_with_docs.select(
        *totals.columns, extract_content_hash("note").alias("note_hash"), "content"
    )


def service_report_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the listing-driven sync service until it stops, then return its per-cycle report.

    ``service_report`` has one row per listing: its user count, and those users' poll counts by outcome (skipped,
    created, unchanged, updated, update failed) up to the next valid listing. It is up to date after every batch,
    and late-arriving rows correct it. ``service_log`` records each batch's count deltas, which may be negative.
    """
    workspace = open_state(spark, input_dir, output_dir)
    start_listing_sync(workspace, link_base, pace).awaitTermination()
    return workspace.stored(REPORT)


def _sync_batch(step: Workspace, batch: DataFrame, link_base: str) -> None:
    n_rows = F.sum(F.greatest(F.array_size("users"), F.lit(1))).alias("n_rows")
    # Content dominates batch size, so it is copied from the landed files straight to the history table only.
    arrivals, metrics = step.write_observed(
        ARRIVALS_TABLE, batch.drop("url", "content"), n_rows
    )
    polls = batch.filter("fetch_id IS NOT NULL").withColumn(
        "new_hash", fingerprint("content")
    )
    with batch_settings(step.spark, metrics["n_rows"] or 0):
        _sync_arrived(step, arrivals, polls, link_base)


def _sync_arrived(
    step: Workspace, arrivals: DataFrame, polls: DataFrame, link_base: str
) -> None:
    listings = arrivals.filter("listing_id IS NOT NULL")
    fetches = arrivals.filter("fetch_id IS NOT NULL")
    valid_listings = listings.filter(F.col("listing_state") == "ok").select(
        *HEADER, "users"
    )
    step.together(
        partial(SEEN_USERS.append, step, _parse_users(valid_listings)),
        partial(SEEN_FETCHES.append, step, polls),
        partial(step.upsert, HEADERS, valid_listings.select(*HEADER).distinct()),
        partial(step.upsert, QUARANTINE, rejected_listings(listings)),
    )
    with scratch_space(step.spark) as stage:
        replayed = replay_periods(step, valid_listings.select(*HEADER), fetches, stage)
        stored_tallies = step.matching(TALLIES, replayed)
        stored_tallies = stored_tallies.select(
            *LISTED_USER, F.struct("fetch_id", *OUTCOME_COUNTS).alias("known")
        )
        joined = replayed.join(stored_tallies, list(LISTED_USER), "left")
        tallies, outcome_deltas = step.write_observed(
            "batch_tallies", joined, *_count_deltas(*OUTCOME_COUNTS)
        )

        rewritten = tallies.filter(_last_write_changed())
        step.upsert_together(
            (WRITES, rewritten, F.col("fetch_id").isNull()), (TALLIES, tallies)
        )
        aggs = F.count("*").alias("n_documents_written"), F.sum(
            byte_length("content")
        ).alias("bytes_written")
        documents, write_metrics = step.write_observed(
            "batch_documents", _rebuild_documents(step, rewritten, stage), *aggs
        )
        accounts = stage(_update_account_totals(step, tallies, link_base))

        step.upsert_together(
            (DOCS, documents, F.col("is_undone")),
            (ORIGINALS, documents.filter("is_first_write")),
        )
        step.upsert_together(
            (ACCOUNTS, accounts.filter("has_new_note")),
            (TOTALS, accounts),
            (REPORT, _build_report(step, listings, tallies)),
        )
    log_batch(step, outcome_deltas | write_metrics)


def _parse_users(listings: DataFrame) -> DataFrame:
    """Parse the named users from valid ``listings``. Only users of large listings are shuffled before parsing."""
    is_large = F.array_size("users") > _USERS_PER_TASK
    return named_users(listings.filter(~is_large), spread=False).unionByName(
        named_users(listings.filter(is_large))
    )


def _count_deltas(*counts: str) -> list[Column]:
    """Return aggregates that sum the replayed counts minus the stored counts."""
    return [
        F.sum(F.col(name) - F.coalesce(f"known.{name}", F.lit(0))).alias(name)
        for name in counts
    ]


def _last_write_changed() -> Column:
    return ~F.col("fetch_id").eqNullSafe(F.col("known.fetch_id"))


def _rebuild_documents(
    step: Workspace, rewritten: DataFrame, stage: Stage
) -> DataFrame:
    """Rebuild each affected document from its latest write, or restore its original state if no writes remain."""
    writes_by_doc = step.at_step(None).matching(WRITES, rewritten).groupBy("doc_id")
    latest_writes = writes_by_doc.agg(
        F.max(F.struct(*FETCH_ORDER)).alias("last"), F.max("title").alias("new_title")
    )
    affected = stage(
        distinct_keys(rewritten, ["doc_id"])
        .join(latest_writes, "doc_id", "left")
        .select("*", "last.*")
    )

    time_ranges = affected.select(
        *(F.unix_micros("fetched_at").alias(bound) for bound in ("start", "end"))
    )
    candidates = SEEN_FETCHES.during(step, time_ranges).filter(
        might_contain(affected, "fetch_id")
    )
    fetches = candidates.join(
        distinct_keys(affected, ["fetch_id"]), "fetch_id", "left_semi"
    )
    documents = lookup(
        affected,
        fetches.select("fetch_id", F.col("content").alias("written")).distinct(),
        ["fetch_id"],
    )
    for table in (DOCS, ORIGINALS):
        documents = documents.join(step.matching(table, affected), "doc_id", "left")
    is_first_write = F.col("existed").isNull()
    existed = F.coalesce("existed", F.col("trashed").isNotNull())
    original = F.when(is_first_write, F.col("content")).otherwise(F.col("original"))
    return documents.select(
        "doc_id",
        F.coalesce("title", "new_title").alias("title"),
        F.coalesce("written", original).alias("content"),
        F.when(F.col("trashed").isNull(), PUBLIC_SHARING)
        .otherwise(F.col("sharing"))
        .alias("sharing"),
        F.coalesce("trashed", F.lit(False)).alias("trashed"),
        existed.alias("existed"),
        original.alias("original"),
        is_first_write.alias("is_first_write"),
        (~existed & F.col("written").isNull()).alias("is_undone"),
    )


def _update_account_totals(
    step: Workspace, tallies: DataFrame, link_base: str
) -> DataFrame:
    """Return the replayed accounts with updated totals. Only an account's latest listing determines its note."""
    note = F.coalesce(
        build_synced_note(doc_link("doc_id", link_base), "new_hash", "username"), "note"
    ).alias("note")
    is_changed = (F.col("known").isNull() | _last_write_changed()).alias("is_news")
    snapshot = F.struct(
        F.struct(*LISTING_ORDER).alias("listing"),
        "is_current",
        is_changed,
        "subscription_url",
        note,
    )
    replayed = tallies.groupBy(*ACCOUNT_KEY).agg(
        F.max(snapshot).alias("last"), *_count_deltas("n_created", "n_updated")
    )

    previous_state = F.struct(
        F.struct(*LISTING_ORDER).alias("listing"),
        "is_present",
        "n_created",
        "n_updated",
    )
    totals = step.matching(TOTALS, tallies).select(
        *ACCOUNT_KEY, previous_state.alias("before")
    )
    is_latest = F.col("before").isNull() | (
        F.col("last.listing") >= F.col("before.listing")
    )
    return replayed.join(totals, list(ACCOUNT_KEY), "left").select(
        *ACCOUNT_KEY,
        "last.subscription_url",
        "last.note",
        (is_latest & F.col("last.is_news")).alias("has_new_note"),
        F.when(is_latest, F.col("last.is_current"))
        .otherwise(F.col("before.is_present"))
        .alias("is_present"),
        *(
            (F.col(name) + F.coalesce(f"before.{name}", F.lit(0))).alias(name)
            for name in ("n_created", "n_updated")
        ),
        F.inline(F.array(F.greatest("last.listing", "before.listing"))),
    )


def _build_report(
    step: Workspace, listings: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Build the report rows for the batch's listings and for listings whose users were replayed."""
    user_counts = listings.select(
        *HEADER, F.array_size("users").cast("long").alias("n_users")
    )
    deltas = tallies.groupBy(*HEADER).agg(*_count_deltas(*OUTCOME_COUNTS))
    stored = step.matching(
        REPORT, listings.select(*HEADER).union(tallies.select(*HEADER))
    )
    combined = stored.unionByName(user_counts, allowMissingColumns=True).unionByName(
        deltas, allowMissingColumns=True
    )
    sums = (F.sum(name).alias(name) for name in OUTCOME_COUNTS)
    return (
        combined.groupBy(*HEADER)
        .agg(F.max("n_users").alias("n_users"), *sums)
        .fillna(0)
    )
