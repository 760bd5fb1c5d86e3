"""Streaming service that keeps documents and notes in sync with incoming fetches.

All state is a max or a logical OR over the fetches seen so far, so it is independent of batching
and arrival order. An account becomes a *writer* once any fetch of its URL differs from its note. A
document holds the content of the latest fetch across its writers.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncline.functions.notes import extract_doc_id, extract_content_hash
from syncline.functions.text import byte_length, digest, fingerprint
from syncline.operators.accounts import extract_state, resolve_urls, upsert_accounts
from syncline.operators.changes import (
    POLL_OUTCOMES,
    attach_contents,
    build_requests,
    classify_changes,
    resolve_changes,
    was_written,
)
from syncline.operators.keyed import latest_per_key, flag_matches
from syncline.operators.store import latest_commands, merge_commands, store_checksum
from syncline.plans.sync.passes import open_state
from syncline.settings import EXAMPLE_LINK_BASE, require_settings
from syncline.sources.fetches import read_contents
from syncline.sources.folders import Stage, scratch_space
from syncline.sources.schemas import (
    ACCOUNT_KEY,
    ACCOUNTS,
    DOCS,
    FETCH_ORDER,
    FETCHES,
    ORIGINS,
    TableSpec,
)
from syncline.sources.tables import Workspace, read_landed
from syncline.streaming.inputs import InputWatcher
from syncline.streaming.journal import log_batch
from syncline.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream

_FETCH_ORDER_SCHEMA = "fetched_at timestamp, fetch_id bigint"

# Each URL's latest usable fetch, and whether its fetches have had more than one hash.
CONTENTS = TableSpec(
    "live_contents",
    f"url string, {_FETCH_ORDER_SCHEMA}, content string, new_hash string, varied boolean",
    ("url",),
)
# Each account's resolved URL, its URL and note as last seen in the input, and its original document id.
# A document is contested if an account with a different URL also references it.
SUBSCRIBERS = TableSpec(
    "subscribers",
    "origin string, username string, url string, input_url string, input_note string, old_doc_id string, "
    "is_writer boolean, is_contested boolean",
    ACCOUNT_KEY,
    sought_by=("url",),
)
# The source fetch of each document's current content, and the digest of that content.
SOURCES = TableSpec(
    "document_sources",
    f"doc_id string, {_FETCH_ORDER_SCHEMA}, origin string, username string, text binary",
    ("doc_id",),
)
ARRIVED = "arrived_contents"
OUTCOMES = "batch_outcomes"


def start_sync_stream(
    workspace: Workspace, link_base: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start the service, which by default checks for new fetches and accounts every 60 seconds.

    A batch plans only the accounts whose URL has new content or whose document is contested, and reads and
    writes only their buckets. All accounts are planned on startup and when the input accounts or origins
    change, so a new account is synced from content fetched before it was added. ``docs`` is written before
    ``accounts``, and then the batch's totals are appended to ``service_log``.
    """
    require_settings(link_base=link_base)
    workspace.adopt(DOCS)
    contents = read_contents(read_stream(workspace, FETCHES, pace)).select(
        "url", *FETCH_ORDER, "content"
    )
    watcher = InputWatcher(workspace, ARRIVED, ACCOUNTS, ORIGINS)
    events = contents.unionByName(watcher.changes(), allowMissingColumns=True)
    query = start_stream(
        workspace,
        events,
        ARRIVED,
        _Service(workspace, watcher, link_base).sync_batch,
        pace,
    )
    watcher.follow(query, pace)
    return query


def sync_service_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the sync service until it stops, then return each account's sync status.

    ``link_state`` is ``existing`` or ``dangling`` for an account that already had a document id,
    ``new`` if the service created its document, and ``none`` otherwise.
    """
    workspace = open_state(spark, input_dir, output_dir)
    start_sync_stream(workspace, link_base, pace).awaitTermination()

    accounts = workspace.stored(SUBSCRIBERS).join(
        workspace.stored(ACCOUNTS), list(ACCOUNT_KEY)
    )
    accounts = attach_contents(accounts, workspace.stored(CONTENTS))
    stored_ids = workspace.stored(DOCS).select(F.col("doc_id").alias("old_doc_id"))
    link_state = (
        F.when(F.col("in_store"), "existing")
        .when(F.col("old_doc_id").isNotNull(), "dangling")
        .when(extract_doc_id("note").isNotNull(), "new")
        .otherwise("none")
    )
    return flag_matches(accounts, stored_ids, ["old_doc_id"], "in_store").select(
        *ACCOUNT_KEY,
        "old_doc_id",
        link_state.alias("link_state"),
        extract_content_hash("note").alias("note_hash"),
        F.col("fetch_id").alias("last_fetch_id"),
    )


class _Service:
    """A single run of the service. New ids are derived from the store's checksum at startup and the batch id."""

    def __init__(self, workspace: Workspace, watcher: InputWatcher, link_base: str):
        self._inputs = watcher
        self._link_base = link_base
        self._stamp = (
            workspace.spark.range(1, numPartitions=1)
            .select(store_checksum(workspace.stored(DOCS)))
            .first()[0]
        )
        self._reconciled: frozenset | None = None

    def sync_batch(self, step: Workspace, batch: DataFrame) -> None:
        """Update the stored contents, record the affected accounts' outcomes, and write their documents and notes."""
        incoming = step.write(ARRIVED, _get_latest_fetches(batch.drop("path").dropna()))
        input_state = self._inputs.state()
        is_rerun = step.wrote(OUTCOMES)
        resolve_outcomes = (
            self._settle_concerned
            if input_state == self._reconciled
            else self._settle_all
        )
        with scratch_space(step.spark) as stage:
            outcomes, metrics = step.write_observed(
                OUTCOMES, resolve_outcomes(step, incoming, stage), *_outcome_counts()
            )
        log_batch(
            step,
            metrics
            | _write_docs_and_notes(step, outcomes.filter("decision IS NOT NULL")),
        )
        self._reconciled = None if is_rerun else input_state

    def _settle_all(
        self, step: Workspace, incoming: DataFrame, stage: Stage
    ) -> DataFrame:
        """Resolve outcomes for all accounts and flag contested documents, which only input changes can introduce."""
        accounts, _ = step.together(
            partial(
                stage, extract_state(_reconcile_accounts(step)).drop("is_contested")
            ),
            partial(step.upsert, CONTENTS, _compute_updated_contents(step, incoming)),
        )
        conflict_flags = accounts.groupBy("doc_id").agg(
            (F.min("url") != F.max("url")).alias("differ")
        )
        flagged = flag_matches(
            accounts,
            conflict_flags.filter("differ"),
            ["doc_id"],
            "is_contested",
            probe=accounts,
        )
        return self._settle(
            step, flagged, step.at_step(None).stored(CONTENTS), step.stored(DOCS)
        )

    def _settle_concerned(
        self, step: Workspace, incoming: DataFrame, stage: Stage
    ) -> DataFrame:
        """Resolve outcomes for affected accounts. Those with unchanged content get no ``decision`` unless contested."""
        contents = stage(_compute_updated_contents(step, incoming))
        flagged = flag_matches(
            step.matching(SUBSCRIBERS, contents),
            contents.filter("has_news"),
            ["url"],
            "has_news",
        )
        subscribers, _ = step.together(
            partial(stage, flagged), partial(step.upsert, CONTENTS, contents)
        )
        needs_sync = F.col("has_news") | F.col("is_contested")
        pending = subscribers.filter(needs_sync)
        up_to_date = subscribers.filter(~needs_sync)
        accounts = pending.join(
            step.matching(ACCOUNTS, pending), list(ACCOUNT_KEY)
        ).withColumn("before", _account_state_struct())
        accounts = stage(extract_state(accounts))
        outcomes = self._settle(step, accounts, contents, step.matching(DOCS, accounts))
        unchanged = up_to_date.select(*ACCOUNT_KEY, F.lit("unchanged").alias("outcome"))
        return outcomes.unionByName(unchanged, allowMissingColumns=True)

    def _settle(
        self, step: Workspace, accounts: DataFrame, contents: DataFrame, docs: DataFrame
    ) -> DataFrame:
        cycle = F.xxhash64(F.lit(self._stamp), F.lit(step.step))
        plan = _classify_accounts(accounts, contents.select(CONTENTS.columns))
        return resolve_changes(plan, docs, self._link_base, cycle, accounts)


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest fetch in the batch, and whether its content hash varies within the batch."""
    hashed = fetches.withColumn("new_hash", fingerprint("content"))
    latest = hashed.groupBy(F.xxhash64("url"), "url").agg(
        F.max(_fetch_struct()).alias("offered"),
        (F.min("new_hash") != F.max("new_hash")).alias("varies"),
    )
    return latest.select("url", "offered", "varies")


def _compute_updated_contents(step: Workspace, incoming: DataFrame) -> DataFrame:
    """Merge incoming fetches with their URLs' stored contents. ``has_news`` flags a change in content or ``varied``."""
    stored = step.matching(CONTENTS, incoming).select(
        "url", _fetch_struct().alias("known"), F.col("varied").alias("had_varied")
    )
    varied = (
        F.col("varies")
        | F.col("had_varied")
        | (F.col("offered.new_hash") != F.col("known.new_hash"))
    )
    merged = incoming.join(stored, "url", "left").withColumn(
        "varied", varied.eqNullSafe(True)
    )
    latest = F.greatest("offered", "known")
    is_unchanged = (latest["content"] == F.col("known.content")) & (
        F.col("varied") == F.col("had_varied")
    )
    return merged.select(
        "url",
        "varied",
        (~is_unchanged.eqNullSafe(True)).alias("has_news"),
        F.inline(F.array(latest)),
    )


def _fetch_struct() -> Column:
    return F.struct(*FETCH_ORDER, "new_hash", "content")


def _reconcile_accounts(step: Workspace) -> DataFrame:
    """Return all stored accounts, merged with new accounts and changed URLs and notes from the input.

    The input is the landed table with job output upserted on top. Rows without an origin or a
    username cannot be synced and are dropped.
    """
    source = read_landed(step.spark, step.input_dir, ACCOUNTS, missing_ok=True)
    source = upsert_accounts(
        source, Workspace(step.spark, step.input_dir, step.input_dir).stored(ACCOUNTS)
    )
    source = source.dropna(subset=list(ACCOUNT_KEY)).select(
        *ACCOUNT_KEY, F.struct("subscription_url", "note").alias("given")
    )
    stored = (
        step.stored(ACCOUNTS)
        .join(step.stored(SUBSCRIBERS), list(ACCOUNT_KEY), "left")
        .withColumn("before", _account_state_struct())
    )
    is_known = F.col("is_writer").isNotNull()

    def resolve_field(field: str, last_seen_column: str) -> Column:
        is_changed = (
            is_known
            & F.col("given").isNotNull()
            & ~F.col(f"given.{field}").eqNullSafe(F.col(last_seen_column))
        )
        return F.when(
            F.col("before").isNull() | is_changed, F.col(f"given.{field}")
        ).otherwise(F.col(field))

    values = {
        "subscription_url": resolve_field("subscription_url", "input_url"),
        "note": resolve_field("note", "input_note"),
    }
    merged = (
        stored.join(source, list(ACCOUNT_KEY), "full").withColumns(values).drop("url")
    )
    is_unchanged = F.struct(*values) == F.struct(
        *(f"before.{field}" for field in values)
    )
    return resolve_urls(merged, step.read(ORIGINS)).withColumns(
        {
            "input_url": F.col("given.subscription_url"),
            "input_note": F.col("given.note"),
            "old_doc_id": F.when(is_known, F.col("old_doc_id")).otherwise(
                extract_doc_id("note")
            ),
            "is_writer": is_known & F.col("is_writer") & is_unchanged,
        }
    )


def _account_state_struct() -> Column:
    return F.struct("subscription_url", "note", *SUBSCRIBERS.columns[2:])


def _classify_accounts(accounts: DataFrame, contents: DataFrame) -> DataFrame:
    """Classify the accounts. Writers get an ``update`` decision even if their latest content matches their note."""
    plan = classify_changes(attach_contents(accounts.drop("given"), contents))
    force_update = (F.col("decision") == "unchanged") & (
        F.col("is_writer") | F.col("varied")
    )
    return plan.withColumn(
        "decision", F.when(force_update, "update").otherwise(F.col("decision"))
    )


def _outcome_counts() -> list[Column]:
    """Return aggregates that count accounts by outcome. An update matching the note's hash counts as unchanged."""
    matches_note = (F.col("decision") == "update") & (
        F.col("new_hash") == F.col("old_hash")
    )
    outcome = F.when(matches_note, "unchanged").otherwise(F.col("outcome"))
    return [F.count_if(outcome == name).alias(f"n_{name}") for name in POLL_OUTCOMES]


def _write_docs_and_notes(
    step: Workspace, outcomes: DataFrame
) -> dict[str, int | None]:
    """Apply each document's latest write, unless it holds a later fetch from another account; then write the notes.

    Returns the count and total bytes of the documents whose content changed.
    """
    order = (*FETCH_ORDER, *ACCOUNT_KEY)
    candidates = outcomes.filter(was_written()).withColumn(
        "doc_id", extract_doc_id("note")
    )
    latest = latest_per_key(
        candidates.select("doc_id", *order, "decision", "cycle", "content"),
        ["doc_id"],
        order,
    )
    stored = step.matching(SOURCES, candidates).select(
        "doc_id", F.struct(*order).alias("held"), F.col("text").alias("old")
    )
    writes = latest.join(stored, "doc_id", "left").withColumn("text", digest("content"))
    version = F.struct(*order)
    is_same_account = F.struct(*ACCOUNT_KEY) == F.struct("held.origin", "held.username")
    writes = writes.filter(
        F.col("held").isNull()
        | (version > F.col("held"))
        | (is_same_account & (version != F.col("held")))
    )
    writes = writes.withColumn(
        "content", F.when(~F.col("text").eqNullSafe(F.col("old")), F.col("content"))
    )
    aggs = F.count("content").alias("n_documents_written"), F.sum(
        byte_length("content")
    ).alias("bytes_written")
    writes, write_metrics = step.write_observed("batch_documents", writes, *aggs)

    commands = latest_commands(
        build_requests(writes.filter(F.col("content").isNotNull()), F.col("cycle"))
    )
    changed = outcomes.withColumn("is_writer", F.col("is_writer") | was_written())
    changed = changed.filter(
        ~_account_state_struct().eqNullSafe(F.col("before"))
    ).withColumn("has_left", F.lit(False))
    # An account whose URL changed must also be deleted from the old URL's bucket.
    moved = changed.filter(
        F.col("before").isNotNull() & ~F.col("url").eqNullSafe(F.col("before.url"))
    )
    subscribers = changed.union(
        moved.withColumns({"url": F.col("before.url"), "has_left": F.lit(True)})
    )
    step.together(
        partial(step.merge, DOCS, commands, merge_commands),
        partial(step.upsert, SOURCES, writes),
        partial(step.upsert, SUBSCRIBERS, subscribers, F.col("has_left")),
    )
    step.upsert(ACCOUNTS, changed)
    return write_metrics
