"""Rebuild current or historical document store state by replaying the request log over a snapshot."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.text import digest, fingerprint
from syncline.functions.times import timestamp_literal
from syncline.operators.keyed import lookup
from syncline.operators.store import (
    effective_commands,
    is_accepted,
    latest_commands,
    merge_commands,
    rejected_requests,
    replay_requests,
)
from syncline.operators.timeline import Timeline, analyse_timelines
from syncline.plans.endpoint.routing import read_routed_requests
from syncline.settings import EXAMPLE_RESTORE_TIME
from syncline.sources.folders import staged
from syncline.sources.schemas import DOCS, RAW_REQUESTS, REQUEST_ORDER
from syncline.sources.tables import Workspace, read_table


def request_log_replay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Apply the request log to the store in ``store_dir`` (default: ``input_dir``) and write ``docs``.

    Rejected requests go to ``rejected_requests``. Document IDs are derived from their create requests, so
    replaying a log over its own output adds no documents. If the store is in the output directory, only the
    buckets of documents referenced in the log are read and written.
    """
    workspace = Workspace(spark, store_dir or input_dir, output_dir)
    requests = staged(read_routed_requests(spark, input_dir, secret).distinct())
    if workspace.input_dir == workspace.output_dir or not workspace.versions(DOCS.name):
        write_docs = partial(
            workspace.merge,
            DOCS,
            latest_commands(requests.filter(is_accepted())),
            merge_commands,
        )
    else:
        write_docs = partial(
            workspace.replace,
            DOCS,
            replay_requests(read_table(spark, workspace.input_dir, DOCS), requests),
        )
    workspace.together(
        write_docs,
        partial(workspace.write, "rejected_requests", rejected_requests(requests)),
    )
    return workspace.stored(DOCS)


def documents_as_of(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    restore_time: datetime = EXAMPLE_RESTORE_TIME,
    secret: str | None = None,
) -> DataFrame:
    """Restore the store by replaying requests received before ``restore_time``, and write ``restored_docs``.

    ``changed_since`` flags documents whose content or trashed status differs after replaying the full log.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    snapshot = read_table(spark, input_dir, DOCS)
    commands = staged(
        read_routed_requests(spark, input_dir, secret).filter(is_accepted()).distinct()
    )
    prior_commands = commands.filter(
        F.col("received_at") < timestamp_literal(restore_time)
    )
    restored = workspace.write(
        "restored_docs", replay_requests(snapshot, prior_commands)
    )

    state = F.struct(digest("content").alias("text"), "trashed")
    final_states = replay_requests(snapshot, commands).select(
        "doc_id", state.alias("final_state")
    )
    has_changed = state != F.col("final_state")
    return restored.join(final_states, "doc_id").select(
        "doc_id", "content", "trashed", has_changed.alias("changed_since")
    )


def request_log_compaction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Compact the request log to each document's create, last update and first delete.

    Replaying these requests rebuilds the same store. They are written in raw form to ``compacted_requests``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    accepted = read_routed_requests(spark, input_dir, secret).filter(is_accepted())
    commands = staged(
        accepted.select(*REQUEST_ORDER, "route", "action", "doc_id").distinct()
    )
    log_position = F.struct(*REQUEST_ORDER)
    compacted = staged(
        effective_commands(commands, read_table(spark, input_dir, DOCS))
        .groupBy("doc_id", "action")
        .agg(
            F.when(F.col("action") == "update", F.max(log_position))
            .otherwise(F.min(log_position))
            .alias("kept")
        )
        .select("kept.request_id", "kept.seq", "action", "doc_id")
    )
    raw_requests = lookup(
        read_table(spark, input_dir, RAW_REQUESTS),
        compacted,
        ["request_id"],
        "left_semi",
    )
    workspace.write("compacted_requests", raw_requests.distinct())
    return compacted


def document_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Build each document's version history, with one numbered revision per applied request.

    ``redundant`` flags no-op revisions. The written ``document_versions`` table also includes the content.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    snapshot = read_table(spark, input_dir, DOCS)
    accepted = staged(
        read_routed_requests(spark, input_dir, secret).filter(is_accepted()).distinct()
    )
    is_delete = F.col("action") == "delete"

    # Snapshot rows have null ordering columns, so they sort first and provide each document's initial state.
    initial_states = snapshot.select(
        "doc_id",
        F.col("content").alias("set_content"),
        F.col("trashed").alias("set_trashed"),
    )
    changes = effective_commands(accepted, snapshot).select(
        "doc_id",
        *REQUEST_ORDER,
        "action",
        F.when(~is_delete, F.col("content")).alias("set_content"),
        F.when(F.col("action") != "update", is_delete).alias("set_trashed"),
    )
    steps = changes.unionByName(initial_states, allowMissingColumns=True)
    revisions = analyse_timelines(
        steps,
        ["doc_id"],
        REQUEST_ORDER,
        _build_revisions,
        probe=accepted.dropna(subset="doc_id"),
    )
    return workspace.write("document_versions", revisions).drop("content")


def _build_revisions(steps: DataFrame, timeline: Timeline) -> DataFrame:
    is_request = F.col("request_id").isNotNull()
    state = F.struct("content", "trashed")
    with_state = timeline.running(
        steps,
        sums={"version": is_request.cast("long")},
        fills={"content": "set_content", "trashed": "set_trashed"},
    )
    with_previous_state = timeline.neighbours(with_state, previous={"before": state})
    return with_previous_state.filter(is_request).select(
        "doc_id",
        "version",
        "request_id",
        "action",
        fingerprint("content").alias("content_hash"),
        "trashed",
        state.eqNullSafe(F.col("before")).alias("redundant"),
        "content",
    )
