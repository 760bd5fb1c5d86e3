"""Streaming endpoint that applies raw requests to the document table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.names import CREATED_ID_PATTERN
from syncline.operators.keyed import flag_matches, salted_lookup
from syncline.operators.store import (
    new_document_columns,
    patch_documents,
    rejected_requests,
    route_requests,
    with_target_doc_ids,
)
from syncline.sources.schemas import DOCS, RAW_REQUESTS, REQUEST_ORDER, TableSpec
from syncline.sources.tables import Workspace
from syncline.sources.wire import read_requests
from syncline.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream

ARRIVALS_TABLE = "arrived_requests"
QUARANTINE = TableSpec(
    "rejected_requests",
    "request_id string, seq bigint, received_at timestamp, route string, error string",
    ("request_id",),
    time="received_at",
)
PENDING_REQUESTS = TableSpec(
    "waiting_requests",
    "request_id string, seq bigint, action string, doc_id string, content string",
    ("request_id",),
    sought_by=("doc_id",),
)
# Log positions of each document's creation and latest content write. Other jobs write ``docs`` but not this table.
PROGRESS = TableSpec(
    "document_progress",
    "doc_id string, n_applied bigint, last_seq bigint, "
    "created_seq bigint, created_request_id string, written_seq bigint, written_request_id string",
    DOCS.keys,
)


def request_endpoint_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply each request to ``docs`` exactly once, with the same result as applying them in log order.

    An update or delete that arrives before its document's create is buffered in ``waiting_requests`` until
    the create arrives. Rejected requests go to ``rejected_requests``. Each batch reads and writes only the
    buckets of the documents it references and never shuffles stored content.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    workspace.adopt(DOCS)
    routed = route_requests(
        read_requests(read_stream(workspace, RAW_REQUESTS, pace)), secret
    )
    requests = with_target_doc_ids(routed.dropDuplicates(["request_id"]))
    start_stream(
        workspace, requests, ARRIVALS_TABLE, _apply_batch, pace
    ).awaitTermination()
    docs = (
        workspace.stored(DOCS)
        .join(workspace.stored(PROGRESS), "doc_id", "left")
        .fillna({"n_applied": 0})
    )
    return docs.select("doc_id", "content", "trashed", "n_applied", "last_seq")


def _apply_batch(step: Workspace, batch: DataFrame) -> None:
    staged = step.write(ARRIVALS_TABLE, batch)
    existing_ids = step.matching(DOCS, staged).select("doc_id")
    new_docs = _new_documents(staged.filter(F.col("action") == "create")).join(
        existing_ids, "doc_id", "left_anti"
    )
    existing_docs = existing_ids.join(step.matching(PROGRESS, staged), "doc_id", "left")
    targets = step.write(
        "batch_targets", existing_docs.unionByName(new_docs, allowMissingColumns=True)
    )

    new_edits = staged.filter(F.col("action") != "create").select(
        *PENDING_REQUESTS.columns, F.lit(False).alias("waited")
    )
    edits = new_edits.unionByName(
        step.matching(PENDING_REQUESTS, targets).withColumn("waited", F.lit(True))
    )
    updated_docs = _apply_edits(targets, edits)
    patches = updated_docs.select(DOCS.columns).dropna(
        how="all", subset=["content", "trashed"]
    )
    step.together(
        partial(step.merge, DOCS, patches, patch_documents),
        partial(step.upsert, PROGRESS, updated_docs),
        partial(step.upsert, QUARANTINE, rejected_requests(staged)),
    )

    # Buffer an edit only if a create request could generate its document ID.
    bufferable = edits.filter(F.col("doc_id").rlike(CREATED_ID_PATTERN))
    bufferable = flag_matches(
        bufferable, targets, ["doc_id"], "exists", probe=bufferable
    )
    step.upsert(
        PENDING_REQUESTS,
        bufferable.filter(F.col("waited") == F.col("exists")),
        removed=F.col("exists"),
    )


def _new_documents(creates: DataFrame) -> DataFrame:
    positions = {
        f"{event}_{name}": F.col(name)
        for event in ("created", "written")
        for name in REQUEST_ORDER
    }
    docs = creates.withColumns(
        {
            **new_document_columns(),
            **positions,
            "n_applied": F.lit(1),
            "last_seq": F.col("seq"),
        }
    )
    return docs.select(*DOCS.columns, *PROGRESS.columns[1:])


def _apply_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply updates and deletes to ``docs``, where null means the stored value is unchanged.

    The aggregation is commutative, so arrival order does not matter.
    """
    edit_position = F.struct(*REQUEST_ORDER)
    doc_positions = docs.select(
        "doc_id", _log_position("created"), _log_position("written")
    )
    is_newer_update = (F.col("action") == "update") & (edit_position > F.col("written"))
    aggregated_edits = (
        salted_lookup(edits, doc_positions, ["doc_id"], "inner")
        .filter(edit_position > F.col("created"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_edits"),
            F.max("seq").alias("edited_seq"),
            F.bool_or(F.col("action") == "delete").alias("deleted"),
            F.max(F.when(is_newer_update, F.struct(*REQUEST_ORDER, "content"))).alias(
                "update"
            ),
        )
    )
    merged = docs.join(aggregated_edits, "doc_id", "left").fillna(
        {"n_applied": 0, "n_edits": 0, "deleted": False}
    )
    return merged.withColumns(
        {
            "content": F.coalesce("update.content", "content"),
            "trashed": F.col("trashed") | F.col("deleted"),
            "n_applied": F.col("n_applied") + F.col("n_edits"),
            "last_seq": F.greatest("last_seq", "edited_seq"),
            **{
                f"written_{name}": F.coalesce(f"update.{name}", f"written_{name}")
                for name in REQUEST_ORDER
            },
        }
    )


def _log_position(event: str) -> Column:
    """Return the log position of ``event``. Snapshot documents have null fields, which sort before all requests."""
    return F.struct(
        *(F.col(f"{event}_{name}").alias(name) for name in REQUEST_ORDER)
    ).alias(event)
