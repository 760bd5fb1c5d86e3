"""Sync against a remote document store in two phases: build outgoing requests, then apply the replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.operators import changes
from syncline.operators.accounts import get_referenced_doc_ids
from syncline.operators.keyed import latest_per_key, lookup
from syncline.plans.sync.passes import open_state, plan_pass
from syncline.settings import EXAMPLE_LINK_BASE
from syncline.sources.fetches import latest_fingerprints
from syncline.sources.folders import staged
from syncline.sources.schemas import (
    ACCOUNT_KEY,
    ACCOUNTS,
    FETCHES,
    ORIGINS,
    REPLIES,
    REPLY_ORDER,
)
from syncline.sources.tables import Workspace, read_table
from syncline.sources.wire import read_responses, request_body


def request_outbox(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the outgoing requests for a sync pass's changes, with the secret omitted.

    ``outbox`` holds the pending requests, one JSON body per line. It is rewritten only when they
    change, so rerunning a pass does not add duplicate requests.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    requests = changes.build_requests(plan_pass(workspace), cycle=F.lit(0))
    outbox = staged(requests.drop("request_id", "seq")).withColumn(
        "body", request_body()
    )
    checksum = outbox.select(
        F.hex(F.bit_xor(F.xxhash64(*ACCOUNT_KEY, "body")))
    ).first()[0]
    workspace.at_step(f"due{checksum or 0}").write(
        "outbox", outbox.select("body"), "text"
    )
    return outbox


def write_back_notes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE,
) -> DataFrame:
    """Write links and hashes to the notes of accounts whose latest reply acknowledges their write.

    Other accounts keep their existing note and are therefore retried. Writes ``reply_outcomes`` and ``accounts``.
    """
    workspace = open_state(spark, input_dir, output_dir)
    outcomes = workspace.write("reply_outcomes", _apply_replies(workspace, link_base))
    workspace.write(ACCOUNTS.name, outcomes.select(ACCOUNTS.columns))
    return outcomes.select(*ACCOUNT_KEY, "outcome", "note")


def store_refusals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count error replies by origin and reason, to distinguish quota errors from outages."""
    failures = (
        read_responses(read_table(spark, input_dir, REPLIES))
        .filter(~F.col("ok"))
        .distinct()
    )
    return failures.groupBy(
        "origin", F.coalesce("error", F.lit("no reason given")).alias("reason")
    ).agg(
        F.count("*").alias("n_replies"),
        F.count_distinct("username").alias("n_accounts"),
        F.min("replied_at").alias("first_at"),
        F.max("replied_at").alias("last_at"),
    )


def stranded_documents(
    spark: SparkSession, input_dir: str, *, link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Find orphaned documents that the remote store reports as created but no note references after write-back.

    A duplicate or unnecessary create request leaves an orphan that stays public and is never updated.
    """
    workspace = Workspace(spark, input_dir)
    created = read_responses(workspace.read(REPLIES)).filter(
        F.col("ok") & F.col("doc_id").isNotNull()
    )
    orphaned = lookup(
        created,
        get_referenced_doc_ids(_apply_replies(workspace, link_base)),
        ["doc_id"],
        "left_anti",
    )
    return orphaned.groupBy("doc_id", *ACCOUNT_KEY).agg(
        F.min("replied_at").alias("created_at")
    )


def _apply_replies(workspace: Workspace, link_base: str) -> DataFrame:
    fingerprints = latest_fingerprints(workspace.read(FETCHES))
    plan = changes.plan_changes(
        workspace.read(ACCOUNTS), workspace.read(ORIGINS), fingerprints
    )
    responses = read_responses(
        latest_per_key(workspace.read(REPLIES), ACCOUNT_KEY, REPLY_ORDER)
    )
    return changes.write_back_notes(plan, responses, link_base)
