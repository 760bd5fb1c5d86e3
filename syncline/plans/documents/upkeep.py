"""Cleanup and repair jobs for the store, needed because a sync pass never deletes or replaces a document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.text import byte_length, digest, null_to_empty
from syncline.operators.accounts import extract_state, get_referenced_doc_ids
from syncline.operators.changes import resolve_changes
from syncline.operators.keyed import lookup, flag_matches, salted_lookup
from syncline.operators.store import apply_deletes
from syncline.plans.sync.passes import SyncPass, open_state, plan_pass
from syncline.settings import EXAMPLE_LINK_BASE
from syncline.sources.folders import staged
from syncline.sources.listings import current_users
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, DOCS, LISTINGS, ORIGINS
from syncline.sources.tables import Workspace


def orphan_document_cleanup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trash documents that are not referenced by the account table or any origin's latest valid listing.

    Account resets and user removals leave these publicly readable. Writes ``delete_requests`` and ``docs``.
    """
    workspace = open_state(spark, input_dir, output_dir)
    notes = (
        workspace.read(ACCOUNTS)
        .select("note")
        .union(current_users(workspace.read(LISTINGS)).select("note"))
    )
    doc_sizes = workspace.read(DOCS).select(
        "doc_id", "trashed", byte_length(null_to_empty("content")).alias("n_bytes")
    )
    trashed = F.col("trashed")
    in_use = F.col("in_use")
    cleanup_plan = flag_matches(
        doc_sizes, get_referenced_doc_ids(notes), ["doc_id"], "in_use"
    ).select(
        "doc_id",
        F.when(trashed, "already_trashed")
        .when(in_use, "kept")
        .otherwise("trashed_now")
        .alias("action"),
        (trashed | ~in_use).alias("trashed"),
        F.when(trashed | in_use, 0).otherwise(F.col("n_bytes")).alias("freed_bytes"),
    )
    cleanup_plan = staged(cleanup_plan)
    _trash_documents(workspace, cleanup_plan)
    return cleanup_plan


def retired_origin_cleanup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove the accounts of origins that are no longer configured, and trash their documents.

    Documents referenced by a remaining account are retained. Writes ``delete_requests``, ``docs`` and
    then ``accounts``, so an interrupted run can be safely retried.
    """
    workspace = open_state(spark, input_dir, output_dir)
    accounts = workspace.read(ACCOUNTS)
    origins = workspace.read(ORIGINS)
    remaining = lookup(accounts, origins, ["origin"], "left_semi")
    retired = extract_state(lookup(accounts, origins, ["origin"], "left_anti")).select(
        *ACCOUNT_KEY, "doc_id"
    )
    action = (
        F.when(F.col("trashed"), "already_trashed")
        .when(F.col("in_use"), "kept_in_use")
        .otherwise("trashed_now")
    )
    docs = flag_matches(
        workspace.read(DOCS), get_referenced_doc_ids(remaining), ["doc_id"], "in_use"
    )
    cleanup_plan = lookup(
        retired.distinct(), docs.select("doc_id", action.alias("action")), ["doc_id"]
    )
    cleanup_plan = staged(
        cleanup_plan.fillna({"action": "no_document"}).select(
            *ACCOUNT_KEY, "doc_id", "action"
        )
    )
    _trash_documents(workspace, cleanup_plan)
    workspace.write(ACCOUNTS.name, remaining.distinct())
    return cleanup_plan


def broken_link_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Create a new document for each account whose note references a missing or trashed one.

    Accounts without content are marked ``waiting``. The repair is written as a regular sync pass that
    excludes changes to all other accounts.
    """
    workspace = open_state(spark, input_dir, output_dir)
    trashed = F.col("trashed")
    problem = F.when(F.col("doc_id").isNotNull() & trashed.isNull(), "missing").when(
        trashed, "trashed"
    )
    decision = F.when(
        problem.isNotNull() & F.col("content").isNotNull(), "create"
    ).otherwise("skip")
    plan = lookup(
        plan_pass(workspace),
        workspace.read(DOCS).select("doc_id", "trashed"),
        ["doc_id"],
    )
    outcomes = SyncPass(workspace).run(
        plan.withColumns({"problem": problem, "decision": decision}), link_base
    )
    return outcomes.filter(F.col("problem").isNotNull()).select(
        *ACCOUNT_KEY,
        F.col("doc_id").alias("old_doc_id"),
        "problem",
        F.when(F.col("outcome") == "created", "recreated")
        .otherwise("waiting")
        .alias("outcome"),
        "new_hash",
        "note",
    )


def wrong_text_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Repair links to untrashed documents that serve the wrong content, checking the document rather than the note.

    Each document's owner is chosen from the referencing accounts that have content, preferring matching content
    and then the highest account key. The owner's document is ``kept`` or ``rewritten``, and every other account is
    ``split`` into a new document. Accounts without content are marked ``waiting``. The job is idempotent.
    """
    workspace = open_state(spark, input_dir, output_dir)
    docs = workspace.read(DOCS)
    links = extract_state(workspace.read(ACCOUNTS))
    doc_digests = docs.filter(~F.col("trashed")).select(
        "doc_id", digest("content").alias("held")
    )
    linked = salted_lookup(
        plan_pass(workspace), doc_digests, ["doc_id"], "inner", probe=links
    )
    candidates = staged(
        linked.withColumn("is_held", digest("content").eqNullSafe(F.col("held")))
    )

    has_content = F.col("content").isNotNull()
    priority = F.struct("is_held", *ACCOUNT_KEY)
    repair = F.col("repair")
    owners = (
        candidates.filter(has_content)
        .groupBy("doc_id")
        .agg(F.max(priority).alias("owner"))
    )
    action = (
        F.when(~has_content, "waiting")
        .when(priority != F.col("owner"), "split")
        .when(F.col("is_held"), "kept")
    )
    classified = salted_lookup(candidates, owners, ["doc_id"]).withColumn(
        "repair", action.otherwise("rewritten")
    )
    decision = (
        F.when(repair == "split", "create")
        .when(repair == "rewritten", "update")
        .otherwise(F.col("decision"))
    )
    preserved_note = F.when(
        (repair != "split") & (F.col("decision") == "unchanged"), F.col("note")
    )
    plan = classified.withColumns({"decision": decision, "right_note": preserved_note})

    sync_pass = SyncPass(workspace)
    resolved = resolve_changes(plan, docs, link_base, accounts=candidates)
    outcomes = sync_pass.record(
        resolved.withColumn("note", F.coalesce("right_note", "note"))
    )
    sync_pass.finish()
    return outcomes.select(
        *ACCOUNT_KEY,
        F.col("doc_id").alias("old_doc_id"),
        repair.alias("outcome"),
        "new_hash",
        "note",
    )


def _trash_documents(workspace: Workspace, cleanup_plan: DataFrame) -> None:
    """Write one delete request per document marked ``trashed_now``, and apply the requests to ``docs``."""
    target_ids = (
        cleanup_plan.filter(F.col("action") == "trashed_now")
        .select("doc_id")
        .distinct()
    )
    deletes = workspace.write(
        "delete_requests",
        target_ids.select(F.lit("delete").alias("action"), "doc_id"),
        "json",
    )
    workspace.merge(DOCS, deletes, apply_deletes)
