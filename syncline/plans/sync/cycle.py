"""End-to-end sync passes against the document table."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.notes import extract_doc_id, extract_content_hash
from syncline.functions.text import null_to_empty
from syncline.operators.changes import plan_changes, resolve_changes, was_written
from syncline.operators.keyed import flag_matches
from syncline.plans.sync.passes import OUTCOMES, SyncPass, open_state, plan_pass
from syncline.settings import EXAMPLE_LINK_BASE, require_settings
from syncline.sources.fetches import latest_contents
from syncline.sources.folders import staged
from syncline.sources.listings import (
    count_users,
    decode_listings,
    latest_listings,
    listed_users,
    rejected_elements,
    rejected_listings,
)
from syncline.sources.schemas import (
    ACCOUNT_KEY,
    ACCOUNTS,
    DOCS,
    FETCHES,
    LISTINGS,
    ORIGINS,
    TableSpec,
)
from syncline.sources.tables import Workspace, read_landed

LISTED_ACCOUNTS = TableSpec("listed_accounts", ACCOUNTS.schema, ACCOUNT_KEY)


def sync_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Run one sync pass from raw listings and fetches, and return each listed user's outcome and note.

    Only each origin's latest listing is used; if it is invalid, it is quarantined and the origin is
    skipped for this pass. Writes ``quarantined_listings``, ``user_counts``, ``listed_accounts``,
    ``outcomes``, ``docs`` and ``accounts``. Rerunning with the same output directory is idempotent.
    """
    require_settings(input_dir=input_dir, link_base=link_base)
    workspace = open_state(spark, input_dir, output_dir)
    listings = staged(decode_listings(latest_listings(workspace.read(LISTINGS))))
    rejected = rejected_listings(listings).unionByName(
        rejected_elements(listings), allowMissingColumns=True
    )
    previous_accounts = workspace.stored(LISTED_ACCOUNTS)
    users = listed_users(listings)
    all_accounts, _, _ = workspace.write_together(
        listed_accounts=_merge_listed_accounts(previous_accounts, users),
        quarantined_listings=rejected,
        user_counts=count_users(listings),
    )
    accounts = _with_stored_notes(workspace, all_accounts.filter("is_listed"))
    outcomes = SyncPass(workspace).run(
        plan_pass(workspace, accounts), link_base, accounts
    )
    return outcomes.select(
        *ACCOUNT_KEY, "outcome", F.col("doc_id").alias("old_doc_id"), "new_hash", "note"
    )


def sync_document_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Run one sync pass over the account table, and return all stored documents with their change type.

    ``change`` is ``created``, ``updated`` or ``kept``. ``doc_ref`` is ``origin/username`` for a new
    document and the document ID otherwise.
    """
    workspace = open_state(spark, input_dir, output_dir)
    outcomes = SyncPass(workspace).run(plan_pass(workspace), link_base)
    changed_docs = outcomes.filter(was_written()).select(
        extract_doc_id("note").alias("doc_id"),
        F.col("outcome").alias("change"),
        F.when(F.col("outcome") == "created", F.concat_ws("/", *ACCOUNT_KEY)).alias(
            "made_for"
        ),
    )
    docs = (
        workspace.read(DOCS)
        .join(changed_docs.distinct(), "doc_id", "left")
        .fillna({"change": "kept"})
    )
    doc_ref = F.coalesce("made_for", "doc_id").alias("doc_ref")
    return docs.select(
        doc_ref, "doc_id", "change", "title", "content", "sharing", "trashed"
    )


def sync_resume_after_stop(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Simulate a crash between the document and note writes, resume the pass, and audit the result.

    Recovery relies only on persisted state. The per-origin counts compare the final tables with
    those from before the pass, and match the counts of an uninterrupted pass.
    """
    workspace = open_state(spark, input_dir, output_dir)
    old_notes = (
        workspace.read(ACCOUNTS)
        .select(*ACCOUNT_KEY, F.col("note").alias("old_note"))
        .distinct()
    )
    old_docs = workspace.read(DOCS)
    interrupted_pass = SyncPass(workspace)
    interrupted_pass.record(resolve_changes(plan_pass(workspace), old_docs, link_base))
    interrupted_pass.write_documents()

    recovered_workspace = open_state(spark, input_dir, workspace.output_dir)
    new_docs = recovered_workspace.read(DOCS).join(old_docs, "doc_id", "left_anti")
    accounts = (
        recovered_workspace.read(ACCOUNTS)
        .join(old_notes, list(ACCOUNT_KEY))
        .join(
            recovered_workspace.read(OUTCOMES).select(*ACCOUNT_KEY, "new_hash"),
            list(ACCOUNT_KEY),
        )
        .withColumn("doc_id", extract_doc_id("note"))
    )
    is_pending = F.col("new_hash").isNotNull() & ~extract_content_hash(
        "note"
    ).eqNullSafe(F.col("new_hash"))
    return (
        flag_matches(accounts, new_docs, ["doc_id"], "names_new_doc")
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_if("names_new_doc").alias("docs_created"),
            F.count_if(~F.col("note").eqNullSafe(F.col("old_note"))).alias(
                "notes_rewritten"
            ),
            F.count_if(is_pending).alias("still_pending"),
        )
    )


def sync_until_stable(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Rerun the sync on its own output until a pass makes no changes, and count outcomes per pass and origin.

    Failures left in the last pass come from notes that reference an unknown document, which retries cannot fix.
    """
    workspace = open_state(spark, input_dir, output_dir)
    contents = staged(latest_contents(workspace.read(FETCHES)))
    pass_outcomes = []
    for pass_no in count(1):
        plan = plan_changes(workspace.read(ACCOUNTS), workspace.read(ORIGINS), contents)
        outcomes = SyncPass(workspace).run(plan, link_base)
        pass_outcomes.append(
            outcomes.select(F.lit(pass_no).alias("pass_no"), "origin", "outcome")
        )
        if outcomes.filter(was_written()).isEmpty():
            break
    return (
        reduce(DataFrame.unionByName, pass_outcomes)
        .groupBy("pass_no", "origin", "outcome")
        .agg(F.count("*").alias("n"))
    )


def _merge_listed_accounts(previous_accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Upsert ``users`` into ``previous_accounts``, flagging them ``is_listed``; ``last_note`` is the previous note."""
    values = F.struct("subscription_url", "note")
    joined = users.select(*ACCOUNT_KEY, values.alias("now")).join(
        previous_accounts.select(*ACCOUNT_KEY, values.alias("before")),
        list(ACCOUNT_KEY),
        "full",
    )
    return joined.select(
        *ACCOUNT_KEY,
        F.inline(F.array(F.coalesce("now", "before"))),
        F.col("now").isNotNull().alias("is_listed"),
        F.when(F.col("before").isNotNull(), null_to_empty("before.note")).alias(
            "last_note"
        ),
    )


def _with_stored_notes(workspace: Workspace, users: DataFrame) -> DataFrame:
    """Override the listed users' notes with stored notes from earlier passes that have not reached the panel yet.

    A listed note that changed since the last pass was edited on the panel and takes precedence. A note
    listed for the first time also takes precedence, unless a job has rewritten the account's original input note.
    """
    if not workspace.versions(ACCOUNTS.name):
        return users.select(ACCOUNTS.columns)
    stored = workspace.stored(ACCOUNTS).select(
        *ACCOUNT_KEY, F.col("note").alias("stored_note")
    )
    landed = read_landed(
        workspace.spark, workspace.input_dir, ACCOUNTS, missing_ok=True
    )
    stored = stored.join(
        landed.select(*ACCOUNT_KEY, F.col("note").alias("landed_note")).distinct(),
        list(ACCOUNT_KEY),
        "left",
    )
    use_listed_note = F.coalesce(
        F.col("last_note") != null_to_empty("note"),
        F.col("stored_note") == F.col("landed_note"),
    )
    note = F.when(use_listed_note, F.col("note")).otherwise(
        F.coalesce("stored_note", "note")
    )
    return staged(
        users.join(stored, list(ACCOUNT_KEY), "left")
        .withColumn("note", note)
        .select(ACCOUNTS.columns)
    )
