"""Parse, back up, migrate and recover the account notes that store sync state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.names import document_title, build_qualified_name
from syncline.functions.notes import (
    doc_link,
    extract_link_bases,
    classify_note,
    build_synced_note,
    replace_link_base,
)
from syncline.functions.text import digest, fingerprint
from syncline.operators.accounts import (
    extract_state,
    merge_notes,
    get_referenced_doc_ids,
)
from syncline.operators.changes import predict_outcomes, was_written
from syncline.operators.keyed import lookup
from syncline.operators.store import is_public
from syncline.plans.sync.passes import open_state
from syncline.plans.sync.preview import plan_dry_run
from syncline.settings import EXAMPLE_LINK_BASE, EXAMPLE_MIRROR_BASE, require_settings
from syncline.sources.fetches import read_contents
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, DOCS, FETCHES
from syncline.sources.tables import Workspace, read_table


def note_state(
    spark: SparkSession, input_dir: str, *, link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Extract the document ID and last synced hash from each account's note, and classify the note's format."""
    accounts = extract_state(read_table(spark, input_dir, ACCOUNTS))
    note_format = classify_note(F.col("note"), F.col("username"), link_base)
    return accounts.select(
        *ACCOUNT_KEY, "doc_id", "old_hash", note_format.alias("form")
    ).distinct()


def free_text_backup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Save the notes that hold anything hand-written to ``note_backup``.

    A write replaces the whole note; ``at_risk`` marks those that the next pass would destroy.
    """
    outcomes = predict_outcomes(
        plan_dry_run(spark, input_dir), read_table(spark, input_dir, DOCS)
    )
    has_manual_text = classify_note(F.col("note"), F.col("username"), link_base).isin(
        "linked", "free_text"
    )
    backup = outcomes.filter(has_manual_text).select(
        *ACCOUNT_KEY, "note", was_written().alias("at_risk")
    )
    return Workspace(spark, input_dir, output_dir).write("note_backup", backup)


def link_base_migration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    new_base: str = EXAMPLE_MIRROR_BASE
) -> DataFrame:
    """Rewrite all document links in notes to use ``new_base`` and write ``accounts``.

    IDs, hashes and surrounding text are preserved, so sync decisions are unaffected. ``n_moved`` counts
    the links in each note that had a different base URL.
    """
    require_settings(new_base=new_base)
    workspace = open_state(spark, input_dir, output_dir)
    n_moved = F.coalesce(
        F.array_size(F.array_remove(extract_link_bases("note"), new_base)), F.lit(0)
    )
    accounts = workspace.read(ACCOUNTS).distinct()
    migrated = accounts.withColumns(
        {"note": replace_link_base("note", new_base), "n_moved": n_moved}
    )
    workspace.write(ACCOUNTS.name, migrated.select(ACCOUNTS.columns))
    return migrated.select(*ACCOUNT_KEY, "note", "n_moved")


def note_recovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE
) -> DataFrame:
    """Relink accounts whose note was lost to their original document, so existing links keep working.

    A candidate is a public, unreferenced document that matches the account's title and previously
    fetched content, and matches no other unlinked account. The candidate with the lowest ID is selected.
    Writes ``recovered_notes`` and ``accounts``; documents are not modified.
    """
    workspace = open_state(spark, input_dir, output_dir)
    accounts = workspace.read(ACCOUNTS).distinct()
    unlinked = (
        extract_state(accounts)
        .filter(F.col("doc_id").isNull())
        .select(*ACCOUNT_KEY, "note")
    )
    orphans = (
        workspace.read(DOCS)
        .filter(is_public())
        .join(get_referenced_doc_ids(accounts), "doc_id", "left_anti")
    )
    joined = unlinked.join(
        _find_candidate_documents(unlinked, orphans, workspace.read(FETCHES)),
        list(ACCOUNT_KEY),
        "left",
    )
    rebuilt_note = build_synced_note(
        doc_link("least.doc_id", link_base), "least.doc_hash", "username"
    )
    recovered = joined.fillna({"n_candidates": 0}).select(
        *ACCOUNT_KEY,
        "n_candidates",
        "least.doc_id",
        F.coalesce(rebuilt_note, "note").alias("note")
    )
    recovered = workspace.write("recovered_notes", recovered)
    workspace.write(ACCOUNTS.name, merge_notes(accounts, recovered))
    return recovered


def _find_candidate_documents(
    unlinked: DataFrame, docs: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return ``n_candidates`` and the lowest-ID candidate (``least``) for each unlinked account with a match.

    Both sides are aggregated to one row per title and content digest before the join. This avoids a
    many-to-many row explosion when duplicate documents match multiple accounts.
    """
    text_digest = digest("content").alias("text")
    fetched = lookup(
        read_contents(fetches).select(*ACCOUNT_KEY, text_digest).distinct(),
        unlinked,
        ACCOUNT_KEY,
        "left_semi",
    )
    account_groups = fetched.groupBy(
        "text", document_title(build_qualified_name()).alias("title")
    ).agg(
        F.count("*").alias("n_claims"), F.min(F.struct(*ACCOUNT_KEY)).alias("account")
    )
    doc_groups = docs.groupBy(text_digest, "title").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct("doc_id", fingerprint("content").alias("doc_hash"))).alias(
            "least"
        ),
    )
    return (
        account_groups.filter(F.col("n_claims") == 1)
        .join(doc_groups, ["text", "title"])
        .groupBy("account.origin", "account.username")
        .agg(F.sum("n_copies").alias("n_candidates"), F.min("least").alias("least"))
    )
