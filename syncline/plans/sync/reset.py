"""Reset jobs: clear account notes so that the next sync pass creates new documents and links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.notes import extract_doc_id
from syncline.functions.text import null_to_empty
from syncline.operators.accounts import (
    get_linked_accounts,
    reset_notes,
    upsert_accounts,
)
from syncline.operators.keyed import lookup
from syncline.plans.sync.passes import SyncPass, open_state, plan_pass
from syncline.settings import EXAMPLE_LINK_BASE, require_confirmation
from syncline.sources.listings import decode_listings, latest_listings, listed_users
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, DOCS, LISTINGS


def clear_notes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    origin: str | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Clear the note of every user in the latest listing of one origin, or of all origins.

    This also deletes manually entered text, so ``confirm`` is required. Origins whose latest listing
    is invalid are skipped. Writes ``cleared_notes``, ``accounts`` and ``cleared_per_origin``;
    documents are not modified.
    """
    require_confirmation(confirm)
    workspace = open_state(spark, input_dir, output_dir)
    listings = workspace.read(LISTINGS)
    if origin is not None:
        listings = listings.filter(F.col("origin") == origin)
    users = listed_users(decode_listings(latest_listings(listings))).select(
        *ACCOUNTS.columns,
        (null_to_empty("note") != "").alias("had_note"),
        extract_doc_id("note").alias("released_doc_id"),
    )
    cleared = workspace.write("cleared_notes", reset_notes(users))
    workspace.write_together(
        accounts=upsert_accounts(workspace.read(ACCOUNTS, missing_ok=True), cleared),
        cleared_per_origin=cleared.groupBy("origin").agg(
            F.count("*").alias("n_cleared")
        ),
    )
    return cleared


def rehearse_reset(
    spark: SparkSession, input_dir: str, *, origin: str | None = None
) -> DataFrame:
    """Dry-run the reset in scratch space to preview the notes it would clear and the documents it would unlink."""
    return clear_notes(spark, input_dir, origin=origin, confirm=True)


def reset_and_resync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE,
) -> DataFrame:
    """Regenerate every link by clearing all account notes and then running a sync pass.

    Existing documents are not modified; ``abandoned_doc_id`` is the account's previously linked document.
    """
    workspace = open_state(spark, input_dir, output_dir)
    accounts = workspace.read(ACCOUNTS).distinct()
    old_links = lookup(
        get_linked_accounts(accounts), workspace.read(DOCS), ["doc_id"], "left_semi"
    )
    workspace.write(ACCOUNTS.name, reset_notes(accounts))
    outcomes = SyncPass(workspace).run(plan_pass(workspace), link_base)

    titles = workspace.read(DOCS).select("doc_id", "title")
    return (
        lookup(
            outcomes.withColumn("doc_id", extract_doc_id("note")), titles, ["doc_id"]
        )
        .join(
            old_links.select(*ACCOUNT_KEY, F.col("doc_id").alias("abandoned_doc_id")),
            list(ACCOUNT_KEY),
            "left",
        )
        .select(
            *ACCOUNT_KEY, "outcome", "title", "new_hash", "abandoned_doc_id", "note"
        )
    )
