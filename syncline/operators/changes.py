"""Change detection and write-back: build requests from accounts and contents, then update account notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.functions.names import (
    build_account_request_id,
    derive_doc_id,
    build_qualified_name,
)
from syncline.functions.notes import doc_link, build_synced_note
from syncline.operators.accounts import extract_state, resolve_urls, add_skip_reason
from syncline.operators.keyed import flag_matches, salted_lookup
from syncline.operators.store import store_checksum
from syncline.sources.schemas import ACCOUNT_KEY, FETCH_ORDER

# Possible outcomes of a poll against the document table, and their count columns.
POLL_OUTCOMES = ("skipped", "created", "unchanged", "updated", "update_failed")
OUTCOME_COUNTS = tuple(f"n_{outcome}" for outcome in POLL_OUTCOMES)


def needs_write() -> Column:
    """True where the ``decision`` requires a create or an update."""
    return F.col("decision").isin("create", "update")


def was_written() -> Column:
    """True where the ``outcome`` is a successful create or update."""
    return F.col("outcome").isin("created", "updated")


def attach_contents(
    accounts: DataFrame, contents: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Left join ``accounts`` to ``contents``, which must have one row per ``url``.

    URLs shared by many accounts are salted to avoid skew. They are detected in ``probe``, if given.
    """
    return salted_lookup(accounts, contents, ["url"], probe=probe)


def classify_changes(accounts: DataFrame) -> DataFrame:
    """Add ``decision`` by comparing ``new_hash`` with the state parsed from the note.

    The value is ``invalid``, ``skip_no_url``, ``skip_no_content``, ``create``, ``update`` or ``unchanged``.
    The document itself is never read.
    """
    state_decision = (
        F.when(F.col("new_hash").isNull(), "skip_no_content")
        .when(F.col("doc_id").isNull(), "create")
        .when(~F.col("new_hash").eqNullSafe(F.col("old_hash")), "update")
        .otherwise("unchanged")
    )
    with_skip_reason = add_skip_reason(accounts)
    return with_skip_reason.withColumn(
        "decision", F.coalesce("skip_reason", state_decision)
    ).drop("skip_reason")


def plan_changes(
    accounts: DataFrame, origins: DataFrame, contents: DataFrame
) -> DataFrame:
    """Build the sync plan: each distinct account with its URL, state, content and ``decision``."""
    resolved = extract_state(resolve_urls(accounts.distinct(), origins))
    return classify_changes(
        attach_contents(resolved, contents, probe=resolve_urls(accounts, origins))
    )


def build_requests(plan: DataFrame, cycle: Column) -> DataFrame:
    """Build one request per account that needs a write. Request ids are deterministic for a given ``cycle``.

    Requests for the same document are ordered by fetch, if the plan has fetch columns, and then
    by account.
    """
    is_create = F.col("decision") == "create"
    seq = (
        F.struct(*FETCH_ORDER) if "fetch_id" in plan.columns else F.lit(0).cast("long")
    )
    return plan.filter(needs_write()).select(
        *ACCOUNT_KEY,
        build_account_request_id(cycle).alias("request_id"),
        seq.alias("seq"),
        F.col("decision").alias("action"),
        F.when(is_create, build_qualified_name()).alias("name"),
        F.when(~is_create, F.col("doc_id")).alias("doc_id"),
        "content",
    )


def write_back_notes(
    plan: DataFrame, responses: DataFrame, link_base: str
) -> DataFrame:
    """Add ``outcome`` and update ``note`` from the store's ``responses`` (at most one per account).

    A write succeeds if its response is ok; a create must also return an id. All other notes
    are left unchanged, so the next sync pass retries.
    """
    account_responses = responses.select(
        *ACCOUNT_KEY, F.struct("ok", "doc_id", "doc_link").alias("answer")
    )
    response = F.col("answer")
    is_create = F.col("decision") == "create"
    outcome = _outcome(
        succeeded=response["ok"] & (~is_create | response["doc_id"].isNotNull())
    )
    new_link = F.coalesce(response["doc_link"], doc_link(response["doc_id"], link_base))
    outcomes = plan.join(account_responses, list(ACCOUNT_KEY), "left").withColumn(
        "outcome", outcome
    )
    return _update_notes(outcomes, new_link, link_base).drop("answer")


def predict_outcomes(
    plan: DataFrame, docs: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Add the expected ``outcome`` of applying the plan to the ``docs`` table.

    Creates always succeed. Updates succeed if the document exists, even if it is trashed.
    If ``accounts`` is given, document ids referenced by many accounts are salted to avoid skew.
    """
    outcome = _outcome(succeeded=(F.col("decision") == "create") | F.col("in_store"))
    probe = None if accounts is None else extract_state(accounts)
    return (
        flag_matches(plan, docs, ["doc_id"], "in_store", probe)
        .withColumn("outcome", outcome)
        .drop("in_store")
    )


def resolve_changes(
    plan: DataFrame,
    docs: DataFrame,
    link_base: str,
    cycle: Column | None = None,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Add ``outcome`` and update ``note`` for a sync pass that writes to the ``docs`` table.

    Also adds ``cycle`` (the store checksum by default), which :func:`build_requests` needs to create the
    documents referenced by the notes. ``content`` is set to null on rows that need no write.
    """
    trimmed = plan.withColumn("content", F.when(needs_write(), F.col("content")))
    cycle = store_checksum(docs) if cycle is None else cycle
    outcomes = predict_outcomes(trimmed, docs, accounts).withColumn("cycle", cycle)
    new_id = derive_doc_id(build_account_request_id(F.col("cycle")))
    return _update_notes(outcomes, doc_link(new_id, link_base), link_base)


def _outcome(succeeded: Column) -> Column:
    decision = F.col("decision")
    return (
        F.when(
            decision == "create",
            F.when(succeeded, "created").otherwise("create_failed"),
        )
        .when(
            decision == "update",
            F.when(succeeded, "updated").otherwise("update_failed"),
        )
        .when(decision.isin("unchanged", "invalid"), decision)
        .otherwise("skipped")
    )


def _update_notes(outcomes: DataFrame, new_link: Column, link_base: str) -> DataFrame:
    link = F.when(F.col("outcome") == "created", new_link).otherwise(
        doc_link("doc_id", link_base)
    )
    note = F.when(
        was_written(), build_synced_note(link, "new_hash", "username")
    ).otherwise(F.col("note"))
    return outcomes.withColumn("note", note)
