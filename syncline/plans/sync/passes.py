"""Run sync passes that can be interrupted at any point and resumed later.

A pass first records its planned changes in ``outcomes``, which acts as a write-ahead log, then writes
``docs``, then ``accounts``. Both are derived from that log, so resuming needs no input and creates no
duplicate documents, and a note never references a document that has not been written yet.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.operators.accounts import resolve_urls, upsert_accounts
from syncline.operators.changes import (
    build_requests,
    plan_changes,
    resolve_changes,
    was_written,
)
from syncline.operators.store import latest_commands, merge_commands
from syncline.plans.sync.latest import get_contents_for_urls
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, DOCS, ORIGINS, TableSpec
from syncline.sources.tables import Workspace

OUTCOMES = TableSpec(
    "outcomes",
    f"{ACCOUNTS.schema}, decision string, outcome string, doc_id string, new_hash string, "
    "cycle bigint, fetched_at timestamp, fetch_id bigint, content string",
    ACCOUNT_KEY,
)


def next_step(workspace: Workspace, prefix: str) -> Workspace:
    """Scope the workspace to the step ending with the next ``accounts`` write; the step name is stable until then."""
    versions = workspace.versions(ACCOUNTS.name)
    return workspace.at_step(f"{prefix}{versions[-1].number + 1 if versions else 1}")


class SyncPass:
    """A workspace's in-progress sync pass, or its next pass if none is in progress."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._step = next_step(workspace, "pass")

    @property
    def is_under_way(self) -> bool:
        """Whether the outcomes have been recorded but the account notes have not been written yet."""
        return self._step.wrote(OUTCOMES.name) and not self._step.wrote(ACCOUNTS.name)

    def run(
        self, plan: DataFrame, link_base: str, accounts: DataFrame | None = None
    ) -> DataFrame:
        """Execute ``plan`` for ``accounts`` (default: the account table) and return the outcomes and new notes."""
        accounts = self._step.read(ACCOUNTS) if accounts is None else accounts
        outcomes = self.record(
            resolve_changes(plan, self._step.read(DOCS), link_base, accounts=accounts)
        )
        self.finish()
        return outcomes

    def record(self, outcomes: DataFrame) -> DataFrame:
        """Write each account's outcome and new note, keeping the content only for documents that will be written."""
        content_to_write = F.when(was_written(), F.col("content"))
        return self._step.write(
            OUTCOMES.name, outcomes.withColumn("content", content_to_write)
        )

    def write_documents(self, commands: DataFrame | None = None) -> None:
        """Merge ``commands`` (default: built from the recorded outcomes) into ``docs``.

        The first pass into a directory writes the full table; later passes rewrite only the affected buckets.
        """
        if commands is None:
            commands = build_requests(
                self._workspace.stored(OUTCOMES).filter(was_written()), F.col("cycle")
            )
        self._step.merge(DOCS, latest_commands(commands), merge_commands)

    def finish(self) -> None:
        """Write any pending documents, then upsert the changed accounts. Accounts outside the pass are preserved."""
        if not self._step.wrote(DOCS.name):
            self.write_documents()
        existing_accounts = self._step.read(ACCOUNTS, missing_ok=True)
        outcomes = self._workspace.stored(OUTCOMES)
        if self._workspace.versions(ACCOUNTS.name):
            self._step.upsert(
                ACCOUNTS, outcomes.select(ACCOUNTS.columns).subtract(existing_accounts)
            )
        else:
            self._step.write(
                ACCOUNTS.name, upsert_accounts(existing_accounts, outcomes)
            )


def open_state(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> Workspace:
    """Open the workspace for a job that modifies accounts or documents, first completing any interrupted pass."""
    workspace = Workspace(spark, input_dir, output_dir)
    sync_pass = SyncPass(workspace)
    if sync_pass.is_under_way:
        sync_pass.finish()
    return workspace


def plan_pass(workspace: Workspace, accounts: DataFrame | None = None) -> DataFrame:
    """Build the sync plan, including content, for ``accounts`` (default: the workspace's account table)."""
    accounts = workspace.read(ACCOUNTS) if accounts is None else accounts
    origins = workspace.read(ORIGINS)
    return plan_changes(
        accounts,
        origins,
        get_contents_for_urls(workspace, resolve_urls(accounts, origins)),
    )
