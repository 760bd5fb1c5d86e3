"""Jobs that deliver a sync pass to a remote document store and write notes back to the panels."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.operators.accounts import merge_notes, reset_notes, upsert_accounts
from syncline.operators.changes import (
    build_requests,
    plan_changes,
    was_written,
    write_back_notes,
)
from syncline.operators.keyed import flag_matches
from syncline.plans.live.panels import PanelClient, create_panel_client
from syncline.plans.live.polling import poll_panels
from syncline.plans.sync.passes import next_step, open_state
from syncline.settings import (
    PAUSE_PER_ACCOUNT_S,
    STORE_TIMEOUT_S,
    require_settings,
    require_confirmation,
)
from syncline.sources.fetches import latest_contents
from syncline.sources.listings import decode_listings, listed_users
from syncline.sources.remote import (
    Network,
    RateLimitedNetwork,
    UrlTransport,
    http_request_columns,
)
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, FETCHES, TableSpec
from syncline.sources.tables import Workspace
from syncline.sources.wire import read_responses, request_body, add_secret

UNDELIVERED_NOTES = TableSpec(
    "undelivered_notes", "origin string, username string, note string", ACCOUNT_KEY
)


@dataclass(frozen=True)
class RemoteStore:
    """HTTP client for a remote document store."""

    url: str
    secret: str = field(repr=False)
    link_base: str
    network: Network

    def __post_init__(self) -> None:
        require_settings(
            store_url=self.url, secret=self.secret, link_base=self.link_base
        )

    def post(self, requests: DataFrame) -> DataFrame:
        """POST each account's request and return the raw responses. Requests are rate-limited per origin."""
        headers = {"Content-Type": "application/json"}
        payload = add_secret(request_body(), self.secret)
        request_cols = http_request_columns(
            F.col("origin"), "POST", F.lit(self.url), headers, STORE_TIMEOUT_S, payload
        )
        return self.network(
            requests.withColumns(request_cols).select(*ACCOUNT_KEY, *request_cols)
        )


def live_store_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    credentials_dir: str,
    store_url: str,
    secret: str,
    link_base: str,
    poll_first: bool = False,
    pause_s: float = PAUSE_PER_ACCOUNT_S,
    verify_tls: bool = True,
) -> DataFrame:
    """Send a sync pass's writes to ``store_url`` and update the panel notes for acknowledged writes.

    By default, the pass reads the accounts table and the landed fetches. With ``poll_first``, it
    polls the panels for current data and requires only the ``origins`` table. ``verify_tls`` applies
    to the panels only; the store's certificate is always verified.
    """
    store = RemoteStore(
        store_url, secret, link_base, RateLimitedNetwork(UrlTransport(), pause_s)
    )
    panel_client = create_panel_client(
        spark, input_dir, credentials_dir, pause_s, verify_tls
    )
    workspace = open_state(spark, input_dir, output_dir)
    if poll_first:
        listings, fetches = poll_panels(workspace, panel_client)
        return deliver_changes(
            workspace, listed_users(listings), fetches, store, panel_client
        )
    return deliver_changes(
        workspace,
        workspace.read(ACCOUNTS),
        workspace.read(FETCHES),
        store,
        panel_client,
    )


def live_note_reset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    credentials_dir: str,
    origin: str | None = None,
    confirm: bool = False,
    verify_tls: bool = True,
) -> DataFrame:
    """Back up the panel notes of one or all origins to ``notes_before_reset``, then clear them.

    No requests or writes are made without ``confirm``. ``note_kept`` flags users whose reset
    failed; rerunning the job retries them.
    """
    require_confirmation(confirm)
    panel_client = create_panel_client(
        spark, input_dir, credentials_dir, pause_s=0, verify_tls=verify_tls
    )
    if origin is not None:
        panel_client = replace(
            panel_client, origins=panel_client.origins.filter(F.col("origin") == origin)
        )
    workspace = Workspace(spark, input_dir, output_dir)
    users = workspace.write(
        "notes_before_reset", listed_users(decode_listings(panel_client.list_users()))
    )
    failed_resets = workspace.write(
        "notes_not_reset", panel_client.put_notes(reset_notes(users))
    )
    return flag_matches(users, failed_resets, ACCOUNT_KEY, "note_kept").select(
        *ACCOUNT_KEY, "note_kept"
    )


def deliver_changes(
    workspace: Workspace,
    accounts: DataFrame,
    fetches: DataFrame,
    store: RemoteStore,
    panel_client: PanelClient,
) -> DataFrame:
    """Run one sync pass against a remote store and return each account's outcome and note.

    Unacknowledged writes are retried on the next pass. A note that its panel did not accept is flagged
    ``note_pending``: the next pass retries only the note, without creating a duplicate document.
    Responses are persisted before use, so a restart does not resend the corresponding requests.
    """
    step = next_step(workspace, "deliver")
    backlog = step.stored(UNDELIVERED_NOTES)
    current_accounts = merge_notes(accounts, backlog)
    plan = step.write(
        "plan",
        plan_changes(current_accounts, panel_client.origins, latest_contents(fetches)),
    )
    responses = step.write(
        "store_replies", store.post(build_requests(plan, cycle=F.lit(0)))
    )
    outcomes = step.write(
        "reply_outcomes",
        write_back_notes(
            plan.drop("content"), read_responses(responses), store.link_base
        ),
    )

    notes_to_send = flag_matches(outcomes, backlog, ACCOUNT_KEY, "is_overdue").filter(
        was_written() | F.col("is_overdue")
    )
    unmatched_backlog = backlog.join(outcomes, list(ACCOUNT_KEY), "left_anti")
    pending = step.write(
        UNDELIVERED_NOTES.name,
        panel_client.put_notes(notes_to_send).unionByName(unmatched_backlog),
    )
    step.write(
        ACCOUNTS.name, upsert_accounts(step.read(ACCOUNTS, missing_ok=True), outcomes)
    )
    return flag_matches(outcomes, pending, ACCOUNT_KEY, "note_pending").select(
        *ACCOUNT_KEY, "outcome", "note", "note_pending"
    )
