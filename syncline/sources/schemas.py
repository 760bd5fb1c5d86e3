"""Schema definitions for the ingested tables."""

from dataclasses import dataclass

ACCOUNT_KEY = ("origin", "username")

# IDs follow ingestion order, so sort by event time first and use the ID only as a tiebreaker.
FETCH_ORDER = ("fetched_at", "fetch_id")
LISTING_ORDER = ("listed_at", "listing_id")
REPLY_ORDER = ("replied_at", "reply_id")
REQUEST_ORDER = ("seq", "request_id")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, flat DDL schema and key columns.

    Ingested tables may contain duplicates, but rows with the same key are always identical.

    Tables that receive upserts are bucketed by their lookup columns, ``sought_by``, which default to the keys.
    Time-series tables are bucketed by the hour of their ``time`` column instead, so that recent rows are
    co-located. If ``is_clustered`` is set, Spark is aware of the bucketing and key joins do not shuffle the table.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    sought_by: tuple[str, ...] = ()
    time: str | None = None
    is_clustered: bool = False

    @property
    def lookup_columns(self) -> tuple[str, ...]:
        """The columns used to look up rows."""
        return self.sought_by or self.keys

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.split()[0] for field in self.schema.split(",")]


ORIGINS = TableSpec(
    "origins", "origin string, base_url string, check_interval int", ("origin",)
)
ACCOUNTS = TableSpec(
    "accounts",
    "origin string, username string, subscription_url string, note string",
    ACCOUNT_KEY,
)
DOCS = TableSpec(
    "docs",
    "doc_id string, title string, content string, sharing string, trashed boolean",
    ("doc_id",),
    is_clustered=True,
)
LISTINGS = TableSpec(
    "listings",
    "listing_id bigint, origin string, listed_at timestamp, status int, body string",
    ("listing_id",),
)
FETCHES = TableSpec(
    "fetches",
    "fetch_id bigint, origin string, username string, url string, fetched_at timestamp, "
    "status int, elapsed_ms int, body string",
    ("fetch_id",),
)
RAW_REQUESTS = TableSpec(
    "raw_requests",
    "request_id string, seq bigint, received_at timestamp, body string",
    ("request_id",),
)
REPLIES = TableSpec(
    "replies",
    "reply_id bigint, origin string, username string, replied_at timestamp, status int, body string",
    ("reply_id",),
)
LOG_LINES = TableSpec(
    "log_lines", "origin string, line_no bigint, line string", ("origin", "line_no")
)
