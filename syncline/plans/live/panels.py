"""DataFrame-based client for the panel admin API."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import is_failed_call
from syncline.operators.keyed import lookup
from syncline.settings import FETCH_TIMEOUT_S, PANEL_TIMEOUT_S, TOKEN_LIFETIME_S
from syncline.sources.decoding import decode_object
from syncline.sources.folders import staged
from syncline.sources.remote import (
    Network,
    RateLimitedNetwork,
    UrlTransport,
    http_request_columns,
)
from syncline.sources.schemas import ACCOUNT_KEY, ORIGINS, TableSpec
from syncline.sources.tables import read_table

CREDENTIALS = TableSpec(
    "credentials",
    "origin string, admin_username string, admin_password string",
    ("origin",),
)

# Panel API paths for logging in, listing users and updating a user. Polls send a fixed User-Agent
# because panels use that header to select the subscription format.
LOGIN_PATH = "/api/admin/token"
USERS_PATH = "/api/users"
USER_PATH = "/api/user/"
USER_AGENT = "Mozilla/5.0"


@dataclass(frozen=True)
class PanelClient:
    """HTTP client for the panels in ``origins``, authenticated with ``credentials``."""

    origins: DataFrame
    credentials: DataFrame
    network: Network
    notes_per_login: int

    def list_users(self) -> DataFrame:
        """Fetch each panel's raw user listing. ``status`` and ``body`` are null if the login fails."""
        request_cols = http_request_columns(
            F.col("origin"),
            "GET",
            _panel_url(USERS_PATH),
            _auth_headers(),
            FETCH_TIMEOUT_S,
        )
        responses = self.network(
            self._log_in(self.origins)
            .withColumns(request_cols)
            .select("origin", *request_cols)
        )
        listed_at = F.coalesce("called_at", F.current_timestamp()).alias("listed_at")
        return self.origins.join(responses, "origin", "left").select(
            "origin", listed_at, "status", "body"
        )

    def fetch_texts(self, accounts: DataFrame) -> DataFrame:
        """Fetch each account's ``url``, returning one row per account. Shared URLs are requested only once."""
        host = F.try_parse_url("url", F.lit("HOST"))
        request_cols = http_request_columns(
            host, "GET", F.col("url"), {"User-Agent": USER_AGENT}, FETCH_TIMEOUT_S
        )
        responses = self.network(
            accounts.select("url").distinct().withColumns(request_cols)
        )
        return lookup(accounts, responses, ["url"]).withColumnRenamed(
            "called_at", "fetched_at"
        )

    def put_notes(self, notes: DataFrame) -> DataFrame:
        """Write each account's ``note`` to its panel and return the notes that could not be written.

        Each origin's notes are sent in batches of about ``notes_per_login``, with a new token per batch.
        """
        batch_counts = notes.groupBy("origin").agg(
            F.ceil(F.count("*") / self.notes_per_login).alias("n_rounds")
        )
        batched = lookup(notes, batch_counts, ["origin"]).withColumn(
            "round", F.pmod(F.xxhash64("username"), "n_rounds")
        )
        batched = staged(batched.select(*ACCOUNT_KEY, "note", "round"))
        batch_ids = range((batched.agg(F.max("round")).first()[0] or 0) + 1)
        *earlier_results, last_result = (
            self._put_after_login(batched.filter(F.col("round") == i))
            for i in batch_ids
        )
        return reduce(DataFrame.unionByName, map(staged, earlier_results), last_result)

    def _put_after_login(self, notes: DataFrame) -> DataFrame:
        url = F.concat(
            _panel_url(USER_PATH),
            F.replace(F.url_encode("username"), F.lit("+"), F.lit("%20")),
        )
        headers = {**_auth_headers(), "Content-Type": "application/json"}
        request_cols = http_request_columns(
            F.col("origin"),
            "PUT",
            url,
            headers,
            PANEL_TIMEOUT_S,
            F.to_json(F.struct("note")),
        )
        tokens = self._log_in(
            self.origins.join(notes.select("origin").distinct(), "origin")
        )
        responses = self.network(
            lookup(notes, tokens, ["origin"], "inner")
            .withColumns(request_cols)
            .select(*ACCOUNT_KEY, *request_cols)
        )
        return notes.join(
            responses.filter(~is_failed_call()), list(ACCOUNT_KEY), "left_anti"
        ).select(*ACCOUNT_KEY, "note")

    def _log_in(self, origins: DataFrame) -> DataFrame:
        """Log in to each panel and return a ``token`` per successful login. Tokens are never written to a table."""
        form = F.format_string(
            "username=%s&password=%s",
            F.url_encode("admin_username"),
            F.url_encode("admin_password"),
        )
        headers = {"Content-Type": "application/x-www-form-urlencoded"}
        request_cols = http_request_columns(
            F.col("origin"),
            "POST",
            _panel_url(LOGIN_PATH),
            headers,
            PANEL_TIMEOUT_S,
            form,
        )
        requests = (
            origins.join(self.credentials, "origin")
            .withColumns(request_cols)
            .select("origin", "base_url", *request_cols)
        )
        responses = decode_object(
            self.network(requests).filter(~is_failed_call()),
            "body",
            "access_token string",
            "grant",
        )
        return responses.select(
            "origin", "base_url", F.col("grant.access_token").alias("token")
        ).dropna()


def create_panel_client(
    spark: SparkSession,
    input_dir: str,
    credentials_dir: str,
    pause_s: float,
    verify_tls: bool,
) -> PanelClient:
    """Create a rate-limited HTTP client for the configured origins' panels."""
    origins = read_table(spark, input_dir, ORIGINS)
    credentials = read_table(spark, credentials_dir, CREDENTIALS)
    notes_per_login = max(int(TOKEN_LIFETIME_S / (pause_s + PANEL_TIMEOUT_S)), 1)
    return PanelClient(
        origins,
        credentials,
        RateLimitedNetwork(UrlTransport(verify_tls), pause_s),
        notes_per_login,
    )


def _panel_url(path: str) -> Column:
    return F.concat("base_url", F.lit(path))


def _auth_headers() -> dict[str, Column]:
    return {"Authorization": F.concat(F.lit("Bearer "), "token")}
