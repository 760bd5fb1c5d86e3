"""Test the live jobs against in-process fakes. Passwords, tokens and secrets are dummy values."""

import email.message
import io
import json
import time
import urllib.error
import urllib.request
import uuid
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from syncline.plans.live import delivery, panels
from syncline.plans.live.polling import live_panel_poll, with_sequential_ids
from syncline.settings import EXAMPLE_LINK_BASE, NotConfirmed
from syncline.sources.remote import (
    RateLimitedNetwork,
    UrlTransport,
    http_request_columns,
)
from syncline.sources.schemas import FETCHES, LISTINGS, ORIGINS
from syncline.sources.tables import read_table
from tests.support import (
    Stop,
    timestamp_at,
    write_landing_file,
    write_landing_tables,
    make_doc_link,
    make_note,
    collect_sorted_rows,
    inject_write_failure,
)

PASSWORD = "made up&ş"
STORE_OPTIONS = {
    "store_url": "https://store.example/exec",
    "secret": "hush",
    "link_base": EXAMPLE_LINK_BASE,
}


@dataclass
class FakeServers:
    """Fake transport for the panels and the store that logs each request to its own file for assertions."""

    log_dir: Path
    takes_notes: bool = True

    def __call__(self, method, url, headers, payload, timeout_s):
        (self.log_dir / f"{uuid.uuid4().hex}.call").write_text(
            json.dumps([method, url, timeout_s, payload])
        )
        parsed_url = urlsplit(url)
        if parsed_url.hostname == "down.example" or parsed_url.path == "/slow":
            raise TimeoutError
        if parsed_url.hostname == "store.example":
            body = json.loads(payload)
            return 200, json.dumps(
                {
                    "ok": body["secret"] == "hush" and body["action"] == "create",
                    "doc_id": "N1",
                }
            )
        if parsed_url.path == "/api/admin/token":
            authenticated = parsed_url.hostname == "up.example" and parse_qs(payload)[
                "password"
            ] == [PASSWORD]
            return (200, '{"access_token": "T"}') if authenticated else (401, "{}")
        if parsed_url.path == "/shared":
            return 200, f"text for {headers['User-Agent']}"
        if headers.get("Authorization") != "Bearer T" or (
            method == "PUT" and not self.takes_notes
        ):
            return 403, "{}"
        urls = {"a": "/shared", "b": "/shared", "c": "/slow", "d": None}
        return 200, json.dumps(
            {
                "users": [
                    {"username": name, "subscription_url": url}
                    for name, url in urls.items()
                ]
            }
        )

    def calls(self, method):
        logged_calls = (
            json.loads(path.read_text()) for path in self.log_dir.glob("*.call")
        )
        return sorted(tuple(call[1:]) for call in logged_calls if call[0] == method)

    def store_actions(self):
        return [
            json.loads(payload)["action"]
            for url, _, payload in self.calls("POST")
            if url == STORE_OPTIONS["store_url"]
        ]


@pytest.fixture
def servers(tmp_path, monkeypatch):
    fake_servers = FakeServers(tmp_path)
    for module in (panels, delivery):
        monkeypatch.setattr(
            module, "UrlTransport", lambda verify_tls=True: fake_servers
        )
    return fake_servers


@pytest.fixture
def run(spark, servers, input_dir, output_dir):
    """Run a live job on three origins: one that is healthy, one that rejects the login, and one that is down."""
    origins = ("up", "locked", "down")
    write_landing_file(
        input_dir,
        ORIGINS,
        [(origin, f"https://{origin}.example", None) for origin in origins],
    )
    write_landing_file(
        input_dir,
        panels.CREDENTIALS,
        [(origin, "admin", PASSWORD) for origin in origins],
    )
    return lambda job, **options: job(
        spark, input_dir, output_dir, credentials_dir=input_dir, **options
    )


def test_polling_persists_every_response_and_requests_each_url_once(
    spark, servers, run, output_dir
):
    report_df = run(live_panel_poll, pause_s=0)
    assert collect_sorted_rows(report_df.drop("listing_id")) == [
        ("down", "failed", 0, 0, 0),
        ("locked", "failed", 0, 0, 0),
        ("up", "ok", 4, 3, 2),
    ]
    assert servers.calls("GET") == [
        (f"https://up.example/{path}", 15, None)
        for path in ("api/users", "shared", "slow")
    ]
    assert [timeout_s for _, timeout_s, _ in servers.calls("POST")] == [10] * 3
    assert collect_sorted_rows(
        read_table(spark, output_dir, FETCHES), "username", "status", "body"
    ) == [
        ("a", 200, "text for Mozilla/5.0"),
        ("b", 200, "text for Mozilla/5.0"),
        ("c", None, None),
    ]

    run(live_panel_poll, pause_s=0)
    for spec in (LISTINGS, FETCHES):
        assert collect_sorted_rows(read_table(spark, output_dir, spec), *spec.keys) == [
            (row_id,) for row_id in range(1, 7)
        ]


def test_delivery_retries_only_failed_requests(servers, run, input_dir):
    write_landing_tables(
        input_dir,
        accounts=[
            ("up", "a b/#+", "/s", None),
            ("up", "refused", "/s", make_doc_link("gone")),
        ],
        fetches=[
            (1, "up", "any", "https://up.example/s", timestamp_at(), 200, 1, "text")
        ],
    )

    def run_delivery(takes_notes):
        servers.takes_notes = takes_notes
        return collect_sorted_rows(
            run(delivery.live_store_delivery, pause_s=0, **STORE_OPTIONS),
            "username",
            "outcome",
            "note_pending",
        )

    failed_update = ("refused", "update_failed", False)
    assert run_delivery(takes_notes=False) == [
        ("a b/#+", "created", True),
        failed_update,
    ]
    assert run_delivery(takes_notes=True) == [
        ("a b/#+", "unchanged", False),
        failed_update,
    ]
    assert servers.store_actions() == ["create", "update", "update"]
    assert {
        timeout_s
        for url, timeout_s, _ in servers.calls("POST")
        if url == STORE_OPTIONS["store_url"]
    } == {60}
    put_requests = [
        (url, json.loads(payload)) for url, _, payload in servers.calls("PUT")
    ]
    assert (
        put_requests
        == [
            (
                "https://up.example/api/user/a%20b%2F%23%2B",
                {"note": make_note("N1", "text", "a b/#+")},
            )
        ]
        * 2
    )


def test_poll_and_delivery_sends_no_duplicate_writes_after_crash(
    servers, run, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_write_failure(patch, "undelivered_notes")
        run(delivery.live_store_delivery, poll_first=True, pause_s=0, **STORE_OPTIONS)
    outcomes_df = run(
        delivery.live_store_delivery, poll_first=True, pause_s=0, **STORE_OPTIONS
    )
    assert [row[2] for row in collect_sorted_rows(outcomes_df)] == [
        "created",
        "created",
        "skipped",
        "skipped",
    ]
    assert servers.store_actions() == ["create", "create"]
    assert len(servers.calls("PUT")) == 2


def test_note_reset_requires_confirmation_and_clears_all_listed_notes(servers, run):
    with pytest.raises(NotConfirmed):
        run(delivery.live_note_reset)
    assert servers.calls("POST") == []
    assert collect_sorted_rows(
        run(delivery.live_note_reset, origin="up", confirm=True)
    ) == [("up", name, False) for name in "abcd"]
    assert [url for url, _, _ in servers.calls("POST")] == [
        "https://up.example/api/admin/token"
    ] * 2
    assert servers.calls("PUT") == [
        (f"https://up.example/api/user/{name}", 10, '{"note":""}') for name in "abcd"
    ]


def test_long_running_note_updates_reauthenticate(servers, run, monkeypatch):
    monkeypatch.setattr(panels, "TOKEN_LIFETIME_S", 10)
    assert (
        collect_sorted_rows(
            run(delivery.live_note_reset, origin="up", confirm=True), "note_kept"
        )
        == [(False,)] * 4
    )
    assert len(servers.calls("PUT")) == 4 and len(servers.calls("POST")) > 2


def test_slow_server_does_not_block_other_servers(spark):
    def slow_transport(*args):
        time.sleep(1)
        return 200, ""

    requests_df = spark.range(40).withColumns(
        http_request_columns(
            F.col("id"), "GET", F.lit("https://up.example"), {"A": "b"}, 1
        )
    )
    responses_by_partition = RateLimitedNetwork(slow_transport, pause_s=0)(
        requests_df
    ).groupBy(F.spark_partition_id())
    time_spans = collect_sorted_rows(
        responses_by_partition.agg(
            (F.max("called_at") - F.min("called_at")).alias("spread")
        ),
        "spread",
    )
    assert all(span.total_seconds() < 1 for (span,) in time_spans)


def test_requests_are_rate_limited_per_server(spark, tmp_path):
    url = F.concat(F.lit("https://up.example/"), "id")
    requests_df = spark.range(8).withColumns(
        {
            "host": F.col("id") % 2,
            **http_request_columns(F.col("id") % 2, "GET", url, {"A": "b"}, 1),
        }
    )
    responses = collect_sorted_rows(
        RateLimitedNetwork(FakeServers(tmp_path), pause_s=0.2, connections=1)(
            requests_df
        ),
        "host",
        "called_at",
    )
    for host in (0, 1):
        request_times = sorted(
            called_at for server, called_at in responses if server == host
        )
        assert len(request_times) == 4
        assert all(
            (later - earlier).total_seconds() >= 0.2
            for earlier, later in pairwise(request_times)
        )


def test_transport_returns_error_responses_and_omits_auth_header_on_redirect(
    monkeypatch,
):
    def raise_forbidden(request, timeout, context):
        assert (request.method, request.data, timeout, context.check_hostname) == (
            "PUT",
            "ş".encode(),
            7,
            True,
        )
        assert (request.headers, request.unredirected_hdrs) == (
            {"Accept": "x"},
            {"Authorization": "Bearer T"},
        )
        headers = email.message.Message()
        headers["Content-Type"] = "text/plain; charset=latin-1"
        raise urllib.error.HTTPError(
            request.full_url,
            403,
            "Forbidden",
            headers,
            io.BytesIO("é".encode("latin-1")),
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_forbidden)
    response = UrlTransport()(
        "PUT",
        "https://up.example",
        {"Authorization": "Bearer T", "Accept": "x"},
        "ş",
        7,
    )
    assert response == (403, "é")


@pytest.mark.parametrize(
    "url", ["file:///etc/hostname", "ftp://up.example/x", "no scheme"]
)
def test_transport_rejects_non_http_urls(url):
    with pytest.raises(ValueError):
        UrlTransport()("GET", url, {}, None, 1)


@pytest.mark.parametrize("n_rows", [0, 3, 1000])
def test_sequential_ids_are_contiguous_and_avoid_shuffle(spark, capsys, n_rows):
    df = with_sequential_ids(
        spark.range(2 * n_rows, numPartitions=7).filter(f"id >= {n_rows}"),
        "number",
        2**40,
    )
    df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted_rows(df) == [(n_rows + n, 2**40 + n) for n in range(n_rows)]
