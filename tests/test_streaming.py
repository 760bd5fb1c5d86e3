"""Streams give the stated result whatever the batching and arrival order, across stops and restarts."""

import json
import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from syncline.functions.notes import extract_doc_id, extract_content_hash
from syncline.functions.text import fingerprint
from syncline.operators.changes import OUTCOME_COUNTS
from syncline.plans.accounts.ingest import merge_account_sources
from syncline.plans.documents.upkeep import orphan_document_cleanup
from syncline.settings import EXAMPLE_LINK_BASE
from syncline.sources.schemas import (
    ACCOUNTS,
    DOCS,
    FETCHES,
    LISTINGS,
    LOG_LINES,
    ORIGINS,
    RAW_REQUESTS,
)
from syncline.sources.tables import Workspace, read_table
from syncline.streaming import listed, runner
from syncline.streaming.alerts import (
    fetch_failure_windows_stream,
    rejected_requests_stream,
)
from syncline.streaming.directory import account_directory_stream
from syncline.streaming.endpoint import PENDING_REQUESTS, request_endpoint_stream
from syncline.streaming.feed import change_feed_stream
from syncline.streaming.journal import read_service_log
from syncline.streaming.listed import service_report_stream, sync_from_listings_stream
from syncline.streaming.provenance import create_provenance_stream
from syncline.streaming.runner import Pace
from syncline.streaming.service import sync_service_stream, start_sync_stream
from syncline.streaming.sessions import service_sessions_stream
from tests.support import (
    LANDING_TABLE_SPECS,
    assert_matches_sql,
    timestamp_at,
    sum_shuffle_bytes,
    write_landing_file,
    write_landing_tables,
    make_doc_link,
    doc_id_for_request,
    make_note,
    make_request_body,
    collect_sorted_rows,
    short_hash,
    inject_write_failure,
    task_metrics,
    write_file,
    read_output_table,
)

ONE_FILE_PER_BATCH = Pace(interval_s=None, bytes_per_batch=1)

# Each stream, the tables that it follows, and the table that its batches write last.
STREAMS = [
    (change_feed_stream, ["fetches"], "change_feed"),
    (account_directory_stream, ["listings"], "account_directory"),
    (fetch_failure_windows_stream, ["fetches"], "fetch_failure_windows"),
    (rejected_requests_stream, ["raw_requests"], "rejected_request_counts"),
    (service_sessions_stream, ["log_lines"], "service_sessions"),
    (create_provenance_stream, ["fetches", "raw_requests"], "create_provenance"),
    (request_endpoint_stream, ["raw_requests"], "waiting_requests"),
    (sync_service_stream, ["fetches"], "accounts"),
    (sync_from_listings_stream, ["listings", "fetches"], "accounts"),
]
OLD_DOC = ("D1", "one", "old", "link_view", False)


def read_output_state(spark, folder):
    """The written documents and what each note leads to, without the ids that a run is free to choose."""
    docs, accounts = (
        read_table(spark, folder, spec, missing_ok=True) for spec in (DOCS, ACCOUNTS)
    )
    linked = accounts.withColumns(
        {
            "doc_id": extract_doc_id("note"),
            "note": F.regexp_replace("note", r"/d/d\w{32}", ""),
        }
    )
    return collect_sorted_rows(docs.drop("doc_id")), collect_sorted_rows(
        linked.join(docs, "doc_id", "left").drop("doc_id")
    )


@pytest.mark.parametrize(
    ("job", "followed", "last_table"),
    STREAMS,
    ids=[job.__name__ for job, _, _ in STREAMS],
)
def test_shuffled_batches_and_a_stop_mid_batch(
    spark, odd_rows, input_dir, output_dir, monkeypatch, job, followed, last_table
):
    def land_third(number):
        for name in followed:
            write_landing_file(
                input_dir, LANDING_TABLE_SPECS[name], odd_rows[name][number::3]
            )

    for name in LANDING_TABLE_SPECS.keys() - followed:
        write_landing_file(input_dir, LANDING_TABLE_SPECS[name], odd_rows[name])
    land_third(0)
    land_third(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        inject_write_failure(patch, last_table, after=1)
        job(spark, input_dir, output_dir, pace=ONE_FILE_PER_BATCH)
    job(spark, input_dir, output_dir, pace=ONE_FILE_PER_BATCH)
    land_third(2)
    assert_matches_sql(
        job, job(spark, input_dir, output_dir, pace=ONE_FILE_PER_BATCH), input_dir
    )
    if Workspace(spark, input_dir, output_dir).versions(DOCS.name):
        job(spark, input_dir, f"{output_dir}-at-once")
        assert read_output_state(spark, output_dir) == read_output_state(
            spark, f"{output_dir}-at-once"
        )
    if job is sync_from_listings_stream:
        report = service_report_stream(spark, input_dir, output_dir)
        assert_matches_sql(service_report_stream, report, input_dir)
        log = read_service_log(spark, output_dir)
        assert collect_sorted_rows(
            log.groupBy().sum(*OUTCOME_COUNTS)
        ) == collect_sorted_rows(report.groupBy().sum(*OUTCOME_COUNTS))
    if job in (sync_service_stream, sync_from_listings_stream):
        batches, n_created = zip(
            *collect_sorted_rows(
                read_service_log(spark, output_dir), "batch", "n_created"
            ),
            strict=True,
        )
        assert [batch.rpartition(".")[2] for batch in batches] == [
            str(number) for number in range(len(batches))
        ]
        assert sum(n_created) == read_table(spark, output_dir, DOCS).count() - len(
            odd_rows["docs"]
        )


def make_fetch_row(fetch_id, text, status=200, url="https://o/s"):
    return fetch_id, "o", "u", url, timestamp_at(fetch_id), status, 1, text


def make_listing_row(number, **users):
    elements = [
        {"username": name, "subscription_url": url, "note": note}
        for name, (url, note) in users.items()
    ]
    return number, "o", timestamp_at(number), 200, json.dumps({"users": elements})


def test_a_late_poll_adds_changes_and_withdraws_feed_rows(spark, input_dir, output_dir):
    def feed_after(*polls):
        write_landing_file(input_dir, FETCHES, polls)
        return collect_sorted_rows(
            change_feed_stream(spark, input_dir, output_dir), "fetch_id", "decision"
        )

    first = feed_after(
        make_fetch_row(2, "A"),
        make_fetch_row(3, "A"),
        make_fetch_row(4, "B", status=500),
        make_fetch_row(7, "B"),
        make_fetch_row(8, "A"),
    )
    assert first == [(2, "create"), (7, "update"), (8, "update")]
    assert feed_after(make_fetch_row(9, "A"), make_fetch_row(6, "B")) == [
        (2, "create"),
        (6, "update"),
        (8, "update"),
    ]
    assert feed_after(make_fetch_row(1, "C")) == [
        (1, "create"),
        (2, "update"),
        (6, "update"),
        (8, "update"),
    ]


def test_a_late_line_joins_two_sessions(spark, input_dir, output_dir):
    def sessions_after(*minutes):
        lines = [
            (
                "o",
                minute,
                f"{timestamp_at(60 * minute):%Y-%m-%d %H:%M:%S},000 [INFO] login ok",
            )
            for minute in minutes
        ]
        write_landing_file(input_dir, LOG_LINES, lines)
        return collect_sorted_rows(
            service_sessions_stream(spark, input_dir, output_dir),
            "started_at",
            "n_lines",
        )

    assert sessions_after(0, 60) == [(timestamp_at(0), 1), (timestamp_at(3600), 1)]
    assert sessions_after(30) == [(timestamp_at(0), 3)]


def test_an_update_waits_for_its_create(spark, input_dir, output_dir):
    too_early = (
        "early",
        1,
        timestamp_at(),
        make_request_body("delete", doc_id=doc_id_for_request("make")),
    )
    update = (
        "edit",
        3,
        timestamp_at(),
        make_request_body("update", doc_id=doc_id_for_request("make"), content="new"),
    )
    write_landing_tables(input_dir, raw_requests=[too_early, update])
    assert (
        collect_sorted_rows(request_endpoint_stream(spark, input_dir, output_dir)) == []
    )
    write_landing_file(
        input_dir,
        RAW_REQUESTS,
        [
            ("make", 2, timestamp_at(), make_request_body("create", content="old")),
            update,
        ],
    )
    assert collect_sorted_rows(
        request_endpoint_stream(spark, input_dir, output_dir)
    ) == [(doc_id_for_request("make"), "new", False, 2, 3)]
    assert read_table(spark, output_dir, PENDING_REQUESTS).isEmpty()


def test_the_service_picks_up_accounts_and_keeps_one_current_document_each(
    spark, input_dir, output_dir
):
    write_landing_tables(
        input_dir,
        origins=[("o", "https://o", None)],
        accounts=[("o", "u", "/s", None)],
        fetches=[make_fetch_row(2, "A")],
    )
    sync_service_stream(spark, input_dir, output_dir)
    write_landing_file(
        input_dir,
        FETCHES,
        [make_fetch_row(3, "B"), make_fetch_row(4, "bad row", url=None)],
    )
    sync_service_stream(spark, input_dir, output_dir)
    write_landing_file(
        input_dir,
        ACCOUNTS,
        [("o", "joined later", "/s", ""), ("o", None, "/s", "bad row")],
    )
    assert collect_sorted_rows(
        sync_service_stream(spark, input_dir, output_dir), "link_state"
    ) == [("new",), ("new",)]

    service = start_sync_stream(
        Workspace(spark, input_dir, output_dir), EXAMPLE_LINK_BASE, Pace(interval_s=1)
    )
    try:
        write_landing_file(
            input_dir,
            FETCHES,
            [
                make_fetch_row(1, "late and outdated"),
                make_fetch_row(5, "C", url="https://o/own"),
            ],
        )
        service.processAllAvailable()
        write_landing_file(
            input_dir, LISTINGS, [make_listing_row(1, merged=("/own", None))]
        )
        merge_account_sources(spark, input_dir, input_dir)
        service.processAllAvailable()
        assert read_table(spark, output_dir, DOCS).count() == 3
        write_landing_file(
            input_dir, FETCHES, [make_fetch_row(6, "D", url="https://o/own")]
        )
        service.processAllAvailable()
        assert service.isActive
    finally:
        service.stop()
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "batch_outcomes"), "username", "outcome"
    ) == [("merged", "updated")]

    docs = read_table(spark, output_dir, DOCS)
    accounts = read_table(spark, output_dir, ACCOUNTS)
    assert collect_sorted_rows(docs, "title", "content") == [
        ("joined_later", "B"),
        ("merged", "D"),
        ("u", "B"),
    ]
    in_step = (extract_doc_id("note") == F.col("doc_id")) & (
        extract_content_hash("note") == fingerprint("content")
    )
    owners = collect_sorted_rows(accounts.join(docs, in_step), "username", "title")
    assert owners == [
        ("joined later", "joined_later"),
        ("merged", "merged"),
        ("u", "u"),
    ]


def test_the_service_follows_an_account_file_that_is_rewritten_in_place(
    spark, input_dir, output_dir
):
    def finish_batches(n_batches):
        deadline = time.monotonic() + 180
        while len(list(Path(output_dir).glob("service_log/*/*/_SUCCESS"))) < n_batches:
            assert service.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    accounts = write_file(
        Path(input_dir, "accounts.parquet"), ACCOUNTS, [("o", "a", "s", None)]
    )
    write_landing_file(input_dir, ORIGINS, [])
    write_landing_file(input_dir, DOCS, [])
    write_landing_file(
        input_dir,
        FETCHES,
        [make_fetch_row(1, "A", url="s"), make_fetch_row(2, "B", url="t")],
    )
    service = start_sync_stream(
        Workspace(spark, input_dir, output_dir), EXAMPLE_LINK_BASE, Pace(interval_s=1)
    )
    try:
        finish_batches(1)
        rewritten = write_file(
            Path(input_dir, "next"),
            ACCOUNTS,
            [("o", "a", "new", None), ("o", "b", "t", None)],
        )
        rewritten.replace(accounts)
        finish_batches(2)
        write_landing_file(
            input_dir,
            FETCHES,
            [
                make_fetch_row(3, "stale", url="s"),
                make_fetch_row(4, "C", url="new"),
                make_fetch_row(5, "B", url="t"),
            ],
        )
        finish_batches(3)
    finally:
        service.stop()
    assert collect_sorted_rows(
        read_table(spark, output_dir, DOCS), "title", "content"
    ) == [("a", "C"), ("b", "B")]
    log = collect_sorted_rows(
        read_service_log(spark, output_dir),
        "batch",
        *OUTCOME_COUNTS,
        "n_documents_written",
    )
    assert [row[1:] for row in log] == [
        (0, 1, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
        (0, 0, 1, 1, 0, 1),
    ]


def test_an_older_fetch_never_overrides_a_newer_one_in_a_shared_document(
    spark, input_dir, output_dir
):
    accounts = [("o", name, name, make_doc_link("D1")) for name in "ab"]
    write_landing_tables(
        input_dir,
        accounts=accounts,
        docs=[OLD_DOC],
        fetches=[make_fetch_row(100, "newer", url="a")],
    )
    sync_service_stream(spark, input_dir, output_dir)
    write_landing_file(input_dir, FETCHES, [make_fetch_row(1, "older", url="b")])
    hashes = collect_sorted_rows(
        sync_service_stream(spark, input_dir, output_dir), "username", "note_hash"
    )
    assert hashes == [("a", short_hash("newer")), ("b", short_hash("older"))]
    assert collect_sorted_rows(read_table(spark, output_dir, DOCS), "content") == [
        ("newer",)
    ]


def test_the_same_text_again_is_planned_only_for_a_contested_document(
    spark, input_dir, output_dir
):
    accounts = [
        *(("o", name, name, make_doc_link("D1")) for name in "ab"),
        ("o", "alone", "a", None),
    ]
    for spec, rows in ((ACCOUNTS, accounts), (DOCS, [OLD_DOC]), (ORIGINS, [])):
        write_landing_file(input_dir, spec, rows)
    first = write_landing_file(
        input_dir,
        FETCHES,
        [make_fetch_row(1, "A", url="a"), make_fetch_row(2, "B", url="b")],
    )
    os.utime(first, (time.time() - 60,) * 2)
    write_landing_file(input_dir, FETCHES, [make_fetch_row(3, "A", url="a")])
    sync_service_stream(spark, input_dir, output_dir, pace=ONE_FILE_PER_BATCH)
    last_batch = collect_sorted_rows(
        read_output_table(spark, output_dir, "batch_outcomes"),
        "username",
        "decision",
        "outcome",
    )
    assert last_batch == [("a", "update", "updated"), ("alone", None, "unchanged")]
    assert collect_sorted_rows(
        read_table(spark, output_dir, DOCS), "title", "content"
    ) == [("alone", "A"), ("one", "A")]


def test_the_endpoint_keeps_its_order_when_another_job_writes_the_store(
    spark, input_dir, output_dir
):
    def update(seq):
        return (
            f"r{seq}",
            seq,
            timestamp_at(),
            make_request_body("update", doc_id="D1", content=f"seq{seq}"),
        )

    request_endpoint_stream(
        spark,
        write_landing_tables(input_dir, docs=[OLD_DOC], raw_requests=[update(9)]),
        output_dir,
    )
    orphan_document_cleanup(spark, input_dir, output_dir)
    write_landing_file(input_dir, RAW_REQUESTS, [update(2)])
    assert collect_sorted_rows(
        request_endpoint_stream(spark, input_dir, output_dir)
    ) == [("D1", "seq9", True, 2, 9)]


def test_listings_lead_the_service_and_a_late_one_undoes_writes(
    spark, input_dir, output_dir
):
    def state_after(*listings):
        write_landing_file(input_dir, LISTINGS, listings)
        (account,) = collect_sorted_rows(
            sync_from_listings_stream(spark, input_dir, output_dir)
        )
        return (
            *account[2:5],
            account[6],
            collect_sorted_rows(
                read_table(spark, output_dir, DOCS), "title", "content"
            ),
        )

    fetches = [
        make_fetch_row(15, "A", url="s"),
        make_fetch_row(25, "B", url="t"),
        make_fetch_row(26, "stale", url="s"),
        make_fetch_row(35, "C", url="t"),
    ]
    write_landing_tables(input_dir, docs=[OLD_DOC], fetches=fetches)
    linked = make_listing_row(10, u=("s", make_note("D1", "old", "u")))
    blanked = make_listing_row(20, u=("t", ""))
    removed = make_listing_row(30)
    assert state_after(linked, blanked, removed) == (
        False,
        1,
        1,
        "B",
        [("one", "A"), ("u", "B")],
    )
    assert state_after(make_listing_row(12), make_listing_row(22)) == (
        False,
        0,
        0,
        None,
        [("one", "old")],
    )


def test_a_late_fetch_replays_one_user_in_one_period_and_corrects_the_report(
    spark, input_dir, output_dir
):
    users = {"u": ("s", make_note("D1", "old", "u")), "other": ("t", None)}
    fetches = [
        make_fetch_row(12, "old", url="s"),
        make_fetch_row(13, "x", status=500, url="s"),
        make_fetch_row(35, "new", url="s"),
    ]
    write_landing_tables(
        input_dir,
        docs=[OLD_DOC],
        listings=[make_listing_row(n, **users) for n in (10, 20, 30)],
        fetches=fetches,
    )
    service_report_stream(spark, input_dir, output_dir)
    write_landing_file(input_dir, FETCHES, [make_fetch_row(11, "late", url="s")])
    report = collect_sorted_rows(
        service_report_stream(spark, input_dir, output_dir),
        "listing_id",
        "n_users",
        *OUTCOME_COUNTS,
    )
    assert report == [
        (10, 2, 1, 0, 0, 2, 0),
        (20, 2, 0, 0, 0, 0, 0),
        (30, 2, 0, 0, 0, 1, 0),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "batch_tallies"), "listing_id", "username"
    ) == [(10, "u")]
    assert collect_sorted_rows(read_table(spark, output_dir, DOCS), "content") == [
        ("new",)
    ]


def test_polled_texts_are_written_once_and_replaced_ones_are_not_shuffled(
    spark, input_dir, output_dir, tmp_path
):
    chance = random.Random(0)
    texts = [chance.randbytes(5000).hex() for _ in range(500)]
    fetches = [
        make_fetch_row(number, text, url="s") for number, text in enumerate(texts, 1)
    ]
    write_landing_tables(
        input_dir, listings=[make_listing_row(0, u=("s", None))], fetches=fetches
    )
    with task_metrics(spark, tmp_path) as tasks:
        accounts = collect_sorted_rows(
            sync_from_listings_stream(spark, input_dir, output_dir)
        )
    assert accounts == [("o", "u", True, 1, 499, short_hash(texts[-1]), texts[-1])]
    text_bytes = sum(map(len, texts))
    assert sum_shuffle_bytes(tasks) < 0.1 * text_bytes
    assert (
        sum(task["Output Metrics"]["Bytes Written"] for task in tasks)
        < 1.2 * text_bytes
    )


def test_hot_accounts_and_large_listings_give_the_stated_results(
    spark, odd_dir, output_dir, eager_slicing, settings, monkeypatch
):
    monkeypatch.setattr(listed, "_USERS_PER_TASK", 3)
    settings("spark.sql.shuffle.partitions", "32")
    for job in (sync_from_listings_stream, service_report_stream):
        assert_matches_sql(job, job(spark, odd_dir, output_dir), odd_dir)


def test_catching_up_on_the_report_shuffles_each_fetch_once(
    spark, input_dir, output_dir, tmp_path
):
    fetches = [
        make_fetch_row(number, "AB"[number // 10 % 2], url="s")
        for number in range(2000)
    ]
    write_landing_tables(
        input_dir,
        listings=[make_listing_row(n, u=("s", None)) for n in (0, 1000)],
        fetches=fetches,
    )
    with task_metrics(spark, tmp_path) as tasks:
        report = collect_sorted_rows(
            service_report_stream(spark, input_dir, output_dir),
            "listing_id",
            *OUTCOME_COUNTS,
        )
    assert report == [(0, 0, 1, 900, 99, 0), (1000, 0, 1, 900, 99, 0)]
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) < 1.5 * len(fetches)


@pytest.mark.parametrize("listing_is_late", [False, True])
def test_a_large_replay_gets_more_tasks_rather_than_larger_ones(
    spark, input_dir, output_dir, tmp_path, settings, monkeypatch, listing_is_late
):
    monkeypatch.setattr(runner, "ROWS_PER_TASK", 250, raising=False)
    settings("spark.sql.shuffle.partitions", "2")
    fetches = [
        (n, "o", f"u{n % 100}", "s", timestamp_at(n), 200, 1, "AB"[n // 1000 % 2])
        for n in range(4000)
    ]
    listings = [
        make_listing_row(
            0,
            **{
                f"u{n}": ("s", make_doc_link("gone") if n < 10 else None)
                for n in range(100)
            },
        )
    ]
    write_landing_tables(input_dir, fetches=fetches)
    if listing_is_late:
        service_report_stream(spark, input_dir, output_dir)
    write_landing_file(input_dir, LISTINGS, listings)
    with task_metrics(spark, tmp_path) as tasks:
        report = collect_sorted_rows(
            service_report_stream(spark, input_dir, output_dir),
            "n_users",
            *OUTCOME_COUNTS,
        )
    assert report == [(100, 0, 90, 3240, 270, 400)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < len(fetches) / 4
    )


def test_batch_settings_grow_with_the_batch_and_yield_to_the_session(spark, settings):
    settings("spark.sql.parquet.compression.codec", "gzip")
    before = spark.conf.getAll
    with runner.batch_settings(spark, 40 * runner.ROWS_PER_TASK):
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "40"
        )
        assert spark.conf.get("spark.sql.parquet.compression.codec") == "gzip"
    assert spark.conf.getAll == before
