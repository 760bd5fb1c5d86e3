"""Tests for sync jobs: change classification, output tables, failure recovery and idempotency."""

import json

import pytest

from syncline.functions.notes import extract_doc_id
from syncline.operators.accounts import extract_state, reset_notes, resolve_urls
from syncline.operators.changes import classify_changes
from syncline.plans.accounts.ingest import stack_account_exports
from syncline.plans.documents.upkeep import orphan_document_cleanup
from syncline.plans.sync.backfill import sync_backfill
from syncline.plans.sync.cycle import sync_cycle, sync_document_store
from syncline.plans.sync.outbox import request_outbox, write_back_notes
from syncline.plans.sync.reset import clear_notes, reset_and_resync
from syncline.plans.sync.serve import sync_and_serve
from syncline.settings import MissingSetting, NotConfirmed
from syncline.sources.fetches import fingerprint_contents
from syncline.sources.folders import list_committed_versions
from syncline.sources.schemas import ACCOUNTS, DOCS, FETCHES, LISTINGS, ORIGINS, REPLIES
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
    read_output_table,
)

USERS = [
    ("east", "ali", "/ali", "hand-written"),
    ("west", "ali", "/ali", None),
    ("west", "changed", "/changed", make_note("D1", "old", "changed")),
    ("west", "dangling", "/changed", make_doc_link("gone")),
    ("west", "failing", "/failing", make_note("D2", "old", "failing")),
]
OLD_DOCS = [
    ("D1", "one", "old", "private", True),
    ("D2", "two", "old", "link_view", False),
]
EXPECTED_DOCS_AFTER_SYNC = [
    ("ali", "east text", "link_view", False),
    ("ali", "west text", "link_view", False),
    ("one", "new", "private", True),
    ("two", "old", "link_view", False),
]


def make_listing_row(listing_id, origin, users=USERS, extra=()):
    user_records = [
        dict(zip(ACCOUNTS.columns[1:], user[1:], strict=True))
        for user in users
        if user[0] == origin
    ]
    return (
        listing_id,
        origin,
        timestamp_at(listing_id),
        200,
        json.dumps({"users": [*user_records, *extra]}),
    )


@pytest.fixture
def two_origins(input_dir):
    polls = [
        ("east", "ali", 200, "east text"),
        ("west", "ali", 200, "first west text"),
        ("west", "ali", 200, "west text"),
        ("west", "changed", 200, "new"),
        ("west", "failing", 200, "old"),
        ("west", "failing", 503, "busy"),
    ]
    return write_landing_tables(
        input_dir,
        origins=[(name, f"https://{name}", None) for name in ("east", "west", "down")],
        accounts=USERS,
        docs=OLD_DOCS,
        listings=[
            make_listing_row(1, "east", extra=[7]),
            make_listing_row(2, "west"),
            (3, "down", timestamp_at(), 200, "<html>"),
        ],
        fetches=[
            (
                fetch_id,
                origin,
                name,
                f"https://{origin}/{name}",
                timestamp_at(fetch_id),
                status,
                1,
                body,
            )
            for fetch_id, (origin, name, status, body) in enumerate(polls)
        ],
    )


def read_stored_docs(spark, folder):
    return collect_sorted_rows(read_table(spark, folder, DOCS).drop("doc_id"))


def read_linked_doc_contents(spark, folder):
    accounts = read_table(spark, folder, ACCOUNTS).withColumn(
        "doc_id", extract_doc_id("note")
    )
    linked_rows = collect_sorted_rows(
        accounts.join(read_table(spark, folder, DOCS), "doc_id"),
        "origin",
        "username",
        "content",
    )
    return {
        f"{origin}/{username}": content for origin, username, content in linked_rows
    }


def assert_synced_once(spark, folder):
    assert read_stored_docs(spark, folder) == EXPECTED_DOCS_AFTER_SYNC
    assert read_linked_doc_contents(spark, folder) == {
        "east/ali": "east text",
        "west/ali": "west text",
        "west/changed": "new",
        "west/failing": "old",
    }


def test_classify_changes_returns_expected_decisions(spark):
    cases = {
        (None, "/s", "abc", None): "invalid",
        ("a", None, None, None): "skip_no_url",
        ("b", "", None, "/document/d/D1"): "skip_no_url",
        ("c", "/s", None, None): "skip_no_content",
        ("d", "/s", "", "/document/d/D1?h=00"): "skip_no_content",
        ("e", "/s", " ", "free text"): "create",
        ("f", "/s", "abc", "?h=900150983cd2"): "create",
        ("g", "/s", "abc", "/document/d/D1"): "update",
        ("h", "/s", "abc\n", "/document/d/D1?h=900150983cd2"): "update",
        ("i", "/s", "abc", "/document/d/D1?h=900150983cd24f"): "update",
        ("j", "/s", "abc", "/document/d/D1?h=900150983cd2#other"): "unchanged",
    }
    accounts = spark.createDataFrame(
        list(cases),
        "username string, subscription_url string, content string, note string",
    )
    classified = classify_changes(fingerprint_contents(extract_state(accounts)))
    assert [row.decision for row in classified.collect()] == list(cases.values())


def test_urls_are_resolved_by_plain_concatenation(spark):
    origins = spark.createDataFrame(
        [("p", "https://p", None), ("slash", "https://p/", None)], ORIGINS.schema
    )
    expected = [
        ("p", "", None),
        ("p", "//c/s", "https://p//c/s"),
        ("p", "/s", "https://p/s"),
        ("p", "s", "s"),
        ("slash", "/s", "https://p//s"),
        ("unknown", "/s", None),
    ]
    accounts = spark.createDataFrame(
        [case[:2] for case in expected], "origin string, subscription_url string"
    )
    assert collect_sorted_rows(resolve_urls(accounts, origins)) == expected


def test_export_union_and_note_reset_keep_origins_isolated(
    spark, two_origins, output_dir, tmp_path
):
    users = spark.createDataFrame(
        [("kept", "ali", "/s")] * 2,
        "note string, username string, subscription_url string",
    )
    for folder in ("exports/origin=west", "elsewhere"):
        users.write.parquet(f"{tmp_path}/{folder}")
    stack_account_exports(
        spark, two_origins, output_dir, {"east": f"{tmp_path}/elsewhere"}
    )
    for _ in range(2):
        combined_exports = stack_account_exports(
            spark, two_origins, output_dir, exports_dir=f"{tmp_path}/exports"
        )
        assert collect_sorted_rows(combined_exports, "url", "name") == [
            ("https://east/s", "east_ali"),
            ("https://west/s", "west_ali"),
        ]
    accounts = read_table(spark, output_dir, ACCOUNTS)
    assert collect_sorted_rows(reset_notes(accounts, "west")) == [
        ("east", "ali", "/s", "kept"),
        ("west", "ali", "/s", ""),
    ]


def test_sync_cycle_writes_output_tables_and_is_idempotent(
    spark, two_origins, output_dir
):
    first_run = sync_cycle(spark, two_origins, output_dir)
    assert [row[2] for row in collect_sorted_rows(first_run)] == [
        "created",
        "created",
        "updated",
        "update_failed",
        "skipped",
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "user_counts"), "origin", "n"
    ) == [("down", 0), ("east", 2), ("west", 4)]
    quarantined = collect_sorted_rows(
        read_output_table(spark, output_dir, "quarantined_listings"),
        "origin",
        "reason",
        "payload",
    )
    assert quarantined == [
        ("down", "unreadable", "<html>"),
        ("east", "no_username", "7"),
    ]

    second_run = sync_cycle(spark, two_origins, output_dir)
    assert [row[2] for row in collect_sorted_rows(second_run)] == ["unchanged"] * 3 + [
        "update_failed",
        "skipped",
    ]
    assert collect_sorted_rows(
        second_run, "origin", "username", "note"
    ) == collect_sorted_rows(first_run, "origin", "username", "note")
    assert_synced_once(spark, output_dir)


def test_notes_survive_failed_listing_but_are_overwritten_by_panel_edit(
    spark, two_origins, output_dir
):
    sync_cycle(spark, two_origins, output_dir)
    edited_listing = make_listing_row(
        5, "east", [("east", "ali", "/ali", make_doc_link("D2"))]
    )
    write_landing_file(
        two_origins, LISTINGS, [(4, "west", timestamp_at(4), 502, None), edited_listing]
    )
    assert collect_sorted_rows(
        sync_cycle(spark, two_origins, output_dir), "origin", "outcome"
    ) == [("east", "updated")]
    contents = read_linked_doc_contents(spark, output_dir)
    assert (contents["west/ali"], contents["west/failing"]) == (
        "west text",
        "east text",
    )


def test_first_cycle_preserves_accounts_of_unavailable_origin(
    spark, input_dir, output_dir
):
    user = ("west", "u", "/u", make_doc_link("D2"))
    write_landing_tables(
        input_dir,
        accounts=[user],
        docs=OLD_DOCS,
        listings=[(1, "west", timestamp_at(), 502, None)],
    )
    assert collect_sorted_rows(sync_cycle(spark, input_dir, output_dir)) == []
    assert collect_sorted_rows(read_table(spark, output_dir, ACCOUNTS)) == [user]
    assert ("D2", "kept") in collect_sorted_rows(
        orphan_document_cleanup(spark, input_dir, output_dir), "doc_id", "action"
    )

    write_landing_file(
        input_dir,
        LISTINGS,
        [make_listing_row(2, "west", [(*user[:3], "edited since")])],
    )
    assert collect_sorted_rows(sync_cycle(spark, input_dir, output_dir), "note") == [
        ("edited since",)
    ]


def test_sync_cycle_raises_on_missing_settings(spark, two_origins, output_dir):
    with pytest.raises(MissingSetting, match="link_base"):
        sync_cycle(spark, two_origins, output_dir, link_base="")
    with pytest.raises(MissingSetting, match="output_dir"):
        sync_cycle(spark, two_origins, "")


@pytest.mark.parametrize("table", ["docs", "accounts"])
@pytest.mark.parametrize("job", [sync_document_store, sync_and_serve])
def test_retry_after_failure_creates_no_duplicate_documents(
    spark, two_origins, output_dir, monkeypatch, job, table
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_write_failure(patch, table)
        job(spark, two_origins, output_dir)
    job(spark, two_origins, output_dir)
    assert_synced_once(spark, output_dir)


def test_cleanup_completes_interrupted_sync_before_detecting_orphans(
    spark, two_origins, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_write_failure(patch, "accounts")
        sync_document_store(spark, two_origins, output_dir)
    assert ("trashed_now",) not in collect_sorted_rows(
        orphan_document_cleanup(spark, two_origins, output_dir), "action"
    )
    assert_synced_once(spark, output_dir)


def test_backfill_stores_latest_write_per_document(spark, two_origins, output_dir):
    sync_backfill(spark, two_origins, output_dir)
    outcomes = collect_sorted_rows(
        read_output_table(spark, output_dir, "poll_outcomes"), "fetch_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == [
        "created",
        "created",
        "updated",
        "updated",
        "unchanged",
        "skipped",
    ]
    assert_synced_once(spark, output_dir)


@pytest.mark.parametrize(("fetch_id", "second"), [(1, 2), (3, 1)])
def test_backfill_resolves_write_conflict_with_latest_fetch(
    spark, input_dir, output_dir, fetch_id, second
):
    accounts = [("o", name, "/s", make_doc_link("D2")) for name in "az"]
    fetches = [
        (fetch_id, "o", "a", "u", timestamp_at(second), 200, 1, "later"),
        (2, "o", "z", "u", timestamp_at(1), 200, 1, "earlier"),
    ]
    sync_backfill(
        spark,
        write_landing_tables(
            input_dir, accounts=accounts, fetches=fetches, docs=OLD_DOCS
        ),
        output_dir,
    )
    assert read_linked_doc_contents(spark, output_dir) == {
        "o/a": "later",
        "o/z": "later",
    }


def test_outbox_rerun_does_not_duplicate_requests(spark, two_origins, output_dir):
    request_outbox(spark, two_origins, output_dir)
    request_outbox(spark, two_origins, output_dir)
    assert len(list_committed_versions(spark, f"{output_dir}/outbox")) == 1
    assert [
        json.loads(line)
        for (line,) in collect_sorted_rows(
            read_output_table(spark, output_dir, "outbox", "text")
        )
    ] == [
        {"action": "create", "username": "east_ali", "content": "east text"},
        {"action": "create", "username": "west_ali", "content": "west text"},
        {"action": "update", "doc_id": "D1", "content": "new"},
        {"action": "update", "doc_id": "gone", "content": "new"},
    ]


def test_unacknowledged_writes_stay_in_the_outbox(spark, two_origins, output_dir):
    replies = [("east", '{"ok": true, "doc_id": "N1"}'), ("west", '{"ok": true}')]
    write_landing_file(
        two_origins,
        REPLIES,
        [
            (reply_id, origin, "ali", timestamp_at(), 200, body)
            for reply_id, (origin, body) in enumerate(replies)
        ],
    )
    write_back_notes(spark, two_origins, output_dir)
    acknowledged = ("east", "ali", "/ali", make_note("N1", "east text", "ali"))
    assert collect_sorted_rows(read_table(spark, output_dir, ACCOUNTS)) == [
        acknowledged,
        *USERS[1:],
    ]
    assert (
        collect_sorted_rows(request_outbox(spark, two_origins, output_dir), "origin")
        == [("west",)] * 3
    )


def test_reset_writes_nothing_unless_confirmed(spark, two_origins, tmp_path):
    with pytest.raises(NotConfirmed):
        clear_notes(spark, two_origins, str(tmp_path / "untouched"))
    assert not (tmp_path / "untouched").exists()


def test_origin_reset_preserves_landing_accounts_of_other_origins(
    spark, two_origins, output_dir
):
    clear_notes(spark, two_origins, output_dir, origin="east", confirm=True)
    assert collect_sorted_rows(read_table(spark, output_dir, ACCOUNTS)) == [
        ("east", "ali", "/ali", ""),
        *USERS[1:],
    ]


def test_sync_after_reset_creates_documents_only_for_reset_origin(
    spark, two_origins, output_dir
):
    sync_cycle(spark, two_origins, output_dir)
    clear_notes(spark, two_origins, output_dir, origin="west", confirm=True)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "cleared_per_origin")
    ) == [("west", 4)]
    assert read_stored_docs(spark, output_dir) == EXPECTED_DOCS_AFTER_SYNC
    outcomes = [
        row[2]
        for row in collect_sorted_rows(sync_cycle(spark, two_origins, output_dir))
    ]
    assert outcomes == ["unchanged", "created", "created", "created", "skipped"]
    assert len(read_stored_docs(spark, output_dir)) == len(EXPECTED_DOCS_AFTER_SYNC) + 3


def test_each_resync_generates_new_ids_and_preserves_existing_documents(
    spark, two_origins, output_dir
):
    reset_and_resync(spark, two_origins, output_dir)
    before = set(collect_sorted_rows(read_table(spark, output_dir, DOCS)))
    write_landing_file(
        two_origins,
        FETCHES,
        [(9, "east", "ali", "https://east/ali", timestamp_at(9), 200, 1, "newer")],
    )
    reset_and_resync(spark, two_origins, output_dir)
    after = collect_sorted_rows(read_table(spark, output_dir, DOCS))
    assert set(OLD_DOCS) < before < set(after)
    assert len({doc[0] for doc in after}) == len(after) == len(OLD_DOCS) + 2 * 4
