"""Tests for the endpoint's batch jobs. The secrets and malformed bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syncline.operators.store import build_responses, replay_requests, route_requests
from syncline.plans.endpoint.replay import (
    document_versions,
    documents_as_of,
    request_log_compaction,
    request_log_replay,
)
from syncline.plans.endpoint.routing import request_log_responses, request_routing
from syncline.settings import EXAMPLE_LINK_BASE, SECRET_VARIABLE, MissingSetting
from syncline.sources.schemas import DOCS, RAW_REQUESTS
from syncline.sources.tables import read_table
from syncline.sources.wire import read_requests
from tests.support import (
    SECRET,
    timestamp_at,
    write_landing_tables,
    make_doc_link,
    doc_id_for_request,
    make_request_body,
    collect_sorted_rows,
    read_output_table,
)

SNAPSHOT = [
    ("D1", "one", None, None, False),
    (doc_id_for_request("r0"), "made before", "old", "private", True),
]

edits_strategy = st.tuples(
    st.integers(0, 6),
    st.sampled_from(["create", "update", "update", "delete"]),
    st.sampled_from(
        ["D1", "", "gone", *(doc_id_for_request(f"r{number}") for number in range(6))]
    ),
    st.sampled_from(["", "x", "y"]),
)


def make_request_log(*bodies):
    return [
        (f"r{seq}", seq, timestamp_at(seq), body) for seq, body in enumerate(bodies, 1)
    ]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(edits_strategy, min_size=10, max_size=40))
def test_replay_matches_applying_requests_sequentially(spark, edits):
    request_log = sorted((seq, f"r{i}", *edit) for i, (seq, *edit) in enumerate(edits))
    expected_store = {
        doc_id: (content, trashed) for doc_id, _, content, _, trashed in SNAPSHOT
    }
    expected_ok_ids = set()
    for _, request_id, action, target_id, content in request_log:
        if action == "create":
            expected_store.setdefault(doc_id_for_request(request_id), (content, False))
        elif target_id in expected_store:
            expected_store[target_id] = (
                (content, expected_store[target_id][1])
                if action == "update"
                else (expected_store[target_id][0], True)
            )
        else:
            continue
        expected_ok_ids.add((request_id,))

    raw_rows = [
        (
            request_id,
            seq,
            timestamp_at(),
            make_request_body(action, doc_id=target_id, content=text),
        )
        for seq, request_id, action, target_id, text in request_log
    ]
    routed_df = route_requests(
        read_requests(spark.createDataFrame(raw_rows, RAW_REQUESTS.schema)), SECRET
    ).checkpoint()
    docs_df = spark.createDataFrame(SNAPSHOT, DOCS.schema).checkpoint()
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            replay_requests(docs_df, routed_df), "doc_id", "content", "trashed"
        )
    } == expected_store
    assert (
        set(
            collect_sorted_rows(
                build_responses(routed_df, docs_df, EXAMPLE_LINK_BASE).filter("ok"),
                "request_id",
            )
        )
        == expected_ok_ids
    )


def test_responses_are_json_without_null_fields(spark, input_dir, output_dir):
    expected_responses = {
        "": {"ok": False, "error": "No body"},
        " ": {"ok": False, "error": "Malformed body"},
        make_request_body("rename", secret="wrong"): {
            "ok": False,
            "error": "Unauthorized",
        },
        make_request_body("CREATE"): {"ok": False, "error": "Unknown action: CREATE"},
        make_request_body(None): {"ok": False, "error": "Unknown action: undefined"},
        make_request_body("update", doc_id=doc_id_for_request("r7")): {"ok": False},
        make_request_body("create"): {
            "ok": True,
            "doc_id": doc_id_for_request("r7"),
            "doc_link": make_doc_link(doc_id_for_request("r7")),
        },
        make_request_body("delete", doc_id=doc_id_for_request("r7")): {"ok": True},
    }
    request_log_responses(
        spark,
        write_landing_tables(
            input_dir, raw_requests=make_request_log(*expected_responses)
        ),
        output_dir,
    )
    responses = [
        json.loads(line)
        for (line,) in collect_sorted_rows(
            read_output_table(spark, output_dir, "responses", "text")
        )
    ]
    assert responses == [
        {"request_id": f"r{seq}", **response}
        for seq, response in enumerate(expected_responses.values(), 1)
    ]


def test_routed_tables_contain_no_secrets(spark, input_dir, output_dir):
    valid_body = make_request_body("create", secret="hush-right")
    write_landing_tables(
        input_dir,
        raw_requests=make_request_log(
            valid_body,
            valid_body[:-1],
            make_request_body("create", secret="hush-wrong"),
        ),
    )
    request_routing(spark, input_dir, output_dir, secret="hush-right")
    commands_df, rejected_df = (
        read_output_table(spark, output_dir, name)
        for name in ("commands", "rejected_requests")
    )
    assert collect_sorted_rows(commands_df, "route", "name", "content") == [
        ("create", "user", "")
    ]
    assert collect_sorted_rows(rejected_df, "route") == [
        ("malformed",),
        ("unauthorized",),
    ]
    assert "hush" not in repr(
        collect_sorted_rows(commands_df) + collect_sorted_rows(rejected_df)
    )


def test_missing_secret_raises(spark, odd_dir, monkeypatch):
    monkeypatch.delenv(SECRET_VARIABLE)
    with pytest.raises(MissingSetting, match="secret"):
        request_routing(spark, odd_dir)


def test_repeated_replay_creates_no_new_documents(spark, odd_dir, output_dir):
    first_run_df = request_log_replay(spark, odd_dir, output_dir)
    second_run_df = request_log_replay(spark, odd_dir, output_dir, store_dir=output_dir)
    assert collect_sorted_rows(second_run_df, "doc_id", "title") == collect_sorted_rows(
        first_run_df, "doc_id", "title"
    )
    rejection_reasons = set(
        collect_sorted_rows(
            read_output_table(spark, output_dir, "rejected_requests"), "route"
        )
    )
    assert rejection_reasons == {
        ("no_body",),
        ("malformed",),
        ("unauthorized",),
        ("unknown_action",),
    }


def test_compacted_log_rebuilds_same_store(spark, odd_dir, input_dir, output_dir):
    retained_df = request_log_compaction(spark, odd_dir, output_dir)
    compacted_df = read_output_table(spark, output_dir, "compacted_requests")
    assert compacted_df.columns == RAW_REQUESTS.columns
    assert (
        compacted_df.count()
        == retained_df.count()
        < read_table(spark, odd_dir, RAW_REQUESTS).count() / 2
    )
    write_landing_tables(input_dir, raw_requests=collect_sorted_rows(compacted_df))
    rebuilt_df = request_log_replay(spark, input_dir, store_dir=odd_dir)
    assert collect_sorted_rows(rebuilt_df) == collect_sorted_rows(
        request_log_replay(spark, odd_dir)
    )


def test_versions_retain_content_and_support_point_in_time_restore(
    spark, input_dir, output_dir
):
    delete_body = make_request_body("delete", doc_id="D1")
    request_log = make_request_log(
        delete_body,
        make_request_body("update", doc_id="D1"),
        make_request_body("update", doc_id="D1", content="x"),
        delete_body,
    )
    write_landing_tables(input_dir, docs=SNAPSHOT[:1], raw_requests=request_log)
    document_versions(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "document_versions"),
        "version",
        "content",
        "trashed",
        "redundant",
    ) == [
        (1, None, True, False),
        (2, "", True, False),
        (3, "x", True, False),
        (4, "x", True, True),
    ]
    assert collect_sorted_rows(
        documents_as_of(spark, input_dir, output_dir, restore_time=timestamp_at(3))
    ) == [("D1", "", True, True)]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "restored_docs")
    ) == [("D1", "one", "", None, True)]
