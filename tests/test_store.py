"""Test the persisted document store: merges that avoid shuffling it, exports, and served content history."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from syncline.operators.store import (
    apply_creates,
    apply_deletes,
    apply_updates,
    latest_commands,
    merge_commands,
    patch_documents,
    replay_requests,
)
from syncline.plans.documents import publish
from syncline.plans.documents.publish import publish_documents
from syncline.plans.documents.served import served_text_history
from syncline.plans.endpoint.replay import request_log_replay
from syncline.plans.endpoint.routing import read_routed_requests
from syncline.sources import tables
from syncline.sources.buckets import BUCKETS_SETTING, cluster, merge_changes
from syncline.sources.folders import staged
from syncline.sources.schemas import DOCS, RAW_REQUESTS
from syncline.sources.tables import Workspace, read_table
from tests.support import (
    SECRET,
    Stop,
    timestamp_at,
    write_landing_file,
    write_landing_tables,
    make_doc_link,
    doc_id_for_request,
    make_request_body,
    collect_sorted_rows,
)

TWO_DOCS = [
    (doc_id, "title", f"text of {doc_id}", "link_view", False)
    for doc_id in ("D1", "D2")
]


@pytest.fixture(scope="module")
def store(spark, odd_dir):
    """Return a store built from the edge-case data, with its buckets spread across two table versions."""
    workspace = Workspace(spark, odd_dir)
    workspace.adopt(DOCS)
    workspace.upsert(DOCS, workspace.stored(DOCS).filter("doc_id = 'D1'"))
    return workspace


@pytest.fixture(scope="module")
def commands(spark, odd_dir):
    return staged(read_routed_requests(spark, odd_dir, SECRET).distinct())


def has_store_shuffle(df, capsys):
    """Return whether any store scan has an Exchange ancestor in the physical plan."""
    df.explain()
    node_stack, shuffle_flags = [], []
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        node_stack = [(level, node) for level, node in node_stack if level < depth] + [
            (depth, line[depth:])
        ]
        if "FileScan" in line and "request_id" not in line and "action" not in line:
            shuffle_flags.append(any("Exchange" in node for _, node in node_stack))
    assert shuffle_flags
    return any(shuffle_flags)


def apply_writes(docs, commands):
    return merge_commands(docs, latest_commands(commands.filter("action != 'delete'")))


@pytest.mark.parametrize(
    "merge",
    [apply_creates, apply_updates, apply_deletes, apply_writes, replay_requests],
)
def test_merges_shuffle_only_the_commands(
    spark, odd_dir, store, commands, settings, capsys, merge
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", store.versions(DOCS.name)[-1].n_buckets)
    unbucketed_df, bucketed_df = (
        merge(docs, commands)
        for docs in (read_table(spark, odd_dir, DOCS), store.stored(DOCS))
    )
    assert has_store_shuffle(unbucketed_df, capsys) and not has_store_shuffle(
        bucketed_df, capsys
    )
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(unbucketed_df)


def test_upsert_shuffles_only_changes_and_writes_one_sorted_file_per_bucket(
    store, commands, settings, capsys
):
    settings("spark.sql.shuffle.partitions", 500)
    docs = store.stored(DOCS)
    n_buckets = store.versions(DOCS.name)[-1].n_buckets
    changes_df = cluster(apply_creates(docs.limit(0), commands), DOCS, n_buckets)
    assert not has_store_shuffle(
        merge_changes(docs, changes_df, F.lit(False), DOCS), capsys
    )
    assert not has_store_shuffle(patch_documents(docs, changes_df), capsys)
    assert not has_store_shuffle(
        merge_commands(docs, cluster(latest_commands(commands), DOCS, n_buckets)),
        capsys,
    )
    files = collect_sorted_rows(
        docs.groupBy(F.input_file_name()).agg(F.collect_list("doc_id"))
    )
    assert len({Path(file).parent.name for file, _ in files}) == len(files)
    assert all(ids == sorted(ids) for _, ids in files)


@pytest.mark.parametrize("n_tasks", [3, 5, 40])
@pytest.mark.parametrize("combine", [merge_commands, apply_deletes])
def test_merge_into_unbucketed_store_writes_one_file_per_bucket(
    spark, odd_dir, commands, settings, combine, n_tasks
):
    settings("spark.sql.shuffle.partitions", n_tasks)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings(BUCKETS_SETTING, 5)
    workspace = Workspace(spark, odd_dir)
    changes_df = latest_commands(commands) if combine is merge_commands else commands
    expected = collect_sorted_rows(combine(workspace.read(DOCS), changes_df))
    workspace.merge(DOCS, changes_df, combine)
    docs = workspace.stored(DOCS)
    assert collect_sorted_rows(docs) == expected
    assert len({Path(file).parent.name for file in docs.inputFiles()}) == len(
        docs.inputFiles()
    )


def test_merge_reads_affected_buckets_once_and_updates_only_targeted_docs(
    spark, input_dir, monkeypatch
):
    def spy_read_buckets(spark, spec, versions, buckets=None):
        bucket_reads.append(buckets)
        return original_read_buckets(spark, spec, versions, buckets)

    docs = [(f"D{i}", "title", "old", "private", True) for i in range(100)]
    request_log = [
        (
            f"r{seq}",
            seq,
            timestamp_at(),
            make_request_body("update", doc_id="D7", content=f"text {seq}"),
        )
        for seq in range(50)
    ]
    request_log.append(
        (
            "lost",
            50,
            timestamp_at(),
            make_request_body("update", doc_id="unknown", content="text"),
        )
    )
    workspace = Workspace(
        spark, write_landing_tables(input_dir, docs=docs, raw_requests=request_log)
    )
    workspace.adopt(DOCS)
    bucket_reads = []
    original_read_buckets = tables.read_buckets
    monkeypatch.setattr(tables, "read_buckets", spy_read_buckets)
    for _ in range(2):
        workspace.at_step("one").merge(
            DOCS,
            latest_commands(read_routed_requests(spark, input_dir, SECRET)),
            merge_commands,
        )
    assert len(bucket_reads) == 1 and len(bucket_reads[0]) <= 2
    docs[7] = "D7", "title", "text 49", "private", True
    assert collect_sorted_rows(workspace.stored(DOCS)) == sorted(docs, key=repr)


def test_trashed_document_is_removed_from_export_directory(
    spark, input_dir, output_dir, settings
):
    def read_doc_ids(subdir):
        return collect_sorted_rows(
            spark.read.option("recursiveFileLookup", True).parquet(
                f"{output_dir}/{subdir}"
            ),
            "doc_id",
        )

    settings(BUCKETS_SETTING, 1)
    request_log_replay(
        spark, write_landing_tables(input_dir, docs=TWO_DOCS), output_dir
    )
    publish_documents(spark, input_dir, output_dir)
    write_landing_file(
        input_dir,
        RAW_REQUESTS,
        [("r", 1, timestamp_at(), make_request_body("delete", doc_id="D1"))],
    )
    request_log_replay(spark, input_dir, output_dir, store_dir=output_dir)
    assert collect_sorted_rows(
        publish_documents(spark, input_dir, output_dir), "doc_id"
    ) == [("D2",)]
    assert read_doc_ids(publish.EXPORT) == [("D2",)]
    assert read_doc_ids(publish.WITHDRAWN) == [("D1",), ("D2",)]


@pytest.fixture
def exported(spark, input_dir, output_dir, settings):
    """Write a store of 200 public documents in six buckets, export it, and return its workspace."""
    settings(BUCKETS_SETTING, 6)
    docs = [(f"D{i}", "title", f"text {i}", "link_view", False) for i in range(200)]
    workspace = Workspace(spark, write_landing_tables(input_dir, docs=docs), output_dir)
    workspace.adopt(DOCS)
    publish_documents(spark, input_dir, output_dir)
    return workspace


def trash_docs(workspace, *doc_ids):
    deletes = [("delete", doc_id) for doc_id in doc_ids]
    workspace.merge(
        DOCS,
        workspace.spark.createDataFrame(deletes, "action string, doc_id string"),
        apply_deletes,
    )


def list_export_files(workspace):
    return set(Path(workspace.output_dir, publish.EXPORT).rglob("part-*"))


def assert_export_matches_store(workspace, **options):
    published_df = publish_documents(
        workspace.spark, workspace.input_dir, workspace.output_dir, **options
    )
    expected_df = workspace.stored(DOCS).filter("NOT trashed")
    assert published_df.columns == ["doc_id", "doc_link", "title", "content", "n_bytes"]
    assert collect_sorted_rows(
        published_df, "doc_id", "content"
    ) == collect_sorted_rows(expected_df, "doc_id", "content")
    return published_df


def test_export_rewrites_only_changed_buckets(exported):
    initial_files = list_export_files(exported)
    assert_export_matches_store(exported)
    assert list_export_files(exported) == initial_files and len(initial_files) == 6
    trash_docs(exported, "D7")
    assert assert_export_matches_store(exported).count() == 199
    assert (
        len(list_export_files(exported) - initial_files)
        == len(initial_files - list_export_files(exported))
        == 1
    )
    assert not list(Path(exported.output_dir, publish.DRAFTS).iterdir())

    exported.replace(DOCS, exported.stored(DOCS).filter("doc_id = 'D8'"))
    assert assert_export_matches_store(exported).count() == 1
    trash_docs(exported, "D8")
    assert assert_export_matches_store(exported).isEmpty() and not list_export_files(
        exported
    )


def test_changing_options_or_bucket_count_rewrites_entire_export(exported, settings):
    republished_df = assert_export_matches_store(
        exported, link_base="https://new.example", file_format="json"
    )
    assert republished_df.filter(
        ~F.col("doc_link").startswith("https://new.example/")
    ).isEmpty()
    assert {file.suffix for file in list_export_files(exported)} == {".json"}
    settings(BUCKETS_SETTING, 2)
    trash_docs(exported, "D1")
    assert_export_matches_store(
        exported, link_base="https://new.example", file_format="json"
    )
    assert {file.parent.name for file in list_export_files(exported)} == {
        "bucket=0",
        "bucket=1",
    }


@pytest.mark.parametrize("n_renames", [1, 4])
def test_export_recovers_from_crash_between_renames(exported, monkeypatch, n_renames):
    def move_or_fail(*paths):
        if next(remaining_renames, None) is None:
            raise Stop
        original_move_folder(*paths)

    trash_docs(exported, *(f"D{i}" for i in range(50)))
    remaining_renames = iter(range(n_renames))
    original_move_folder = publish.move_folder
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(publish, "move_folder", move_or_fail)
        assert_export_matches_store(exported)
    assert assert_export_matches_store(exported).count() == 150


def test_failed_export_preserves_previous_export(
    spark, input_dir, output_dir, monkeypatch
):
    previous_export_df = publish_documents(
        spark, write_landing_tables(input_dir, docs=TWO_DOCS), output_dir
    )
    error_col = F.raise_error("disk full").cast("string")
    monkeypatch.setattr(
        publish, "publish_docs", lambda docs, _: docs.withColumn("content", error_col)
    )
    with pytest.raises(Exception, match="disk full"):
        publish_documents(spark, input_dir, output_dir)
    assert collect_sorted_rows(previous_export_df, "doc_id") == [("D1",), ("D2",)]


def test_export_does_not_overwrite_unrelated_directory(spark, input_dir, output_dir):
    unrelated_file = Path(output_dir, publish.EXPORT, "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.touch()
    with pytest.raises(FileExistsError):
        publish_documents(spark, write_landing_tables(input_dir), output_dir)
    assert unrelated_file.exists()


def test_served_text_history_tracks_link_state(spark, input_dir):
    doc_id = doc_id_for_request("r20")
    writes = {
        20: ("create", "A"),
        60: ("update", "theirs"),
        80: ("update", "edit"),
        90: ("delete", None),
    }
    polls = [(30, "u", "A"), (40, "u", "B"), (70, "v", "theirs")]
    expected_states = {
        10: "no_link",
        20: "broken",
        30: "unpolled",
        40: "current",
        41: "outdated",
    }
    expected_states |= {70: "other", 71: "foreign", 81: "other", 91: "broken"}

    def make_listing(offset_s):
        user = {
            "username": "u",
            "note": make_doc_link(doc_id) if offset_s > 10 else "none yet",
        }
        return offset_s, "o", timestamp_at(offset_s), 200, json.dumps({"users": [user]})

    write_landing_tables(
        input_dir,
        listings=map(make_listing, expected_states),
        fetches=[
            (offset_s, "o", name, "s", timestamp_at(offset_s), 200, 1, text)
            for offset_s, name, text in polls
        ],
        raw_requests=[
            (
                f"r{offset_s}",
                offset_s,
                timestamp_at(offset_s),
                make_request_body(action, doc_id=doc_id, content=text),
            )
            for offset_s, (action, text) in writes.items()
        ],
    )
    assert (
        dict(
            collect_sorted_rows(
                served_text_history(spark, input_dir), "listing_id", "state"
            )
        )
        == expected_states
    )
