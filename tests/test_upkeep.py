"""Tests for the output and idempotency of ingestion and maintenance jobs."""

import pytest
from pyspark.sql import functions as F

from syncline.functions.notes import extract_doc_id
from syncline.functions.text import fingerprint
from syncline.operators.accounts import extract_state
from syncline.plans.accounts.ingest import listing_ingest, merge_account_sources
from syncline.plans.accounts.notes import link_base_migration, note_recovery
from syncline.plans.documents.publish import EXPORT_FORMATS, publish_documents
from syncline.plans.documents.upkeep import (
    broken_link_repair,
    orphan_document_cleanup,
    retired_origin_cleanup,
    wrong_text_repair,
)
from syncline.plans.logs.events import log_ingest
from syncline.plans.polls.contents import content_versions, current_contents
from syncline.plans.stages.sync import account_contents
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, DOCS
from syncline.sources.tables import read_table
from tests.odd_tables import MALFORMED_LOG_LINES
from tests.support import assert_matches_sql, collect_sorted_rows, read_output_table


def filter_by_values(df, **values):
    for column, value in values.items():
        df = df.filter(F.col(column) == value)
    return df


def assert_only_expected_docs_trashed(spark, cleanup_actions, input_rows, output_dir):
    trashed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            filter_by_values(cleanup_actions, action="trashed_now"), "doc_id"
        )
    }
    assert trashed_ids
    expected = [
        (*doc[:-1], doc[-1] or doc[0] in trashed_ids) for doc in input_rows["docs"]
    ]
    assert collect_sorted_rows(read_table(spark, output_dir, DOCS)) == sorted(
        expected, key=repr
    )
    requests = collect_sorted_rows(
        read_output_table(spark, output_dir, "delete_requests", "json"),
        "action",
        "doc_id",
    )
    assert sorted(requests) == sorted(("delete", doc_id) for doc_id in trashed_ids)


def test_orphans_are_trashed_once_and_excluded_from_export(
    spark, odd_dir, odd_rows, output_dir
):
    published_before = set(
        collect_sorted_rows(publish_documents(spark, odd_dir, output_dir), "doc_id")
    )
    cleanup_actions = orphan_document_cleanup(spark, odd_dir, output_dir)
    assert_only_expected_docs_trashed(spark, cleanup_actions, odd_rows, output_dir)
    assert filter_by_values(
        orphan_document_cleanup(spark, odd_dir, output_dir), action="trashed_now"
    ).isEmpty()
    trashed = set(
        collect_sorted_rows(
            filter_by_values(cleanup_actions, action="trashed_now"), "doc_id"
        )
    )
    assert (
        set(
            collect_sorted_rows(publish_documents(spark, odd_dir, output_dir), "doc_id")
        )
        == published_before - trashed
    )


def test_retired_origin_cleanup_deletes_accounts_and_trashes_documents(
    spark, odd_dir, odd_rows, output_dir
):
    assert_only_expected_docs_trashed(
        spark, retired_origin_cleanup(spark, odd_dir, output_dir), odd_rows, output_dir
    )
    remaining = {account for account in odd_rows["accounts"] if account[0] != "retired"}
    assert collect_sorted_rows(read_table(spark, output_dir, ACCOUNTS)) == sorted(
        remaining, key=repr
    )


def test_broken_link_repair_recreates_documents_with_account_content(
    spark, odd_dir, odd_rows, output_dir
):
    repaired = filter_by_values(
        broken_link_repair(spark, odd_dir, output_dir), outcome="recreated"
    )
    docs = read_table(spark, output_dir, DOCS)
    linked_docs = repaired.join(docs, extract_doc_id("note") == docs["doc_id"])
    hash_matches = linked_docs.filter(fingerprint("content") == F.col("new_hash"))
    assert (
        0
        < repaired.count()
        == hash_matches.count()
        == docs.count() - len(odd_rows["docs"])
    )
    updated_accounts = read_table(spark, output_dir, ACCOUNTS).subtract(
        read_table(spark, odd_dir, ACCOUNTS)
    )
    assert collect_sorted_rows(
        updated_accounts, *ACCOUNT_KEY, "note"
    ) == collect_sorted_rows(repaired, *ACCOUNT_KEY, "note")
    assert filter_by_values(
        broken_link_repair(spark, odd_dir, output_dir), outcome="recreated"
    ).isEmpty()


def test_wrong_text_repair_restores_account_content_and_is_idempotent(
    spark, odd_dir, odd_rows, output_dir
):
    repaired = wrong_text_repair(spark, odd_dir, output_dir).filter(
        "outcome != 'waiting'"
    )
    docs, accounts = (read_table(spark, output_dir, spec) for spec in (DOCS, ACCOUNTS))
    linked_docs = accounts.join(repaired, list(ACCOUNT_KEY), "left_semi").join(
        docs, extract_doc_id("note") == docs["doc_id"]
    )
    expected_contents = account_contents(spark, odd_dir).join(
        repaired, list(ACCOUNT_KEY), "left_semi"
    )
    assert (
        collect_sorted_rows(linked_docs, *ACCOUNT_KEY, "content")
        == collect_sorted_rows(expected_contents, *ACCOUNT_KEY, "content")
        != []
    )
    assert {doc[:2] + doc[3:] for doc in odd_rows["docs"]} < set(
        collect_sorted_rows(docs.drop("content"))
    )

    assert set(
        collect_sorted_rows(wrong_text_repair(spark, odd_dir, output_dir), "outcome")
    ) == {("kept",), ("waiting",)}
    for spec, before in ((DOCS, docs), (ACCOUNTS, accounts)):
        assert collect_sorted_rows(
            read_table(spark, output_dir, spec)
        ) == collect_sorted_rows(before)


def test_note_recovery_merges_only_recovered_notes(spark, sample_dir, output_dir):
    recovered = note_recovery(spark, sample_dir, output_dir).dropna(subset="doc_id")
    updated_accounts = read_table(spark, output_dir, ACCOUNTS).subtract(
        read_table(spark, sample_dir, ACCOUNTS)
    )
    assert (
        collect_sorted_rows(updated_accounts, *ACCOUNT_KEY, "note")
        == collect_sorted_rows(recovered, *ACCOUNT_KEY, "note")
        != []
    )


def test_link_base_migration_preserves_sync_state(spark, odd_dir, output_dir):
    link_base_migration(spark, odd_dir, output_dir, new_base="https://new.example")
    before, after = (
        extract_state(read_table(spark, folder, ACCOUNTS)).drop("note")
        for folder in (odd_dir, output_dir)
    )
    assert collect_sorted_rows(after) == collect_sorted_rows(before.distinct())
    second_run = link_base_migration(
        spark, odd_dir, output_dir, new_base="https://new.example"
    )
    assert set(collect_sorted_rows(second_run, "n_moved")) == {(0,)}


def test_merge_account_sources_is_idempotent(spark, odd_dir, output_dir):
    merge_account_sources(spark, odd_dir, output_dir)
    first_run_accounts = collect_sorted_rows(read_table(spark, output_dir, ACCOUNTS))
    second_run = merge_account_sources(spark, odd_dir, output_dir)
    assert (
        collect_sorted_rows(read_table(spark, output_dir, ACCOUNTS))
        == first_run_accounts
    )
    assert second_run.filter(F.col("change").isin("inserted", "updated")).isEmpty()


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_content_round_trips_in_every_export_format(spark, odd_dir, file_format):
    assert_matches_sql(
        publish_documents,
        publish_documents(spark, odd_dir, file_format=file_format),
        odd_dir,
    )


def test_invalid_listings_and_log_lines_are_quarantined(
    spark, odd_dir, odd_rows, output_dir
):
    valid_listing_ids = set(
        collect_sorted_rows(listing_ingest(spark, odd_dir, output_dir), "listing_id")
    )
    quarantined = read_output_table(spark, output_dir, "quarantined_listings")
    assert set(collect_sorted_rows(quarantined, "reason")) == {
        ("failed",),
        ("unreadable",),
    }
    assert not valid_listing_ids & set(collect_sorted_rows(quarantined, "listing_id"))
    log_ingest(spark, odd_dir, output_dir)
    malformed_lines = {
        row for row in odd_rows["log_lines"] if row[2] in MALFORMED_LOG_LINES
    }
    assert malformed_lines <= set(
        collect_sorted_rows(read_output_table(spark, output_dir, "invalid_lines"))
    )


def test_every_fetch_is_archived_or_quarantined(spark, odd_dir, odd_rows, output_dir):
    bodies = {fetch[0]: fetch[-1] for fetch in odd_rows["fetches"]}
    current_contents(spark, odd_dir, output_dir)
    content_versions(spark, odd_dir, output_dir)
    archive = read_output_table(spark, output_dir, "content_versions").join(
        read_output_table(spark, output_dir, "version_texts"), "text"
    )
    versions = collect_sorted_rows(archive, "fetch_id", "content", "n_fetches")
    assert all(content == bodies[fetch_id] for fetch_id, content, _ in versions)
    n_quarantined = read_output_table(spark, output_dir, "unusable_fetches").count()
    assert sum(n_fetches for _, _, n_fetches in versions) + n_quarantined == len(bodies)
