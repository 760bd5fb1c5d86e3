"""Tests for the latest fetches table and the Bloom filter that excludes unneeded content from it."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from syncline.operators.bloom import might_contain
from syncline.plans.sync import latest
from syncline.plans.sync.cycle import sync_document_store
from syncline.plans.sync.latest import (
    LATEST_FETCHES,
    PROCESSED_FILES,
    get_contents_for_urls,
    refresh_latest_fetches,
)
from syncline.sources.schemas import ACCOUNTS, FETCHES
from syncline.sources.tables import Workspace, read_table
from tests.support import (
    Stop,
    assert_matches_sql,
    timestamp_at,
    write_landing_file,
    write_landing_tables,
    collect_sorted_rows,
    inject_write_failure,
)


def make_fetch_row(second, url, body, status=200):
    return second, "o", "u", url, timestamp_at(second), status, 1, body


@pytest.fixture
def files_read(monkeypatch):
    file_names = set()
    original_latest_in = latest._latest_in

    def record_files_read(paths, urls):
        file_names.update(Path(path).name for path in paths)
        return original_latest_in(paths, urls)

    monkeypatch.setattr(latest, "_latest_in", record_files_read)
    return file_names


def test_bloom_filter_matches_all_keys_with_few_false_positives_unless_saturated(spark):
    urls_df = spark.range(200_000).select(
        "id", F.concat(F.lit("https://o/s/"), "id").alias("url")
    )
    is_key = F.col("id") < 50_000
    n_keys, n_passed = (
        urls_df.filter(might_contain(urls_df.filter(is_key), "url"))
        .agg(F.count_if(is_key), F.count("*"))
        .first()
    )
    assert n_keys == 50_000 and n_passed - n_keys < 0.02 * 150_000
    assert (
        urls_df.filter(
            might_contain(urls_df.filter(is_key), "url", max_bytes=4096)
        ).count()
        == 200_000
    )
    assert urls_df.filter(might_contain(urls_df.limit(0), "url")).count() == 0


def test_unlisted_urls_are_filtered_at_scan(spark, input_dir):
    write_landing_file(
        input_dir, FETCHES, [make_fetch_row(i, f"s{i}", "text") for i in range(2000)]
    )
    listed_urls_df = spark.range(100).select(F.concat(F.lit("s"), "id").alias("url"))
    returned_urls = set(
        collect_sorted_rows(
            get_contents_for_urls(Workspace(spark, input_dir), listed_urls_df), "url"
        )
    )
    assert (
        set(collect_sorted_rows(listed_urls_df)) <= returned_urls
        and len(returned_urls) < 150
    )


def test_sync_reads_only_new_files_and_files_needed_for_backfill(
    spark, input_dir, output_dir, files_read
):
    def sync_and_get_contents():
        files_read.clear()
        return dict(
            collect_sorted_rows(
                sync_document_store(spark, input_dir, output_dir), "title", "content"
            )
        )

    write_landing_tables(
        input_dir, accounts=[("o", name, name, None) for name in "abc"]
    )
    write_landing_file(
        input_dir,
        FETCHES,
        [make_fetch_row(10 + i, name, "first") for i, name in enumerate("abc")],
    )
    unlisted_url_file = write_landing_file(
        input_dir, FETCHES, [make_fetch_row(20, "joins", "left")]
    )
    assert sync_and_get_contents() == dict.fromkeys("abc", "first")
    assert ("joins", None) in collect_sorted_rows(
        read_table(spark, output_dir, LATEST_FETCHES), "url", "content"
    )

    new_fetches = [
        make_fetch_row(1, "a", "late"),
        make_fetch_row(30, "b", "second"),
        make_fetch_row(31, "c", "second"),
        make_fetch_row(32, "c", "busy", status=503),
    ]
    new_file = write_landing_file(input_dir, FETCHES, new_fetches)
    assert sync_and_get_contents() == {
        "a": "first",
        "b": "second",
        "c": "first",
    } and files_read == {new_file.name}
    new_account_df = spark.createDataFrame([("o", "d", "joins", None)], ACCOUNTS.schema)
    Workspace(spark, input_dir, output_dir).upsert(ACCOUNTS, new_account_df)
    assert sync_and_get_contents()["d"] == "left" and files_read == {
        unlisted_url_file.name
    }


def test_refresh_tracks_added_and_removed_files_after_crash(
    spark, odd_rows, tmp_path, output_dir, monkeypatch
):
    input_dir = write_landing_tables(
        tmp_path / "odd name%20", **{**odd_rows, "fetches": odd_rows["fetches"][::2]}
    )
    refresh_latest_fetches(spark, input_dir, output_dir)
    second_file = write_landing_file(input_dir, FETCHES, odd_rows["fetches"][1::2])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_write_failure(patch, PROCESSED_FILES.name)
        refresh_latest_fetches(spark, input_dir, output_dir)
    assert_matches_sql(
        refresh_latest_fetches,
        refresh_latest_fetches(spark, input_dir, output_dir),
        input_dir,
    )
    second_file.unlink()
    assert_matches_sql(
        refresh_latest_fetches,
        refresh_latest_fetches(spark, input_dir, output_dir),
        input_dir,
    )
