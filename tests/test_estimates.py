"""Tests comparing sketch- and sample-based estimates with exact results."""

import math

import pytest

from syncline.plans.documents.sampling import drift_rate_estimate
from syncline.plans.polls.contents import distinct_contents_estimate
from syncline.plans.polls.health import fetch_quantiles
from tests.support import (
    timestamp_at,
    connect_duckdb,
    write_landing_tables,
    make_note,
    collect_sorted_rows,
    read_output_table,
)

USABLE_FETCH_PREDICATE = "status NOT BETWEEN 400 AND 599 AND body <> ''"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write data for one origin with high enough cardinality that the estimates are inexact."""
    fetches = [
        (
            i,
            "big",
            "u",
            f"url {i % 30_011}",
            timestamp_at(i * 9),
            200,
            i**2 % 99_991,
            f"text {i % 50_021}",
        )
        for i in range(60_000)
    ]
    accounts = [
        ("big", f"u{i}", None, make_note(f"D{i}", "noted", "u")) for i in range(12_000)
    ]
    docs = [
        (f"D{i}", "", "edited" if i < 3_600 else "noted", None, False)
        for i in range(12_000)
    ]
    return write_landing_tables(
        tmp_path_factory.mktemp("crowded"),
        fetches=fetches,
        accounts=accounts,
        docs=docs,
    )


@pytest.fixture(params=["odd_dir", "sample_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance(spark, folder):
    query = f"""
        SELECT origin, count(DISTINCT fetched_at::DATE), count(DISTINCT body), count(DISTINCT url)
        FROM fetches WHERE {USABLE_FETCH_PREDICATE} GROUP BY origin"""
    expected = [
        (origin, n_days, *(pytest.approx(count, rel=0.05, abs=2) for count in counts))
        for origin, n_days, *counts in sorted(
            connect_duckdb(folder).sql(query).fetchall()
        )
    ]
    assert (
        sorted(collect_sorted_rows(distinct_contents_estimate(spark, folder)))
        == expected
    )


def test_quantiles_are_within_rank_error_tolerance(spark, folder):
    query = f"""
        WITH once AS (SELECT DISTINCT * FROM fetches)
        SELECT (origin, measure), list(value ORDER BY value) FROM (
          SELECT origin, 'elapsed_ms' AS measure, elapsed_ms AS value FROM once WHERE elapsed_ms IS NOT NULL
          UNION ALL SELECT origin, 'body_bytes', strlen(body) FROM once WHERE {USABLE_FETCH_PREDICATE}
        ) GROUP BY origin, measure"""
    values_by_group = dict(connect_duckdb(folder).sql(query).fetchall())
    result = collect_sorted_rows(fetch_quantiles(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(values_by_group)
    for origin, measure, n, max_value, *quantiles in result:
        values = values_by_group[origin, measure]
        assert (n, max_value, quantiles) == (len(values), values[-1], sorted(quantiles))
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (
                quantile
                in values[
                    max(math.floor((probability - 0.005) * n) - 1, 0) : math.ceil(
                        (probability + 0.005) * n
                    )
                ]
            )


def test_drift_rate_is_exact_for_full_population_and_approximate_for_sample(
    spark, folder, output_dir
):
    query = """
        SELECT count(*), avg((md5(content)[:12] IS DISTINCT FROM regexp_extract(note, '[?&]h=([a-f0-9]+)', 1))::INT)
        FROM (SELECT DISTINCT * FROM accounts)
        JOIN docs ON doc_id = regexp_extract(note, '/document/d/([a-zA-Z0-9_-]+)', 1)
        WHERE regexp_matches(note, '[?&]h=[a-f0-9]')"""
    [(n_population, drift_rate)] = connect_duckdb(folder).sql(query).fetchall()
    n_sample = min(n_population, 5000)
    estimate = collect_sorted_rows(drift_rate_estimate(spark, folder, output_dir))
    assert estimate == [
        (
            n_population,
            n_sample,
            pytest.approx(drift_rate, abs=1e-12 if n_sample == n_population else 0.03),
        )
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    read_output_table(spark, output_dir, "drift_sample"),
                    "origin",
                    "username",
                )
            )
        )
        == n_sample
    )
    assert collect_sorted_rows(drift_rate_estimate(spark, folder)) == estimate


def test_drift_rate_is_null_for_empty_input(spark, input_dir):
    assert collect_sorted_rows(
        drift_rate_estimate(spark, write_landing_tables(input_dir))
    ) == [(0, 0, None)]
