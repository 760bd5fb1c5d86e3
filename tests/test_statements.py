"""Test that every job with a reference SQL statement returns the same result as that statement."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import syncline
from syncline.catalog import JOBS
from syncline.statements import statement_file
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {job.__name__: job for job in JOBS if statement_file(job).exists()}
ORDERED_BY_KEY = [
    "account_churn",
    "account_history",
    "change_feed",
    "content_line_diffs",
    "content_versions",
    "crash_loops",
    "create_provenance_stream",
    "cycle_periods",
    "document_versions",
    "fetch_outages",
    "poll_coverage",
    "served_text_history",
    "service_report_stream",
    "sync_backfill",
    "unfinished_writes",
]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert (
        assert_matches_sql(
            JOBS_WITH_SQL[name], JOBS_WITH_SQL[name](spark, odd_dir), odd_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_with_scalable_plan_on_sample_tables(
    spark, sample_dir, name, capsys, monkeypatch
):
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    result_df = JOBS_WITH_SQL[name](spark, sample_dir)
    result_df.explain()
    assert not UNSCALABLE_OPERATOR_PATTERN.search(capsys.readouterr().out)
    assert_matches_sql(JOBS_WITH_SQL[name], result_df, sample_dir)


@pytest.mark.usefixtures("eager_slicing")
@pytest.mark.parametrize("name", ORDERED_BY_KEY)
def test_job_matches_sql_with_hot_key_slicing(spark, odd_dir, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name], JOBS_WITH_SQL[name](spark, odd_dir), odd_dir
    )


def test_every_sql_file_maps_to_a_job():
    assert {path.stem for path in Path(syncline.__file__).parent.rglob("*.sql")} == {
        "terms",
        *JOBS_WITH_SQL,
    }
