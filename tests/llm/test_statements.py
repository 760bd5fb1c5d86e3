"""Test that reports with a SQL equivalent match the result of running that SQL in DuckDB."""

import random
from pathlib import Path

import duckdb
import pytest

from syncline.llm import queries, statements
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, sort_rows, random_text
from tests.support import collect_sorted_rows

SQL_BY_REPORT = {
    queries.repeated_passage_report: statements.REPEATED_PASSAGE_REPORT,
    queries.near_duplicate_classes: statements.NEAR_DUPLICATE_CLASSES,
    queries.archive_round_trip: statements.ARCHIVE_ROUND_TRIP,
    queries.importance_sample: statements.IMPORTANCE_SAMPLE,
}


def assert_matches_sql(spark, report, data_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "pages", "benchmark"):
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    expected = connection.sql(SQL_BY_REPORT[report])
    result_df = report(spark, data_dir)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_sql_on_sample_tables(spark, sample_dir, report):
    assert_matches_sql(spark, report, sample_dir)


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_sql_on_edge_case_rows(spark, input_dir, report):
    text = random_text(random.Random(1), 12)
    texts = [
        text,
        text.upper(),
        f"{text} more",
        text[:700],
        "é" * 201,
        "a b c",
        "A  b\nC",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, text), (0, text), (0, "other")]
    docs_df = make_documents_df(
        spark, rows, url=[text and text[:20] for _, text in rows]
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    docs_df.toDF("page_id", "html", "url").write.parquet(f"{input_dir}/pages.parquet")
    docs_df.filter("doc_id > 2").write.parquet(f"{input_dir}/benchmark.parquet")
    assert_matches_sql(spark, report, input_dir)
