"""Helpers for building small test tables and comparing results."""

import hashlib
import json
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from syncline.sources import schemas
from syncline.sources.folders import list_committed_versions
from syncline.sources.tables import Workspace
from syncline.statements import build_statement

# Dummy secret used by the sample tables.
SECRET = "fixture"

LANDING_TABLE_SPECS = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds=0.0):
    return datetime(2025, 3, 6, tzinfo=UTC) + timedelta(seconds=seconds)


def short_hash(text):
    return hashlib.md5(text.encode()).hexdigest()[:12]


def doc_id_for_request(request_id):
    return "d" + hashlib.md5(request_id.encode()).hexdigest()


def make_doc_link(doc_id):
    return f"https://docs.example.com/document/d/{doc_id}/export?format=txt"


def make_note(doc_id, text, username):
    return f"{make_doc_link(doc_id)}&h={short_hash(text)}#{username}"


def make_request_body(action, **fields):
    return json.dumps({"secret": SECRET, "action": action, **fields})


def write_file(path, spec, rows):
    fields = (field.split() for field in spec.schema.split(","))
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in fields})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return path


def write_landing_file(folder, spec, rows):
    """Append ``rows`` to a landing table as one Parquet file and return its path."""
    return write_file(
        Path(folder, f"{spec.name}.parquet", f"{uuid.uuid4().hex}.parquet"), spec, rows
    )


def write_landing_tables(folder, **tables):
    """Write every landing table, empty unless rows are provided, and return the folder path."""
    for name, spec in LANDING_TABLE_SPECS.items():
        write_landing_file(folder, spec, tables.get(name, []))
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True), key=repr
    )


def evaluate(spark, column_fn, values):
    """Apply a function of one string column to each value."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return [row[0] for row in df.select(column_fn(df["value"])).collect()]


def read_output_table(spark, folder, name, file_format="parquet"):
    """Read the latest committed version of a job's output table."""
    return spark.read.format(file_format).load(
        list_committed_versions(spark, f"{folder}/{name}")[-1].path
    )


def connect_duckdb(folder):
    """Open a DuckDB connection with the landing tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in LANDING_TABLE_SPECS:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(job, result_df, folder):
    """Assert that a job's result has the same columns, types and rows as its SQL statement."""
    connection = connect_duckdb(folder)
    expected = connection.sql(build_statement(job))
    actual = connection.from_arrow(result_df.toArrow())
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    actual_rows = actual.order("ALL").fetchall()
    expected_rows = expected.order("ALL").fetchall()
    approx_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in expected_rows
    ]
    assert actual_rows == approx_rows
    return len(actual_rows)


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is filled on exit with the block's task metrics, read from an event log in ``folder``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    tasks = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as events:
        tasks += (
            event["Task Metrics"]
            for event in map(json.loads, events)
            if "Task Metrics" in event
        )


def sum_shuffle_bytes(tasks):
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


class Stop(Exception):
    """Raised to simulate a job crash."""


def inject_write_failure(monkeypatch, table, after=0):
    """Allow ``after`` more writes to ``table``, then make subsequent writes raise ``Stop``."""
    original_add_version = Workspace._add_version
    remaining_writes = iter(range(after))

    def add_version_or_fail(workspace, name, *args, **kwargs):
        if name == table and next(remaining_writes, None) is None:
            raise Stop(table)
        return original_add_version(workspace, name, *args, **kwargs)

    monkeypatch.setattr(Workspace, "_add_version", add_version_or_fail)
