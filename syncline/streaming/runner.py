"""Read landed tables as streams and apply each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from syncline.settings import DEFAULT_CHECK_INTERVAL_S
from syncline.sources.folders import is_local
from syncline.sources.schemas import TableSpec
from syncline.sources.tables import Workspace

# State never expires, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# With one open writer per daily partition, a task can append to a history table without sorting first.
APPEND_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# File splits and coalesced partitions are sized in compressed bytes, and a batch expands 10x or more when decompressed.
BATCH_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Sorting this many narrow rows takes a few tens of megabytes per task.
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a stream.

    Without an interval, the stream processes all available files and stops.
    """

    interval_s: int | None = DEFAULT_CHECK_INTERVAL_S
    bytes_per_batch: int = 4 * 2**30


AVAILABLE_NOW = Pace(interval_s=None)


def read_stream(workspace: Workspace, spec: TableSpec, pace: Pace) -> DataFrame:
    """Read a landed table as a stream, using its declared schema."""
    reader = workspace.spark.readStream.schema(spec.schema).option(
        "maxBytesPerTrigger", pace.bytes_per_batch
    )
    # A glob pattern matches the table whether it is a single file or a directory.
    return reader.parquet(f"{workspace.input_dir}/{{{spec.name}.parquet}}")


def start_stream(
    workspace: Workspace,
    df: DataFrame,
    table: str,
    handler: Callable[[Workspace, DataFrame], object],
    pace: Pace,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch of ``df`` and its workspace step.

    ``handler`` must write the batch to ``table`` first and continue from the written rows. A batch
    retried after a restart then sees the same rows and the same prior state, and writes only the
    tables it had not written yet. If ``df`` is stateless, every read of the batch returns the same rows,
    so columns that are only appended to a history table may be read directly from the batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        workspace.discard_superseded()
        step = workspace.at_step(f"{table}.{batch_id}")
        if step.wrote(table):
            # Stateful operators commit their state only if the batch is consumed.
            batch.write.format("noop").mode("append").save()
        handler(step, batch)

    trigger = (
        {"availableNow": True}
        if pace.interval_s is None
        else {"processingTime": f"{pace.interval_s} seconds"}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _state_settings(workspace.spark):
        return writer.option(
            "checkpointLocation", f"{workspace.output_dir}/checkpoints/{table}"
        ).start()


def materialise_aggregate(
    workspace: Workspace, aggregate: DataFrame, spec: TableSpec, pace: Pace
) -> StreamingQuery:
    """Materialise a streaming aggregate as a table, upserting the groups that each batch changes."""
    changes_table = f"changed_{spec.name}"

    def upsert_batch(step: Workspace, batch: DataFrame) -> None:
        step.upsert(spec, step.write(changes_table, batch))

    return start_stream(workspace, aggregate, changes_table, upsert_batch, pace)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Estimate the tasks needed to sort ``n_rows`` without spilling; None if the session's shuffle partitions suffice."""
    n_tasks = ceil(n_rows / ROWS_PER_TASK)
    return (
        n_tasks
        if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def batch_settings(
    spark: SparkSession, n_rows: int = 0
) -> AbstractContextManager[None]:
    """Scale the task count with ``n_rows`` to keep tasks small, without overriding explicit session settings."""
    n_tasks = estimate_task_count(spark, n_rows)
    partition_settings = (
        {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks)}
        if n_tasks
        else {}
    )
    return _default_settings(spark, BATCH_SETTINGS | partition_settings)


def _state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply streaming defaults for unset settings; a query keeps those it was started with.

    Each shuffle partition has its own state store, so a local session uses one partition per core.
    """
    settings = STATE_SETTINGS | APPEND_SETTINGS
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return _default_settings(spark, settings)


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
