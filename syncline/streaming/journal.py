"""Metrics log for the sync services: one row per batch, appended after the batch's writes complete."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.operators.changes import OUTCOME_COUNTS
from syncline.sources.folders import find_paths
from syncline.sources.tables import Workspace

SERVICE_LOG = "service_log"
TOTALS = (*OUTCOME_COUNTS, "n_documents_written", "bytes_written")

_SCHEMA = f"batch string, logged_at timestamp, {', '.join(f'{name} bigint' for name in TOTALS)}"


def log_batch(step: Workspace, metrics: Mapping[str, int | None]) -> None:
    """Append the step's ``metrics`` to the log, unless an earlier attempt already did.

    Each row is a single file in its own directory, so the write is atomic and a failed attempt leaves no row.
    Only this step's attempts are listed, so the cost does not grow with the log.
    """
    step_dir = f"{step.output_dir}/{SERVICE_LOG}/{step.step}/"
    if not find_paths(step.spark, f"{step_dir}*/*.parquet"):
        counts = (F.lit(metrics[name] or 0).cast("long").alias(name) for name in TOTALS)
        columns = (
            F.lit(step.step).alias("batch"),
            F.current_timestamp().alias("logged_at"),
            *counts,
        )
        step.spark.range(1, numPartitions=1).select(*columns).write.parquet(
            step_dir + uuid.uuid4().hex[:8]
        )


def read_service_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics log of the service that writes to ``output_dir``."""
    return (
        spark.read.schema(_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(f"{output_dir}/{SERVICE_LOG}")
    )
