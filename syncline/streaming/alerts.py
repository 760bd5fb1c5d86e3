"""Windowed monitoring of fetch failures and rejected requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import is_failed_call
from syncline.functions.times import HOUR, truncate_timestamp
from syncline.operators.store import is_accepted, request_route
from syncline.settings import endpoint_secret
from syncline.sources.schemas import FETCHES, RAW_REQUESTS, TableSpec
from syncline.sources.tables import Workspace
from syncline.sources.wire import read_requests
from syncline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    materialise_aggregate,
    read_stream,
)

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
MIN_FAILURES = 5

FAILURE_WINDOWS = TableSpec(
    "fetch_failure_windows",
    "origin string, window_start timestamp, n_fetches bigint, n_failed bigint, alert boolean",
    ("origin", "window_start"),
    time="window_start",
)
REJECT_COUNTS = TableSpec(
    "rejected_request_counts",
    "hour_start timestamp, route string, n_requests bigint, n_secrets bigint, first_seq bigint, last_seq bigint",
    ("hour_start", "route"),
    time="hour_start",
)


def fetch_failure_windows_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count fetches and failures per origin over sliding windows and write them to ``fetch_failure_windows``.

    ``alert`` is true when a window has at least five failures and a failure rate above 50%.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    n_failed = F.col("n_failed")
    window_counts = (
        read_stream(workspace, FETCHES, pace)
        .select("fetch_id", "origin", "fetched_at", is_failed_call().alias("failed"))
        .dropDuplicates(["fetch_id"])
        .groupBy(
            "origin",
            F.window("fetched_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
                "window_start"
            ),
        )
        .agg(F.count("*").alias("n_fetches"), F.count_if("failed").alias("n_failed"))
        .withColumn(
            "alert", (n_failed >= MIN_FAILURES) & (2 * n_failed > F.col("n_fetches"))
        )
    )
    materialise_aggregate(
        workspace, window_counts, FAILURE_WINDOWS, pace
    ).awaitTermination()
    return workspace.stored(FAILURE_WINDOWS)


def rejected_requests_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count rejected requests per UTC hour and reason and write the counts to ``rejected_request_counts``.

    ``n_secrets`` is the number of distinct invalid secrets tried. Each request emits one deduplication key for
    its ID and one for its secret, so a single deduplication serves both counts. Submitted secrets are hashed
    with the valid secret as the key, so neither the table nor the checkpoint exposes them.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    secret = endpoint_secret(secret)
    requests = read_requests(read_stream(workspace, RAW_REQUESTS, pace)).withColumn(
        "route", request_route(secret)
    )
    secret_hash = F.when(
        F.col("route") == "unauthorized", F.sha2(F.concat(F.lit(secret), "secret"), 256)
    )
    dedup_keys = requests.filter(~is_accepted()).select(
        truncate_timestamp("received_at", HOUR).alias("hour_start"),
        "route",
        "seq",
        F.posexplode(F.array_compact(F.array("request_id", secret_hash))).alias(
            "is_secret", "mark"
        ),
    )
    counts = (
        dedup_keys.dropDuplicates(["hour_start", "is_secret", "mark"])
        .groupBy("hour_start", "route")
        .agg(
            F.count_if(F.col("is_secret") == 0).alias("n_requests"),
            F.sum("is_secret").alias("n_secrets"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    materialise_aggregate(workspace, counts, REJECT_COUNTS, pace).awaitTermination()
    return workspace.stored(REJECT_COUNTS)
