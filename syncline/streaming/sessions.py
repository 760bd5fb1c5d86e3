"""Sessionize server activity from a stream of log lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncline.functions.text import digest
from syncline.functions.times import MINUTE, micros_between, truncate_timestamp
from syncline.operators.keyed import lookup
from syncline.sources.logs import USERS_LISTED, parse_lines
from syncline.sources.schemas import LOG_LINES, TableSpec
from syncline.sources.tables import Workspace
from syncline.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream

SESSION_GAP = 30 * MINUTE

_COUNT_COLUMNS = ("n_lines", "n_cycles", "n_errors")

BATCH_ACTIVITY = "arrived_activity"
SESSIONS = TableSpec(
    "service_sessions",
    "origin string, started_at timestamp, ended_at timestamp, n_lines bigint, n_cycles bigint, n_errors bigint",
    ("origin", "started_at"),
    sought_by=("origin",),
)


def service_sessions_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain sessions per origin in ``service_sessions``; a gap of over 30 minutes starts a new session.

    Each micro-batch is pre-aggregated into 30-minute buckets. A bucket cannot span two sessions, and each origin has
    at most 48 per day. Buckets are merged with nearby stored sessions, so a late-arriving line may merge two sessions.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    lines = (
        parse_lines(read_stream(workspace, LOG_LINES, pace))
        .filter(F.col("logged_at").isNotNull())
        .select(
            "origin",
            "logged_at",
            digest("line").alias("line"),
            (F.col("event") == USERS_LISTED).alias("is_cycle"),
            (F.col("level") == "ERROR").alias("is_error"),
        )
        .dropDuplicates(["origin", "line"])
    )
    start_stream(
        workspace, lines, BATCH_ACTIVITY, _update_sessions, pace
    ).awaitTermination()
    return workspace.stored(SESSIONS)


def merge_activity_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each origin's activity intervals, which may overlap, into sessions."""
    origin_window = Window.partitionBy("origin").orderBy("started_at")
    active_until = F.max("ended_at").over(
        origin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_break", micros_between(active_until, "started_at") > SESSION_GAP
        )
        .withColumn("session_no", F.count_if("after_break").over(origin_window))
        .groupBy("origin", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .drop("session_no")
    )


def _update_sessions(step: Workspace, lines: DataFrame) -> None:
    """Merge a micro-batch with stored sessions within the session gap and upsert the result in their place."""
    totals = lines.groupBy("origin", truncate_timestamp("logged_at", SESSION_GAP)).agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        F.count("*").alias("n_lines"),
        F.count_if("is_cycle").alias("n_cycles"),
        F.count_if("is_error").alias("n_errors"),
    )
    buckets = step.write(BATCH_ACTIVITY, totals.select(SESSIONS.columns))
    batch_bounds = buckets.groupBy("origin").agg(
        F.min("started_at").alias("first"), F.max("ended_at").alias("last")
    )
    gap = F.greatest(
        micros_between("ended_at", "first"), micros_between("last", "started_at")
    )
    affected = lookup(
        step.matching(SESSIONS, buckets), batch_bounds, ["origin"]
    ).filter(gap <= SESSION_GAP)
    affected = affected.select(SESSIONS.columns)
    merged = merge_activity_intervals(buckets.unionByName(affected)).withColumn(
        "is_absorbed", F.lit(False)
    )
    step.upsert(
        SESSIONS,
        merged.unionByName(affected.withColumn("is_absorbed", F.lit(True))),
        F.col("is_absorbed"),
    )
