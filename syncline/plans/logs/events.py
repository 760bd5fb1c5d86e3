"""Jobs that parse raw logs into typed events and report errors and unfinished writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import HTTP_FORBIDDEN
from syncline.functions.times import to_utc_date
from syncline.operators.timeline import Timeline, analyse_timelines
from syncline.sources.logs import parse_lines, read_events
from syncline.sources.schemas import ACCOUNT_KEY, LOG_LINES
from syncline.sources.tables import Workspace, read_table

WRITE_EVENTS = ("create started", "create done", "update started", "update done")


def log_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the logs into ``log_events``, writing unparseable lines to ``invalid_lines``."""
    workspace = Workspace(spark, input_dir, output_dir)
    log_lines = workspace.read(LOG_LINES)
    invalid = parse_lines(log_lines).filter(F.col("logged_at").isNull())
    events, _ = workspace.write_together(
        log_events=read_events(log_lines),
        invalid_lines=invalid.select(LOG_LINES.columns).distinct(),
    )
    return events


def log_troubleshooting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group each origin's errors by cause: ``login``, ``device_lock``, ``endpoint``, ``settings`` or ``other``.

    Panels that bind subscriptions to devices respond to polls with HTTP 403, classified as ``device_lock``.
    """
    event = F.col("event")
    cause = (
        F.when(event == "login failed", "login")
        .when(
            (event == "fetch failed") & F.col("detail").startswith(str(HTTP_FORBIDDEN)),
            "device_lock",
        )
        .when(event.isin("create failed", "store call failed"), "endpoint")
        .when(event == "settings incomplete", "settings")
        .otherwise("other")
    )
    errors = read_events(read_table(spark, input_dir, LOG_LINES)).filter(
        F.col("level") == "ERROR"
    )
    return errors.groupBy("origin", cause.alias("cause")).agg(
        F.count("*").alias("n_errors"),
        F.count_distinct(to_utc_date("logged_at")).alias("n_days"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def unfinished_writes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts where a create or update started but the next event for that action is not a completion.

    ``n_open`` counts the starts since the last completion; it keeps growing when the store
    silently rejects an update.
    """
    log_lines = read_table(spark, input_dir, LOG_LINES)
    events = read_events(log_lines).filter(
        F.col("event").isin(*WRITE_EVENTS) & F.col("detail").isNotNull()
    )
    write_events = events.select(
        "origin",
        "line_no",
        "logged_at",
        F.col("detail").alias("username"),
        F.substring_index("event", " ", 1).alias("action"),
        F.col("event").endswith("started").alias("starts"),
    )
    is_start = F.col("starts")

    def add_write_progress(df: DataFrame, timeline: Timeline) -> DataFrame:
        action_timeline = timeline.within("username", "action")
        with_done_flag = action_timeline.neighbours(
            df, following={"done_next": ~is_start}
        )
        return action_timeline.running(
            with_done_flag, sums={"n_so_far": is_start.cast("long")}
        )

    is_unfinished = is_start & ~F.col("done_next").eqNullSafe(True)
    n_closed = F.max(F.when(is_start, 0).otherwise(F.col("n_so_far")))
    return (
        analyse_timelines(
            write_events, ["origin"], ["line_no"], add_write_progress, probe=log_lines
        )
        .groupBy(*ACCOUNT_KEY, "action")
        .agg(
            F.count_if(is_start).alias("n_started"),
            F.count_if(is_unfinished).alias("n_unfinished"),
            (F.count_if(is_start) - n_closed).alias("n_open"),
            F.max_by("logged_at", F.when(is_unfinished, F.col("line_no"))).alias(
                "last_unfinished_at"
            ),
        )
        .filter(F.col("n_unfinished") > 0)
    )
