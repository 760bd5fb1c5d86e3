"""Reports on sync pass intervals and service restarts for each server."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.times import SECOND, micros_between
from syncline.operators.accounts import with_check_interval
from syncline.operators.keyed import lookup
from syncline.operators.timeline import (
    Timeline,
    analyse_timelines,
    last_in_run,
    first_in_run,
)
from syncline.sources.folders import staged
from syncline.sources.logs import SERVICE_STARTED, USERS_LISTED, read_events
from syncline.sources.schemas import LOG_LINES, ORIGINS
from syncline.sources.tables import read_table

USER_COUNT_PATTERN = r"\A[0-9]{1,9}\z"


def crash_loops(
    spark: SparkSession, input_dir: str, *, min_starts: int = 3
) -> DataFrame:
    """Find runs of at least ``min_starts`` consecutive service starts with no sync pass in between."""

    def aggregate_runs(events: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.runs(
            events,
            ["event"],
            F.min("line_no").alias("first_line_no"),
            first_in_run("logged_at").alias("first_at"),
            last_in_run("logged_at").alias("last_at"),
            F.count("*").alias("n_starts"),
            last_in_run("next_at").alias("recovered_at"),
            following={"next_at": "logged_at"},
        )

    runs = _analyse_milestones(read_table(spark, input_dir, LOG_LINES), aggregate_runs)
    return runs.filter(
        (F.col("event") == SERVICE_STARTED) & (F.col("n_starts") >= min_starts)
    ).drop("run_no", "event")


def cycle_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the time between passes per origin. ``n_slow`` counts periods over twice the check interval.

    The exact median is selected by rank, so no task has to hold all of an origin's periods.
    """
    periods = staged(_compute_pass_intervals(spark, input_dir).drop("n_users"))
    period = F.col("period_s")
    n_periods = F.col("n_periods")
    origin_stats = periods.groupBy("origin").agg(
        F.count("*").alias("n_periods"),
        F.max(period).alias("max_s"),
        F.count_if(period > 2.0 * F.col("check_interval")).alias("n_slow"),
    )

    def add_rank(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running(df, sums={"rank": F.lit(1)})

    ranked = lookup(
        analyse_timelines(periods, ["origin"], ["period_s", "line_no"], add_rank),
        origin_stats,
        ["origin"],
    )
    return (
        ranked.filter((2 * F.col("rank")).between(n_periods, n_periods + 2))
        .groupBy(*origin_stats.columns, "check_interval")
        .agg(F.avg(period).alias("median_s"))
        .select("origin", "check_interval", "n_periods", "median_s", "max_s", "n_slow")
    )


def cycle_period_model(
    spark: SparkSession, input_dir: str, *, max_period_s: int = 7200
) -> DataFrame:
    """Fit a least-squares linear regression of pass period on user count for each check interval.

    Periods longer than ``max_period_s`` are treated as pauses and excluded.
    """
    periods = _compute_pass_intervals(spark, input_dir).filter(
        F.col("n_users").isNotNull() & (F.col("period_s") <= max_period_s)
    )
    has_variance = F.min("n_users") < F.max("n_users")
    return periods.groupBy("check_interval").agg(
        F.count("*").alias("n_periods"),
        F.when(has_variance, F.regr_slope("period_s", "n_users")).alias(
            "seconds_per_user"
        ),
        F.when(has_variance, F.regr_intercept("period_s", "n_users")).alias("base_s"),
    )


def _compute_pass_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the seconds between consecutive passes not separated by a restart, and the earlier pass's user count."""

    def add_previous_event(events: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.neighbours(
            events, previous={"earlier": F.struct("event", "logged_at", "detail")}
        )

    previous = F.col("earlier")
    event_pairs = _analyse_milestones(
        read_table(spark, input_dir, LOG_LINES), add_previous_event
    )
    periods = event_pairs.filter(
        (F.col("event") == USERS_LISTED) & (previous["event"] == USERS_LISTED)
    ).select(
        "origin",
        "line_no",
        (micros_between(previous["logged_at"], "logged_at") / SECOND).alias("period_s"),
        F.when(
            previous["detail"].rlike(USER_COUNT_PATTERN),
            previous["detail"].try_cast("int"),
        ).alias("n_users"),
    )
    return with_check_interval(periods, read_table(spark, input_dir, ORIGINS))


def _analyse_milestones(
    log_lines: DataFrame, analyse: Callable[[DataFrame, Timeline], DataFrame]
) -> DataFrame:
    """Apply ``analyse`` to each origin's service start and user listing events, ordered by line number."""
    events = read_events(log_lines).filter(
        F.col("event").isin(SERVICE_STARTED, USERS_LISTED)
    )
    return analyse_timelines(events, ["origin"], ["line_no"], analyse, probe=log_lines)
