"""Poll outcome prediction. Features use only earlier polls and the current poll's timestamp and URL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import is_failed_call
from syncline.functions.text import digest
from syncline.functions.times import MINUTE, micros_between
from syncline.operators.polls import observe
from syncline.operators.timeline import Timeline, analyse_timelines
from syncline.plans.models.classifier import MAX_TRAINING_ROWS, Target, train_and_score
from syncline.settings import EXAMPLE_HOLDOUT_START
from syncline.sources.schemas import ACCOUNT_KEY, FETCH_ORDER, FETCHES
from syncline.sources.tables import Workspace

CHANGE_TARGET = Target(
    "change",
    "changed",
    "p_change",
    ("account_odds", "account_last", "log_gap", "new_url"),
)
FAILURE_TARGET = Target(
    "failure",
    "failed",
    "p_fail",
    ("account_odds", "account_last", "origin_odds", "origin_last", "origin_failing"),
)

# If an origin's previous fetch failed within this interval, assume an ongoing outage.
OUTAGE_SPAN = 10 * MINUTE

# Prior pseudo-counts for smoothing each key's log-odds. Changes and failures are both rare.
PRIOR_YES, PRIOR_NO = 0.1, 1.0


def change_prediction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: datetime = EXAMPLE_HOLDOUT_START,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict the probability of a content change for each holdout poll, so accounts can be prioritised."""
    workspace = Workspace(spark, input_dir, output_dir)
    fetches = workspace.read(FETCHES)
    polls = observe(fetches, {"text": digest("content"), "url": F.xxhash64("url")})
    examples = analyse_timelines(
        polls, ACCOUNT_KEY, FETCH_ORDER, _change_examples, probe=fetches
    )
    return train_and_score(
        workspace, CHANGE_TARGET, examples, holdout_start, max_training_rows
    )


def fetch_failure_prediction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: datetime = EXAMPLE_HOLDOUT_START,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict the probability of failure for each holdout fetch, so a sync pass can defer likely failures."""
    workspace = Workspace(spark, input_dir, output_dir)
    polls = workspace.read(FETCHES).select(
        *ACCOUNT_KEY, *FETCH_ORDER, is_failed_call().alias("failed")
    )
    examples = analyse_timelines(polls, ["origin"], FETCH_ORDER, _failure_examples)
    return train_and_score(
        workspace, FAILURE_TARGET, examples, holdout_start, max_training_rows
    )


def _change_examples(polls: DataFrame, timeline: Timeline) -> DataFrame:
    previous = F.col("before")
    poll_pairs = timeline.distinct(
        polls, previous={"before": F.struct("text", "url", "fetched_at")}
    )
    examples = poll_pairs.filter(previous.isNotNull()).select(
        *ACCOUNT_KEY,
        *FETCH_ORDER,
        (F.col("text") != previous["text"]).alias("changed"),
        (F.col("url") != previous["url"]).alias("new_url"),
        F.log1p(micros_between(previous["fetched_at"], "fetched_at") / MINUTE).alias(
            "log_gap"
        ),
    )
    return _with_label_history(examples, timeline, "changed", "account")


def _failure_examples(polls: DataFrame, timeline: Timeline) -> DataFrame:
    with_origin_history = _with_label_history(
        timeline.distinct(polls), timeline, "failed", "origin"
    )
    with_account_history = _with_label_history(
        with_origin_history, timeline.within("username"), "failed", "account"
    )
    is_recent = micros_between("origin_last_at", "fetched_at") <= OUTAGE_SPAN
    return with_account_history.withColumn(
        "origin_failing", F.col("origin_last") & is_recent
    )


def _with_label_history(
    df: DataFrame, timeline: Timeline, label_col: str, prefix: str
) -> DataFrame:
    """Add features from each key's earlier labels: ``<prefix>_odds`` (log-odds), ``_last`` and ``_last_at``."""
    previous_label = F.col(f"{prefix}_last")
    lagged = timeline.neighbours(
        df, previous={f"{prefix}_last": label_col, f"{prefix}_last_at": "fetched_at"}
    )
    indicators = {
        "n_yes": F.when(previous_label, 1).otherwise(0),
        "n_no": F.when(~previous_label, 1).otherwise(0),
    }
    log_odds = F.log((F.col("n_yes") + PRIOR_YES) / (F.col("n_no") + PRIOR_NO))
    features = {
        f"{prefix}_odds": log_odds,
        f"{prefix}_last": previous_label.eqNullSafe(True),
    }
    return (
        timeline.running(lagged, sums=indicators)
        .withColumns(features)
        .drop(*indicators)
    )
