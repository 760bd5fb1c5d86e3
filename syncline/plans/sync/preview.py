"""Dry runs of a sync pass. Nothing is written, and content is dropped in the scan stage, before any shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.operators.accounts import has_subscription_url
from syncline.operators.changes import predict_outcomes, needs_write, plan_changes
from syncline.settings import DEFAULT_CHECK_INTERVAL_S, PAUSE_PER_ACCOUNT_S
from syncline.sources.fetches import latest_fingerprints
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, DOCS, FETCHES, ORIGINS
from syncline.sources.tables import read_table

# Each pass makes a login call and a list-users call; each write makes a document call and then a note call.
CALLS_PER_PASS = 2
CALLS_PER_WRITE = 2


def plan_dry_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the full plan for the next pass over the account table, using fingerprints instead of content."""
    fingerprints = latest_fingerprints(read_table(spark, input_dir, FETCHES))
    return plan_changes(
        read_table(spark, input_dir, ACCOUNTS),
        read_table(spark, input_dir, ORIGINS),
        fingerprints,
    )


def sync_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Determine whether each account's document should be created, updated or left unchanged."""
    return plan_dry_run(spark, input_dir).select(
        *ACCOUNT_KEY, "url", "decision", "doc_id", "old_hash", "new_hash"
    )


def sync_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the predicted outcomes of the next pass per origin, with the total content bytes for each."""
    docs = read_table(spark, input_dir, DOCS)
    accounts = read_table(spark, input_dir, ACCOUNTS)
    outcomes = predict_outcomes(plan_dry_run(spark, input_dir), docs, accounts)
    return outcomes.groupBy("origin", "outcome").agg(
        F.count("*").alias("n"),
        F.sum(F.coalesce("n_bytes", F.lit(0))).alias("content_bytes"),
    )


def cycle_call_budget(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the remote call count and minimum cycle period for each configured origin's next pass."""
    workload = (
        plan_dry_run(spark, input_dir)
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_if(has_subscription_url()).alias("n_urls"),
            F.count_if(needs_write()).alias("n_writes"),
        )
    )
    defaults = {
        "n_accounts": 0,
        "n_urls": 0,
        "n_writes": 0,
        "check_interval": DEFAULT_CHECK_INTERVAL_S,
    }
    origins_with_workload = (
        read_table(spark, input_dir, ORIGINS)
        .join(workload, "origin", "left")
        .fillna(defaults)
    )
    return origins_with_workload.select(
        *workload.columns,
        (CALLS_PER_PASS + F.col("n_urls") + CALLS_PER_WRITE * F.col("n_writes")).alias(
            "n_calls"
        ),
        (PAUSE_PER_ACCOUNT_S * F.col("n_accounts") + F.col("check_interval")).alias(
            "min_period_s"
        ),
    )
