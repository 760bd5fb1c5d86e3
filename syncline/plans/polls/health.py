"""Fetch health metrics per origin and per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import (
    HTTP_FORBIDDEN,
    classify_fetch_result,
    is_usable_response,
)
from syncline.functions.text import byte_length
from syncline.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    to_utc_date,
    to_whole_units,
)
from syncline.operators.accounts import has_subscription_url
from syncline.operators.keyed import lookup
from syncline.operators.timeline import (
    Timeline,
    analyse_timelines,
    last_in_run,
    first_in_run,
)
from syncline.sources.folders import staged
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, FETCH_ORDER, FETCHES
from syncline.sources.tables import read_table

FETCH_RESULTS = ("no_answer", "forbidden", "http_error", "empty", "usable")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 2_000


def fetch_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute fetch counts by result and the mean fetch duration for each origin and UTC day."""
    polls = read_table(spark, input_dir, FETCHES).select(
        "fetch_id",
        "origin",
        to_utc_date("fetched_at").alias("day"),
        classify_fetch_result().alias("result"),
        "elapsed_ms",
    )
    return (
        polls.distinct()
        .groupBy("origin", "day")
        .agg(
            F.count("*").alias("n_fetches"),
            *(
                F.count_if(F.col("result") == result).alias(f"n_{result}")
                for result in FETCH_RESULTS
            ),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
    )


def fetch_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of fetch duration and body size per origin, to help set limits.

    The quantiles come from mergeable summaries and have a relative rank error of at most 1/2000.
    """
    polls = read_table(spark, input_dir, FETCHES).select(
        "fetch_id",
        "origin",
        F.col("elapsed_ms").cast("long"),
        F.when(is_usable_response(), byte_length("body")).alias("body_bytes"),
    )
    measurements = (
        polls.distinct()
        .unpivot("origin", ["elapsed_ms", "body_bytes"], "measure", "value")
        .dropna()
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return measurements.groupBy("origin", "measure").agg(
        F.count("*").alias("n"),
        F.max("value").alias("max_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def fetch_outages(
    spark: SparkSession, input_dir: str, *, min_fetches: int = 3
) -> DataFrame:
    """Find each account's sync outages: runs of at least ``min_fetches`` consecutive unusable fetches.

    ``recovered_at`` is the time of the usable fetch that ended the outage, or null if it is ongoing.
    """

    def aggregate_runs(polls: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.runs(
            timeline.distinct(polls),
            ["usable"],
            first_in_run("fetch_id").alias("first_fetch_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_failed_at"),
            F.count("*").alias("n_fetches"),
            F.count_if(F.col("status") == HTTP_FORBIDDEN).alias("n_forbidden"),
            last_in_run("next_at").alias("recovered_at"),
            following={"next_at": "fetched_at"},
        )

    fetches = read_table(spark, input_dir, FETCHES)
    polls = fetches.select(
        *ACCOUNT_KEY, *FETCH_ORDER, "status", is_usable_response().alias("usable")
    )
    return (
        analyse_timelines(polls, ACCOUNT_KEY, FETCH_ORDER, aggregate_runs)
        .filter(~F.col("usable") & (F.col("n_fetches") >= min_fetches))
        .select(
            "first_fetch_id",
            *ACCOUNT_KEY,
            "started_at",
            "last_failed_at",
            "n_fetches",
            "n_forbidden",
            "recovered_at",
        )
    )


def stale_accounts(
    spark: SparkSession, input_dir: str, *, max_age_hours: int = 48
) -> DataFrame:
    """Return accounts that have a URL but no usable fetch within ``max_age_hours`` of the latest fetch overall.

    ``n_tries_since`` counts their fetch attempts since the last usable one; 0 means they are not being polled.
    """
    fetches = read_table(spark, input_dir, FETCHES)
    sort_key = F.struct(*FETCH_ORDER)
    last_usable = F.col("last_usable")
    last_successes = (
        fetches.filter(is_usable_response())
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max(sort_key).alias("last_usable"))
    )
    accounts = (
        read_table(spark, input_dir, ACCOUNTS)
        .filter(has_subscription_url())
        .select(*ACCOUNT_KEY)
        .distinct()
    )
    stale = staged(
        accounts.join(last_successes, list(ACCOUNT_KEY), "left")
        .withColumn(
            "age",
            micros_between(
                last_usable["fetched_at"], fetches.select(F.max("fetched_at")).scalar()
            ),
        )
        .filter(last_usable.isNull() | (F.col("age") > max_age_hours * HOUR))
    )
    attempt_counts = (
        lookup(fetches.filter(~is_usable_response()), stale, ACCOUNT_KEY, "inner")
        .filter(last_usable.isNull() | (sort_key > last_usable))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.count_distinct("fetch_id").alias("n_tries"))
    )
    return stale.join(attempt_counts, list(ACCOUNT_KEY), "left").select(
        *ACCOUNT_KEY,
        last_usable["fetched_at"].alias("last_usable_at"),
        to_whole_units(F.col("age"), SECOND).alias("age_s"),
        F.coalesce("n_tries", F.lit(0)).alias("n_tries_since"),
    )
