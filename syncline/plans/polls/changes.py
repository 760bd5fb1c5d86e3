"""Content change reports. Each usable poll is compared with the account's previous usable poll."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncline.functions.text import byte_length, digest, fingerprint
from syncline.functions.times import HOUR, truncate_timestamp
from syncline.operators.polls import filter_changed, has_changed, poll_history
from syncline.sources.schemas import ACCOUNT_KEY, FETCHES
from syncline.sources.tables import read_table


def change_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the polls where an account's fingerprint was new or had changed."""
    history = poll_history(
        read_table(spark, input_dir, FETCHES), new_hash=fingerprint("content")
    )
    old_hash = F.col("previous_new_hash").alias("old_hash")
    return filter_changed(history).select(
        "fetch_id", *ACCOUNT_KEY, "fetched_at", "decision", old_hash, "new_hash"
    )


def top_writing_accounts(
    spark: SparkSession, input_dir: str, *, top: int = 5
) -> DataFrame:
    """Return each origin's top accounts by bytes written to the store, with their share of the origin's total."""
    fetches = read_table(spark, input_dir, FETCHES)
    writes = filter_changed(
        poll_history(
            fetches, new_hash=fingerprint("content"), n_bytes=byte_length("content")
        )
    )
    totals = writes.groupingSets([list(ACCOUNT_KEY), ["origin"]], *ACCOUNT_KEY).agg(
        F.count("*").alias("n_writes"), F.sum("n_bytes").alias("n_bytes")
    )
    # Each origin's subtotal row has a null username and ranks first (place 0). Spark also applies the
    # rank limit before the shuffle, so each task emits only a few rows per origin.
    rank_window = Window.partitionBy("origin").orderBy(
        F.desc("n_bytes"), F.asc_nulls_first("username")
    )
    top_ranked = totals.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top + 1
    )
    return top_ranked.select(
        "origin",
        (F.col("rank") - 1).alias("place"),
        "username",
        "n_writes",
        "n_bytes",
        (F.col("n_bytes") / F.first("n_bytes").over(rank_window)).alias("byte_share"),
    ).filter(F.col("place") > 0)


def flapping_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts whose content reverts to earlier versions, causing repeated rewrites."""
    history = poll_history(
        read_table(spark, input_dir, FETCHES), text=digest("content")
    )
    is_first_or_changed = F.coalesce(has_changed("text"), F.lit(True))
    version_stats = history.groupBy(*ACCOUNT_KEY, "text").agg(
        F.count("*").alias("n_polls"),
        F.count_if(is_first_or_changed).alias("n_arrivals"),
        F.max(F.when(is_first_or_changed, F.col("fetched_at"))).alias(
            "last_arrival_at"
        ),
    )
    n_arrivals = F.col("n_arrivals")
    account_stats = version_stats.groupBy(*ACCOUNT_KEY).agg(
        F.sum("n_polls").alias("n_polls"),
        F.count("*").alias("n_texts"),
        (F.sum(n_arrivals) - 1).alias("n_changes"),
        F.sum(n_arrivals - 1).alias("n_returns"),
        F.max(F.when(n_arrivals > 1, F.col("last_arrival_at"))).alias("last_return_at"),
    )
    return account_stats.filter(F.col("n_returns") > 0)


def mass_change_hours(
    spark: SparkSession,
    input_dir: str,
    *,
    min_accounts: int = 5,
    min_share: float = 0.5
) -> DataFrame:
    """Find the UTC hours in which content changed for at least ``min_share`` of an origin's compared accounts."""
    history = poll_history(
        read_table(spark, input_dir, FETCHES), text=digest("content")
    )
    account_hours = (
        history.dropna(subset="previous_text")
        .groupBy(
            *ACCOUNT_KEY, truncate_timestamp("fetched_at", HOUR).alias("hour_start")
        )
        .agg(F.bool_or(has_changed("text")).alias("changed"))
    )
    return (
        account_hours.groupBy("origin", "hour_start")
        .agg(F.count("*").alias("n_compared"), F.count_if("changed").alias("n_changed"))
        .withColumn("changed_share", F.col("n_changed") / F.col("n_compared"))
        .filter(
            (F.col("n_compared") >= min_accounts)
            & (F.col("changed_share") >= min_share)
        )
    )


def fingerprint_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find fingerprint collisions and count the content changes that sync passes missed as a result."""
    fetches = read_table(spark, input_dir, FETCHES)
    history = poll_history(
        fetches, fingerprint=fingerprint("content"), text=digest("content")
    )
    version_stats = history.groupBy(*ACCOUNT_KEY, "fingerprint", "text").agg(
        F.count_if(has_changed("text") & ~has_changed("fingerprint")).alias("n_missed")
    )
    fingerprint_stats = version_stats.groupBy("fingerprint").agg(
        F.count_distinct("text").alias("n_texts"),
        F.count_distinct(*ACCOUNT_KEY).alias("n_accounts"),
        F.sum("n_missed").alias("n_missed"),
    )
    return fingerprint_stats.filter(F.col("n_texts") > 1)
