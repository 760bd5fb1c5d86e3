"""Endpoint traffic reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.names import derive_doc_id
from syncline.functions.text import byte_length, digest, null_to_empty
from syncline.functions.times import MINUTE, truncate_timestamp, to_utc_date
from syncline.operators.store import request_route
from syncline.plans.endpoint.routing import read_routed_requests
from syncline.sources.folders import staged
from syncline.sources.schemas import RAW_REQUESTS, REQUEST_ORDER
from syncline.sources.tables import read_table
from syncline.sources.wire import read_requests

ALL_ROUTES = "all"


def store_daily_load(
    spark: SparkSession, input_dir: str, *, secret: str | None = None
) -> DataFrame:
    """Aggregate request count, body bytes and peak requests per minute by UTC day and route, with an ``all`` rollup."""
    requests = read_requests(read_table(spark, input_dir, RAW_REQUESTS)).select(
        "request_id",
        truncate_timestamp("received_at", MINUTE).alias("minute"),
        request_route(secret).alias("route"),
        byte_length(null_to_empty("body")).alias("n_bytes"),
    )
    minute_totals = (
        requests.distinct()
        .withColumn("route", F.explode(F.array("route", F.lit(ALL_ROUTES))))
        .groupBy("minute", "route")
        .agg(F.count("*").alias("n"), F.sum("n_bytes").alias("n_bytes"))
    )
    return minute_totals.groupBy(to_utc_date("minute").alias("day"), "route").agg(
        F.sum("n").alias("n_requests"),
        F.sum("n_bytes").alias("body_bytes"),
        F.max("n").alias("peak_per_minute"),
    )


def hot_documents(
    spark: SparkSession, input_dir: str, *, one_in: int = 200, secret: str | None = None
) -> DataFrame:
    """Find document IDs that receive at least ``1 / one_in`` of all updates, including IDs not in the store.

    Counts are exact because deduplicating the requests already costs more than counting them.
    """
    updates = read_routed_requests(spark, input_dir, secret).filter(
        F.col("route") == "update"
    )
    distinct_updates = updates.select("request_id", "doc_id").dropna().distinct()
    counts = staged(
        distinct_updates.groupBy("doc_id").agg(F.count("*").alias("est_updates"))
    )
    counts_with_total = counts.withColumn(
        "n_total", counts.select(F.sum("est_updates")).scalar()
    )
    return counts_with_total.filter(F.col("est_updates") * one_in >= F.col("n_total"))


def repeated_creates(
    spark: SparkSession, input_dir: str, *, secret: str | None = None
) -> DataFrame:
    """Find names with multiple documents, which indicate lost responses, failed note writes or resets."""
    creates = read_routed_requests(spark, input_dir, secret).filter(
        F.col("route") == "create"
    )
    sort_key = F.struct(*REQUEST_ORDER)
    return (
        creates.select("name", *REQUEST_ORDER, digest("content").alias("text"))
        .distinct()
        .groupBy("name")
        .agg(
            F.count("*").alias("n_creates"),
            F.count_distinct("text").alias("n_contents"),
            derive_doc_id(F.min(sort_key)["request_id"]).alias("first_doc_id"),
            derive_doc_id(F.max(sort_key)["request_id"]).alias("last_doc_id"),
        )
        .filter(F.col("n_creates") > 1)
    )
