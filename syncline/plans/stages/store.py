"""Endpoint stages: decode requests and apply each request type to the snapshot in isolation."""

from pyspark.sql import DataFrame, SparkSession

from syncline.operators.store import apply_creates, apply_deletes, apply_updates
from syncline.plans.endpoint.routing import read_routed_requests
from syncline.sources.schemas import DOCS, RAW_REQUESTS
from syncline.sources.tables import read_table
from syncline.sources.wire import read_requests


def decoded_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct decoded requests, including unauthorised ones, with the secret omitted."""
    requests = read_requests(read_table(spark, input_dir, RAW_REQUESTS))
    return requests.select(
        "request_id", "seq", "parse_error", "action", "name", "doc_id", "content"
    ).distinct()


def store_after_creates(
    spark: SparkSession, input_dir: str, *, secret: str | None = None
) -> DataFrame:
    """Return the document snapshot plus the initial version of each document from a logged create request."""
    return apply_creates(
        read_table(spark, input_dir, DOCS),
        read_routed_requests(spark, input_dir, secret).distinct(),
    )


def store_after_updates(
    spark: SparkSession, input_dir: str, *, secret: str | None = None
) -> DataFrame:
    """Return the document snapshot with each document's latest logged update applied."""
    return apply_updates(
        read_table(spark, input_dir, DOCS),
        read_routed_requests(spark, input_dir, secret),
    )


def store_after_deletes(
    spark: SparkSession, input_dir: str, *, secret: str | None = None
) -> DataFrame:
    """Return the document snapshot with the targets of logged delete requests marked as trashed."""
    return apply_deletes(
        read_table(spark, input_dir, DOCS),
        read_routed_requests(spark, input_dir, secret),
    )
