"""Jobs that parse, authorise and build responses for a raw request log."""

from pyspark.sql import DataFrame, SparkSession

from syncline.operators.store import (
    build_responses,
    is_accepted,
    rejected_requests,
    route_requests,
)
from syncline.settings import EXAMPLE_LINK_BASE
from syncline.sources.folders import staged
from syncline.sources.schemas import DOCS, RAW_REQUESTS
from syncline.sources.tables import Workspace, cached, read_table
from syncline.sources.wire import read_requests


def read_routed_requests(
    spark: SparkSession, input_dir: str, secret: str | None
) -> DataFrame:
    """Read and route the logged requests. Deduplication is deferred until callers have pruned columns."""
    return route_requests(
        read_requests(read_table(spark, input_dir, RAW_REQUESTS)), secret
    )


def request_routing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Split the log into the ``commands`` and ``rejected_requests`` tables. Neither contains secrets."""
    workspace = Workspace(spark, input_dir, output_dir)
    with cached(read_routed_requests(spark, input_dir, secret)) as routed:
        commands, rejected = workspace.write_together(
            commands=routed.filter(is_accepted()).drop("error").distinct(),
            rejected_requests=rejected_requests(routed).distinct(),
        )
    all_requests = commands.unionByName(rejected, allowMissingColumns=True)
    return all_requests.select(
        "request_id", "seq", "route", "name", "doc_id", "content"
    )


def request_log_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
    link_base: str = EXAMPLE_LINK_BASE,
) -> DataFrame:
    """Build the endpoint's response to each request and write the results to ``responses`` as JSON Lines."""
    workspace = Workspace(spark, input_dir, output_dir)
    routed = staged(
        read_routed_requests(spark, input_dir, secret)
        .drop("name", "content")
        .distinct()
    )
    return workspace.write(
        "responses",
        build_responses(routed, read_table(spark, input_dir, DOCS), link_base),
        "json",
    )
