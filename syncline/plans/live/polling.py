"""Poll the panels and land their responses for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import is_usable_response
from syncline.operators.accounts import resolve_urls
from syncline.plans.live.panels import PanelClient, create_panel_client
from syncline.settings import PAUSE_PER_ACCOUNT_S
from syncline.sources.folders import staged
from syncline.sources.listings import count_users, decode_listings, listed_users
from syncline.sources.schemas import ACCOUNT_KEY, FETCHES, LISTINGS, TableSpec
from syncline.sources.tables import Workspace, append_landed, read_landed


def live_panel_poll(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    credentials_dir: str,
    pause_s: float = PAUSE_PER_ACCOUNT_S,
    verify_tls: bool = True,
) -> DataFrame:
    """Log in to each panel, list its users and fetch their content, appending to ``listings`` and ``fetches``."""
    panel_client = create_panel_client(
        spark, input_dir, credentials_dir, pause_s, verify_tls
    )
    return build_poll_report(
        *poll_panels(Workspace(spark, input_dir, output_dir), panel_client)
    )


def poll_panels(
    workspace: Workspace, panel_client: PanelClient
) -> tuple[DataFrame, DataFrame]:
    """Poll each panel once, land the responses, and return the decoded listings and the new fetches."""
    listings = decode_listings(
        _append_responses(workspace, LISTINGS, panel_client.list_users())
    )
    account_urls = staged(
        resolve_urls(listed_users(listings), panel_client.origins)
        .select(*ACCOUNT_KEY, "url")
        .dropna()
    )
    return listings, _append_responses(
        workspace, FETCHES, panel_client.fetch_texts(account_urls)
    )


def build_poll_report(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count the listed users, fetches and usable responses per origin for one poll."""
    fetch_counts = fetches.groupBy("origin").agg(
        F.count("*").alias("n_fetches"),
        F.count_if(is_usable_response()).alias("n_usable"),
    )
    user_counts = count_users(listings).withColumnRenamed("n", "n_users")
    return user_counts.join(fetch_counts, "origin", "left").fillna(
        0, ["n_fetches", "n_usable"]
    )


def _append_responses(
    workspace: Workspace, spec: TableSpec, responses: DataFrame
) -> DataFrame:
    """Append responses to a landing table with IDs following its current maximum, and return the new rows."""
    (id_col,) = spec.keys
    spark = workspace.spark
    output_dir = workspace.output_dir
    max_id = (
        read_landed(spark, output_dir, spec, missing_ok=True)
        .select(F.max(id_col))
        .first()[0]
        or 0
    )
    append_landed(output_dir, spec, with_sequential_ids(responses, id_col, max_id + 1))
    return read_landed(spark, output_dir, spec).filter(F.col(id_col) > max_id)


def with_sequential_ids(df: DataFrame, id_col: str, start_id: int) -> DataFrame:
    """Materialise ``df`` once and add ``id_col`` with consecutive IDs starting at ``start_id``.

    IDs are generated per partition, then offset to remove gaps. Only one summary row per partition is collected.
    """
    df = staged(
        df.withColumns(
            {"_task": F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        df.groupBy("_task").agg(F.min(id_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_task"] + 1 if partition_stats else 1)
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id], start_id = start_id - min_id, start_id + n_rows
    return df.withColumn(id_col, F.col(id_col) + F.get(F.lit(offsets), "_task")).drop(
        "_task"
    )
