"""Jobs that load and analyse the content fetched from subscription URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import classify_fetch_result, is_usable_response
from syncline.functions.text import byte_length, digest, fingerprint
from syncline.functions.times import (
    MILLISECOND,
    micros_between,
    to_utc_date,
    to_whole_units,
)
from syncline.operators.keyed import latest_per_key, lookup
from syncline.operators.timeline import (
    Timeline,
    analyse_timelines,
    last_in_run,
    first_in_run,
)
from syncline.plans.endpoint.routing import read_routed_requests
from syncline.sources.fetches import distinct_contents, read_contents
from syncline.sources.folders import staged
from syncline.sources.schemas import FETCH_ORDER, FETCHES
from syncline.sources.tables import Workspace, read_table

# 2**14 registers give a standard error of 0.8%; low-cardinality sketches stay small and exact.
SKETCH_BITS = 14


def current_contents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest usable content and its fingerprint for each URL to ``contents``.

    Unusable fetches are quarantined in ``unusable_fetches`` with a reason. ``n_unusable_since``
    counts those that came after the latest usable fetch.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    fetches = workspace.read(FETCHES)
    rejected = (
        fetches.filter(~is_usable_response())
        .withColumn("reason", classify_fetch_result())
        .drop("body")
        .distinct()
    )
    unusable = workspace.write("unusable_fetches", rejected)

    sort_key = F.struct(*FETCH_ORDER)
    usable = read_contents(fetches).select("url", "fetch_id", "fetched_at", "content")
    latest = staged(latest_per_key(usable, ["url"], FETCH_ORDER))
    joined = lookup(
        unusable, latest.select("url", sort_key.alias("last_usable")), ["url"], "inner"
    )
    counts = (
        joined.filter(sort_key > F.col("last_usable"))
        .groupBy("url")
        .agg(F.count("*").alias("n_unusable_since"))
    )
    contents = latest.withColumn("new_hash", fingerprint("content")).join(
        counts, "url", "left"
    )
    return workspace.write("contents", contents.fillna({"n_unusable_since": 0}))


def content_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each URL's version history, collapsing consecutive polls with identical content into one version.

    Writes ``content_versions`` and ``version_texts``. The latter stores each distinct ``content`` once,
    keyed by its digest in the ``text`` column.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    fetches = workspace.read(FETCHES)

    def build_versions(polls: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.runs(
            timeline.distinct(polls),
            ["text"],
            first_in_run("fetch_id").alias("fetch_id"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            last_in_run("next_at").alias("replaced_at"),
            F.count("*").alias("n_fetches"),
            following={"next_at": "fetched_at"},
        ).withColumnRenamed("run_no", "version")

    polls = read_contents(fetches).select(
        "url", *FETCH_ORDER, digest("content").alias("text")
    )
    versions, contents = workspace.write_together(
        content_versions=analyse_timelines(
            polls, ["url"], FETCH_ORDER, build_versions, probe=fetches
        ),
        version_texts=distinct_contents(fetches).withColumn(
            "content_hash", fingerprint("content")
        ),
    )
    return lookup(versions, contents, ["text"]).select(
        "url",
        "version",
        "content_hash",
        "first_seen",
        "last_seen",
        "replaced_at",
        "n_fetches",
    )


def shared_contents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find content served by multiple URLs, such as HTTP 200 error pages that a sync pass would publish."""
    polls = read_contents(read_table(spark, input_dir, FETCHES)).select(
        digest("content").alias("text"),
        byte_length("content").alias("n_bytes"),
        "url",
        "origin",
        *FETCH_ORDER,
    )
    source_stats = (
        polls.distinct()
        .groupBy("text", "n_bytes", "url", "origin")
        .agg(
            F.count("*").alias("n"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )
    content_stats = source_stats.groupBy(
        F.lower(F.hex("text")).alias("body_sha256"), "n_bytes"
    ).agg(
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct("origin").alias("n_origins"),
        F.sum("n").alias("n_fetches"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return content_stats.filter(F.col("n_urls") > 1)


def distinct_contents_estimate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct response bodies and URLs polled per origin.

    Writes one pair of HyperLogLog sketches per origin and UTC day to ``daily_sketches``. Estimates come
    from merging these sketches, so any date range can be queried without rescanning the fetches.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    polls = read_contents(workspace.read(FETCHES)).select(
        "origin",
        to_utc_date("fetched_at").alias("day"),
        F.xxhash64("content").alias("text"),
        F.xxhash64("url").alias("url"),
    )
    sketches = polls.groupBy("origin", "day").agg(
        F.hll_sketch_agg("text", SKETCH_BITS).alias("texts"),
        F.hll_sketch_agg("url", SKETCH_BITS).alias("urls"),
    )
    return (
        workspace.write("daily_sketches", sketches)
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_days"),
            F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("est_texts"),
            F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("est_urls"),
        )
    )


def publish_lag(
    spark: SparkSession,
    input_dir: str,
    *,
    goal_ms: int = 60_000,
    secret: str | None = None,
) -> DataFrame:
    """Measure the latency between first fetching content and the first write request that contains it.

    Content is attributed to the origin that fetched it first. ``n_in_time`` counts content sent within ``goal_ms``.
    """
    content_digest = digest("content").alias("text")
    first_seen = staged(
        read_contents(read_table(spark, input_dir, FETCHES))
        .groupBy(content_digest)
        .agg(F.min(F.struct(*FETCH_ORDER, "origin")).alias("first"))
        .select("text", "first.origin", "first.fetched_at")
    )
    writes = read_routed_requests(spark, input_dir, secret).filter(
        F.col("route").isin("create", "update")
    )
    lag_ms = F.col("lag_ms")
    lags = (
        lookup(
            writes.select(content_digest, "received_at"), first_seen, ["text"], "inner"
        )
        .filter(F.col("received_at") >= F.col("fetched_at"))
        .groupBy("text")
        .agg(
            F.min(
                to_whole_units(micros_between("fetched_at", "received_at"), MILLISECOND)
            ).alias("lag_ms")
        )
    )
    return (
        first_seen.join(lags, "text", "left")
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_texts"),
            F.count(lag_ms).alias("n_sent"),
            F.count_if(lag_ms <= goal_ms).alias("n_in_time"),
            F.avg(lag_ms).alias("mean_lag_ms"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )
