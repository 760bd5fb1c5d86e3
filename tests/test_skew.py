"""Test that the skew-handling operators match brute-force results and distribute hot keys across tasks."""

import json
import random
from collections import Counter
from itertools import accumulate, groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from syncline.operators.accounts import resolve_urls
from syncline.operators.as_of import add_max_before, match_as_of
from syncline.operators.changes import attach_contents
from syncline.operators.components import connected_components
from syncline.operators.keyed import latest_per_key, lookup, salted_lookup
from syncline.operators.store import build_responses
from syncline.operators.timeline import (
    SlicedTimeline,
    Timeline,
    analyse_timelines,
    last_in_run,
    first_in_run,
)
from syncline.sources.listings import decode_listings, explode_users
from tests.support import timestamp_at, collect_sorted_rows

SCHEMA = "key string, place int, value int"


@pytest.fixture(
    params=[None, 1, 7, 1000],
    ids=["whole", "one_row_slices", "short_slices", "one_slice"],
)
def timeline(request):
    if request.param is None:
        return Timeline(("key",), ("place",))
    boundaries = range(request.param, 200, request.param)
    return SlicedTimeline(
        ("key",),
        ("place",),
        tuple(json.dumps({"place": position}) for position in boundaries),
    )


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(0)
    return {
        key: [
            (position, rng.choice([None, None, 1, 1, 2]))
            for position in sorted(rng.sample(range(200), size))
        ]
        for key, size in (("hot", 150), ("sparse", 12), ("single", 1), (None, 9))
    }


@pytest.fixture(scope="module")
def rows(spark, histories):
    return spark.createDataFrame(
        [(key, *row) for key, history in histories.items() for row in history], SCHEMA
    )


def test_lag_and_lead_over_distinct_rows(timeline, rows, histories):
    expected = []
    for key, history in histories.items():
        values = [None, *(value for _, value in history), None]
        expected += [
            (key, *row, values[index], values[index + 2])
            for index, row in enumerate(history)
        ]
    result_df = timeline.neighbours(
        timeline.distinct(rows.union(rows)), {"before": "value"}, {"after": "value"}
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_running_sum_and_forward_fill(timeline, rows, histories):
    expected = []
    for key, history in histories.items():
        values = [value for _, value in history]
        totals = accumulate(
            values,
            lambda total, value: total if value is None else value + (total or 0),
        )
        filled_values = accumulate(
            values, lambda previous, value: previous if value is None else value
        )
        expected += [
            (key, *row, total, filled)
            for row, total, filled in zip(history, totals, filled_values, strict=True)
        ]
    assert Counter(
        collect_sorted_rows(
            timeline.running(rows, {"total": "value"}, {"held": "value"})
        )
    ) == Counter(expected)


def test_runs_group_consecutive_equal_values(timeline, rows, histories):
    expected = []
    for key, history in histories.items():
        runs = [
            (value, [position for position, _ in run])
            for value, run in groupby(history, lambda row: row[1])
        ]
        starts = [positions[0] for _, positions in runs] + [None]
        expected += [
            (key, run_no, value, positions[0], len(positions), starts[run_no])
            for run_no, (value, positions) in enumerate(runs, 1)
        ]
    result_df = timeline.runs(
        rows,
        ["value"],
        first_in_run("place"),
        F.count("*"),
        last_in_run("next"),
        following={"next": "place"},
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_hot_key_is_detected_and_sliced_with_identical_timestamps(spark):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(90_000).select(
        F.when(is_hot, -1).otherwise(F.col("id")).alias("key"),
        F.lit(timestamp_at(0.000123)).alias("at"),
        "id",
    )

    def count_rows_per_window(subset_df, timeline):
        if isinstance(timeline, SlicedTimeline):
            return (
                timeline.number_slices(subset_df)
                .groupBy("key", "_slice")
                .count()
                .drop("_slice")
            )
        return subset_df.groupBy("key").count()

    window_sizes_df = analyse_timelines(
        df, ["key"], ["at", "id"], count_rows_per_window
    )
    total_rows, max_window_size = window_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 90_000
    assert max_window_size < 3_000


def test_aqe_splits_skewed_partition_in_lookup_against_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    )
    lookup_df = latest_per_key(
        session.range(10_000).select(join_key, F.col("id").alias("version")),
        ["key"],
        ["version"],
    )
    joined_df = lookup(
        session.range(60_000).select(join_key, F.xxhash64("id")), lookup_df, ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and adaptive query execution (AQE) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "48")
    return session


def count_rows_per_task(df, joined_col):
    """Return the row count of each task in the final stage. Counting a joined column keeps the join in the plan."""
    return [
        n
        for _, n, _ in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count(joined_col))
        .collect()
    ]


def test_sync_and_endpoint_joins_stay_balanced_with_hot_key(unaided):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast("string")
    )
    id_cols = dict.fromkeys(["username", "request_id"], F.col("id").cast("string"))
    other_cols = {
        "subscription_url": F.lit("/s"),
        "route": F.lit("update"),
        "action": F.lit("update"),
        "seq": F.col("id"),
    }
    skewed_df = unaided.range(60_000).withColumns(
        {
            **dict.fromkeys(["origin", "url", "doc_id"], join_key),
            **id_cols,
            **other_cols,
        }
    )

    def make_lookup_table(*columns):
        return unaided.range(5000).select(
            *(F.col("id").cast("string").alias(name) for name in columns)
        )

    unsalted_counts = count_rows_per_task(
        lookup(skewed_df, make_lookup_table("url", "content"), ["url"]), "content"
    )
    assert max(unsalted_counts) > 20 * median(unsalted_counts)
    for joined_df, joined_col in (
        (resolve_urls(skewed_df, make_lookup_table("origin", "base_url")), "url"),
        (attach_contents(skewed_df, make_lookup_table("url", "content")), "content"),
        (
            build_responses(
                skewed_df.withColumn("error", F.lit(None)),
                make_lookup_table("doc_id"),
                "https://docs",
            ),
            "ok",
        ),
    ):
        row_counts = count_rows_per_task(joined_df, joined_col)
        assert sum(row_counts) == 60_000 and max(row_counts) < 2 * median(row_counts)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_broadcast_join(unaided, how):
    skewed_df = unaided.range(20_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    lookup_df = unaided.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        salted_lookup(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(F.broadcast(lookup_df), "key", how))


def test_large_listing_is_parsed_in_parallel(unaided):
    body = json.dumps({"users": [{"username": str(i)} for i in range(100_000)]})
    listing_df = unaided.createDataFrame(
        [(1, 200, body)] * 2, "listing_id long, status int, body string"
    )
    users_df = explode_users(decode_listings(listing_df)).filter(
        "username = CAST(element_no AS string)"
    )
    row_counts = count_rows_per_task(users_df, "username")
    assert sum(row_counts) == 100_000 and max(row_counts) < 3000


@pytest.mark.usefixtures("eager_slicing")
def test_add_max_before_uses_strictly_earlier_events(spark):
    rng = random.Random(1)
    keys = ["hot"] * 10 + list("abcdefghij")
    events = [
        (rng.choice(keys), rng.choice([None, *range(30)]), rng.randrange(999))
        for _ in range(150)
    ]
    rows = [(rng.choice(keys), rng.randrange(30)) for _ in range(200)]
    expected = [
        (
            *row,
            max(
                (
                    value
                    for key, event_time, value in events
                    if key == row[0] and (event_time is None or event_time < row[1])
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    result_df = add_max_before(
        spark.createDataFrame(rows, "key string, time int"),
        spark.createDataFrame(events, "key string, happened int, value int"),
        ["key"],
        "time",
        "happened",
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


@pytest.mark.usefixtures("eager_slicing")
def test_as_of_join_matches_latest_event_at_or_before_row(spark):
    rng = random.Random(0)
    keys = ["hot"] * 10 + list("abcdefghijklmnopqrst")
    events = [
        (rng.choice(keys), timestamp_at(rng.randrange(5, 30)), event_id)
        for event_id in range(80)
    ]
    rows = [(rng.choice(keys), timestamp_at(rng.randrange(35))) for _ in range(200)]
    expected = [
        (
            key,
            time,
            *max(
                (event[1:] for event in events if event[0] == key and event[1] <= time),
                default=(None, None),
            ),
        )
        for key, time in set(rows)
    ]
    matched_df = match_as_of(
        spark.createDataFrame(rows, "key string, time timestamp"),
        spark.createDataFrame(
            events, "key string, marked_at timestamp, mark_id bigint"
        ),
        ["key"],
        "time",
        ("marked_at", "mark_id"),
    )
    assert Counter(collect_sorted_rows(matched_df)) == Counter(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(400, 900)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert Counter(
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
    ) == Counter(expected)
