"""Evaluate the ML models on held-out polls."""

import bisect
import math
import random
import statistics
from collections import defaultdict
from itertools import pairwise

import pytest

from syncline.plans.models.clusters import origin_health_clusters
from syncline.plans.models.prediction import change_prediction, fetch_failure_prediction
from syncline.plans.models.schedule import adaptive_poll_schedule
from syncline.settings import EXAMPLE_HOLDOUT_START
from tests.support import (
    timestamp_at,
    write_landing_tables,
    collect_sorted_rows,
    read_output_table,
)

DAY = 86_400


def failed(status):
    return status is None or 400 <= status <= 599


def dedupe_and_sort_fetches(fetches):
    return sorted(set(fetches), key=lambda fetch: (fetch[4], fetch[0]))


def failure_labels(fetches):
    return {
        fetch[0]: failed(fetch[5])
        for fetch in fetches
        if fetch[4] >= EXAMPLE_HOLDOUT_START
    }


def change_labels(fetches):
    histories = defaultdict(list)
    for fetch in dedupe_and_sort_fetches(fetches):
        if fetch[7] and not failed(fetch[5]):
            histories[fetch[1:3]].append(fetch)
    pairs = (pair for history in histories.values() for pair in pairwise(history))
    return {
        current[0]: current[7] != previous[7]
        for previous, current in pairs
        if current[4] >= EXAMPLE_HOLDOUT_START
    }


def area_under_curve(predictions):
    negative_scores = sorted(score for label, score in predictions if not label)
    doubled_ranks = [
        bisect.bisect_left(negative_scores, score)
        + bisect.bisect_right(negative_scores, score)
        for label, score in predictions
        if label
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negative_scores))


@pytest.mark.parametrize(
    ("job", "name", "floor"),
    [(change_prediction, "change", 0.75), (fetch_failure_prediction, "failure", 0.7)],
)
def test_holdout_auc_meets_threshold(spark, sample_dir, output_dir, job, name, floor):
    predictions = [
        row[3:] for row in collect_sorted_rows(job(spark, sample_dir, output_dir))
    ]
    metrics = read_output_table(spark, output_dir, f"{name}_quality").first()
    assert metrics.n_examples == len(predictions) > 2000
    assert metrics.auc == pytest.approx(
        area_under_curve([(label, round(score, 4)) for label, score in predictions])
    )
    assert min(metrics.auc, area_under_curve(predictions)) >= floor
    assert any(score != round(score, 4) for _, score in predictions)


@pytest.mark.parametrize(
    ("job", "labels_of"),
    [(change_prediction, change_labels), (fetch_failure_prediction, failure_labels)],
)
def test_scores_have_no_label_or_future_data_leakage(
    spark, odd_rows, odd_dir, input_dir, request, job, labels_of
):
    predictions = {row[0]: row[3:] for row in collect_sorted_rows(job(spark, odd_dir))}
    assert {
        fetch_id: label for fetch_id, (label, _) in predictions.items()
    } == labels_of(odd_rows["fetches"])
    assert all(0 <= score <= 1 for _, score in predictions.values())

    # Flip one poll's label, drop all later polls, and rescore the rest with hot-key slicing enabled.
    history = dedupe_and_sort_fetches(odd_rows["fetches"])
    negative_indices = [
        index
        for index, fetch in enumerate(history)
        if predictions.get(fetch[0], (True,))[0] is False
    ]
    cutoff = negative_indices[len(negative_indices) // 2]
    flipped_fetch = (
        *history[cutoff][:5],
        200 if job is change_prediction else 500,
        1,
        "never seen before",
    )
    request.getfixturevalue("eager_slicing")
    rescored = {
        row[0]: row[3:]
        for row in collect_sorted_rows(
            job(
                spark,
                write_landing_tables(
                    input_dir, fetches=[*history[:cutoff], flipped_fetch]
                ),
            )
        )
    }
    assert rescored[flipped_fetch[0]][0] is True
    assert all(
        score == predictions[fetch_id][1] for fetch_id, (_, score) in rescored.items()
    )


def test_scores_polls_without_history(spark, input_dir):
    write_landing_tables(
        input_dir,
        fetches=[(1, "o", "u", "url", EXAMPLE_HOLDOUT_START, None, None, None)],
    )
    assert collect_sorted_rows(fetch_failure_prediction(spark, input_dir)) == [
        (1, "o", "u", True, 0.5)
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_origins_are_assigned_to_nearest_centroid(spark, request, output_dir, tables):
    data_dir = request.getfixturevalue(tables)
    origins = collect_sorted_rows(origin_health_clusters(spark, data_dir, output_dir))
    points_by_cluster = defaultdict(list)
    for _, *point, cluster in origins:
        points_by_cluster[cluster].append(point)
    centroids = {
        cluster: [statistics.mean(axis) for axis in zip(*points, strict=True)]
        for cluster, points in points_by_cluster.items()
    }
    assert sorted(centroids) == [0, 1, 2, 3]
    for _, *point, cluster in origins:
        assert (
            math.dist(point, centroids[cluster])
            <= min(math.dist(point, centroid) for centroid in centroids.values()) + 0.01
        )
    for cluster, _, *centroid in collect_sorted_rows(
        read_output_table(spark, output_dir, "cluster_centres")
    ):
        assert centroid == pytest.approx(centroids[cluster])
    assert collect_sorted_rows(origin_health_clusters(spark, data_dir)) == origins


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, input_dir):
    statuses = {"a": [200], "b": [200, 302], "c": [None, 403, 500, 200]}
    polls = [
        (origin, status) for origin, history in statuses.items() for status in history
    ]
    fetches = [
        (fetch_id, origin, "u", "url", timestamp_at(), status, 1, "")
        for fetch_id, (origin, status) in enumerate(polls)
    ]
    assert collect_sorted_rows(
        origin_health_clusters(
            spark, write_landing_tables(input_dir, fetches=fetches + fetches[-2:])
        )
    ) == [
        ("a", 0.0, 0.0, 0.0, 0),
        ("b", 0.0, 0.0, 0.0, 0),
        ("c", 0.25, 0.25, 0.25, 1),
    ]


def test_adaptive_schedule_limits_staleness_with_fewer_polls(spark, input_dir):
    rng = random.Random(0)
    change_times = {
        name: sorted(rng.uniform(0, 60 * DAY) for _ in range(60 * changes_per_day))
        for name, changes_per_day in (("never", 0), ("daily", 1), ("often", 10))
    }
    polls = [(name, hour * 3600) for name in change_times for hour in range(30 * 24)]
    write_landing_tables(
        input_dir,
        origins=[("o", "https://o", 50)],
        accounts=[("o", name, "/s", None) for name in (*change_times, "new")]
        + [("o", "no url", None, None)],
        fetches=[
            (
                fetch_id,
                "o",
                name,
                "url",
                timestamp_at(time),
                200,
                1,
                f"version {bisect.bisect(change_times[name], time)}",
            )
            for fetch_id, (name, time) in enumerate(polls)
        ],
    )
    intervals = dict(
        collect_sorted_rows(
            adaptive_poll_schedule(spark, input_dir), "username", "poll_interval_s"
        )
    )
    assert intervals["no url"] is None
    assert (
        60
        == intervals["new"]
        < intervals["often"]
        < intervals["daily"]
        < intervals["never"]
        == 6 * 3600
    )
    for name, times in change_times.items():
        stale_s = sum(-time % intervals[name] for time in times if time > 30 * DAY)
        assert stale_s / (30 * DAY) < 0.02
