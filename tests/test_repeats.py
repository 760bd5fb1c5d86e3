"""Test that deduplication is exact and does not shuffle rows with unique keys."""

import random

import pytest

from syncline.operators.repeats import deduplicate
from syncline.plans.stages.sync import usable_contents
from syncline.sources.schemas import FETCHES
from tests.support import (
    timestamp_at,
    sum_shuffle_bytes,
    write_landing_file,
    collect_sorted_rows,
    task_metrics,
)

UNIQUE_KEY_ROWS = [(key, f"text {key % 7}") for key in range(10, 300)]
DUPLICATE_KEY_ROWS = [
    (1, "a"),
    (1, "b"),
    (1, None),
    (1, None),
    (None, "a"),
    (None, "a"),
    (None, "b"),
    *[(2, "c")] * 500,
]


@pytest.mark.parametrize(
    "rows",
    [[], UNIQUE_KEY_ROWS, UNIQUE_KEY_ROWS * 2, UNIQUE_KEY_ROWS + DUPLICATE_KEY_ROWS],
    ids=["none", "once", "twice", "mixed"],
)
def test_deduplicate_returns_distinct_rows(spark, rows):
    df = spark.createDataFrame(rows, "key long, text string")
    assert collect_sorted_rows(deduplicate(df, "key")) == sorted(set(rows), key=repr)


def test_only_duplicate_fetch_bodies_are_shuffled(spark, input_dir, tmp_path):
    rng = random.Random(0)
    contents = [(fetch_id, "s", rng.randbytes(2000).hex()) for fetch_id in range(1000)]
    fetches = [
        (fetch_id, "o", "u", url, timestamp_at(fetch_id), 200, 1, text)
        for fetch_id, url, text in contents
    ]
    write_landing_file(input_dir, FETCHES, fetches)
    write_landing_file(input_dir, FETCHES, fetches[:10])
    with task_metrics(spark, tmp_path) as tasks:
        assert collect_sorted_rows(usable_contents(spark, input_dir)) == sorted(
            contents, key=repr
        )
    assert sum_shuffle_bytes(tasks) < 0.2 * sum(len(text) for _, _, text in contents)
