"""Tests comparing the stateful change feed with a full sort of all polls."""

import random
from itertools import pairwise

import hypothesis
import pytest
from hypothesis import strategies as st

from syncline.functions.times import DAY, HOUR, MINUTE
from syncline.plans.polls.changes import change_feed
from syncline.sources.schemas import FETCHES
from syncline.streaming.feed import (
    COHORTS_SETTING,
    REVISIONS_TABLE,
    Poll,
    change_feed_stream,
    assign_polls_to_windows,
    merge_window_state,
)
from tests.support import timestamp_at, write_landing_file, collect_sorted_rows

TIMES = [
    day * DAY + hour * HOUR + minute * MINUTE
    for day in (-7, 0, 21)
    for hour in (0, 1)
    for minute in (0, 9)
]
POLLS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(TIMES), st.sampled_from([b"A", b"B"])),
    min_size=1,
    max_size=25,
)


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(POLLS_STRATEGY, st.data())
def test_feed_is_correct_after_each_batch_in_any_arrival_order(poll_values, data):
    polls = [
        Poll(micros, i, fingerprint)
        for i, (micros, fingerprint) in enumerate(poll_values)
    ]
    states, feed, seen = {}, {}, set()
    for batch in data.draw(
        st.lists(st.lists(st.sampled_from(polls), min_size=1, max_size=8), max_size=8)
    ):
        revisions = []
        for level, window_no, window_polls in assign_polls_to_windows(batch):
            states[level, window_no], window_revisions = merge_window_state(
                level, states.get((level, window_no), []), window_polls
            )
            revisions += window_revisions.items()
        feed = {
            poll: decision
            for poll, decision in feed.items()
            if poll not in dict(revisions)
        }
        feed |= {poll: decision for poll, decision in revisions if decision}
        seen.update(batch)
        expected_updates = {
            poll: "update"
            for previous, poll in pairwise(sorted(seen))
            if poll.fingerprint != previous.fingerprint
        }
        assert feed == {min(seen): "create", **expected_updates}


def test_skewed_account_is_split_over_state_keys_across_restart(
    spark, input_dir, output_dir
):
    rng = random.Random(1)
    usernames = ["hot"] * 12_000 + [f"u{i % 40}" for i in range(200)]
    fetches = [
        (
            fetch_id,
            "o",
            username,
            "s",
            timestamp_at(rng.randrange(-200_000, 200_000)),
            200,
            1,
            rng.choice("AAAB"),
        )
        for fetch_id, username in enumerate(usernames)
    ]
    for batch in (fetches[::2], fetches[1::2] + fetches[:100]):
        write_landing_file(input_dir, FETCHES, batch)
        feed_df = change_feed_stream(spark, input_dir, output_dir)
    assert collect_sorted_rows(feed_df) == collect_sorted_rows(
        change_feed(spark, input_dir), *feed_df.columns
    )
    state_df = spark.read.format("statestore").load(
        f"{output_dir}/checkpoints/{REVISIONS_TABLE}"
    )
    max_state_size, total_state_size = state_df.selectExpr(
        "max(length(to_json(value)))", "sum(length(to_json(value)))"
    ).first()
    assert max_state_size < total_state_size / 50


def test_accounts_share_state_and_keep_cohorts_after_config_change(
    spark, settings, input_dir, output_dir
):
    rng = random.Random(2)
    fetches = [
        (
            fetch_id,
            f"o{fetch_id % 2}",
            f"u{rng.randrange(150)}",
            "s",
            timestamp_at(rng.randrange(7_200)),
            200,
            1,
            body,
        )
        for fetch_id, body in enumerate(rng.choices("AAB", k=3_000))
    ]
    for n_cohorts, batch in (("2", fetches[:2_900]), ("7", fetches[2_850:])):
        settings(COHORTS_SETTING, n_cohorts)
        write_landing_file(input_dir, FETCHES, batch)
        feed_df = change_feed_stream(spark, input_dir, output_dir)
    assert collect_sorted_rows(feed_df) == collect_sorted_rows(
        change_feed(spark, input_dir), *feed_df.columns
    )
    state_df = spark.read.format("statestore").load(
        f"{output_dir}/checkpoints/{REVISIONS_TABLE}"
    )
    assert state_df.filter("key.level = 0").count() == 2 * 2


def test_rejects_zero_cohorts(spark, settings, input_dir, output_dir):
    settings(COHORTS_SETTING, "0")
    write_landing_file(input_dir, FETCHES, [])
    with pytest.raises(ValueError, match=COHORTS_SETTING):
        change_feed_stream(spark, input_dir, output_dir)
