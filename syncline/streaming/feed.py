"""Change feed of new and updated content, built from a stream of polls with fingerprints in Spark's state store.

A late poll can turn any previously seen poll into a change, so none can be evicted. A single state per account
would grow without bound and send a hot account to one task. Each account's polls are therefore stored by time
*window* at three levels: an hourly window holds all its polls, a weekly window holds the first and last poll of
each hour, and a global window holds the first and last poll of each week. Any two consecutive polls are compared
in exactly one state: that of the smallest window containing both.

Transferring a state to Python costs far more than comparing its polls, so accounts are hashed into *cohorts* and
each state holds one window for all accounts in a cohort.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from syncline.functions.text import FINGERPRINT_DIGITS, fingerprint
from syncline.functions.times import DAY, HOUR
from syncline.session import ship_module_to_executors
from syncline.sources.buckets import resolve_bucket_count
from syncline.sources.fetches import read_contents
from syncline.sources.folders import find_paths, make_marker
from syncline.sources.schemas import ACCOUNT_KEY, FETCH_ORDER, FETCHES, TableSpec
from syncline.sources.tables import Workspace
from syncline.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream

ship_module_to_executors(__name__)

COHORTS_SETTING = "spark.syncline.cohorts"
REVISIONS_TABLE = "feed_revisions"
FEED = TableSpec(
    "change_feed",
    "origin string, username string, fetched_at timestamp, fetch_id bigint, new_hash string, decision string",
    ("fetch_id",),
    time="fetched_at",
)

# Window durations below the top level. Each evenly divides the next, and checkpoints depend on these values.
_LEVEL_SPANS = (HOUR, 7 * DAY)
_TOP_LEVEL = len(_LEVEL_SPANS)
# Cohort count multiplier for windows longer than an hour, which hold more polls per account.
_SPLIT_THRESHOLD = 32
_COHORTS_PER_BUCKET = 4
_STATE_KEY = "level long, stretch long, cohort long"
_POLL_FORMAT = f"<qq{FINGERPRINT_DIGITS // 2}s"


class Poll(NamedTuple):
    """A valid fetch. Polls sort by event time."""

    micros: int
    fetch_id: int
    fingerprint: bytes


def change_feed_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``change_feed`` with the polls where an account's fingerprint first appeared or changed.

    Late polls are applied in event-time order and may insert, update or retract rows. However late, a poll affects
    only three of its account's states, and a batch rewrites only the feed buckets for the hours it revises.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    revisions = build_feed_revisions(
        read_stream(workspace, FETCHES, pace), resolve_cohort_count(workspace)
    )
    start_stream(
        workspace, revisions, REVISIONS_TABLE, _write_revisions, pace
    ).awaitTermination()
    return workspace.stored(FEED).select(
        "fetch_id", *ACCOUNT_KEY, "decision", "new_hash"
    )


def resolve_cohort_count(workspace: Workspace) -> int:
    """Return the configured cohort count per hourly window, defaulting to a multiple of the feed's bucket count.

    State keys depend on this value, so it is persisted before the first run and reused on every restart.
    """
    spark = workspace.spark
    marker_prefix = f"{workspace.output_dir}/checkpoints/{REVISIONS_TABLE}_cohorts="
    if marker_paths := find_paths(spark, f"{marker_prefix}*"):
        return int(marker_paths[0].rpartition("=")[2])
    n_cohorts = int(
        spark.conf.get(COHORTS_SETTING, None)
        or _COHORTS_PER_BUCKET * resolve_bucket_count(spark, FEED, [])
    )
    if n_cohorts < 1:
        raise ValueError(f"{COHORTS_SETTING} must be positive")
    make_marker(spark, f"{marker_prefix}{n_cohorts}")
    return n_cohorts


def build_feed_revisions(fetches: DataFrame, n_cohorts: int) -> DataFrame:
    """Transform a stream of fetches into feed revisions, where a null ``decision`` retracts the row.

    When a poll's comparison moves between states, one batch both retracts and emits its row; the emitted row is kept.
    """
    polls = read_contents(fetches.dropna(subset=list(FETCH_ORDER))).select(
        F.to_json(F.struct(*ACCOUNT_KEY)).alias("account"),
        F.unix_micros("fetched_at").alias("micros"),
        "fetch_id",
        F.unhex(fingerprint("content")).alias("fingerprint"),
    )
    packed_polls = polls.mapInArrow(
        partial(_pack_by_state_key, n_cohorts),
        f"{_STATE_KEY}, account string, polls binary",
    )
    output_schema = "account string, micros long, fetch_id long, fingerprint binary, decision string"
    revisions = packed_polls.groupBy(
        "level", "stretch", "cohort"
    ).applyInPandasWithState(
        _update_state,
        output_schema,
        "accounts array<string>, polls array<binary>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return revisions.select(
        F.inline(F.array(F.from_json("account", "origin string, username string"))),
        F.timestamp_micros("micros").alias("fetched_at"),
        "fetch_id",
        F.lower(F.hex("fingerprint")).alias("new_hash"),
        "decision",
    )


def assign_polls_to_windows(
    polls: Iterable[Poll],
) -> Iterator[tuple[int, int, list[Poll]]]:
    """Yield the level, window ID and polls to merge for each window that an account's polls fall in."""
    polls = sorted(set(polls))
    for level, span in enumerate(_LEVEL_SPANS):
        yield from (
            (level, window_id, list(group))
            for window_id, group in groupby(polls, lambda p: p.micros // span)
        )
        polls = _boundary_polls(polls, span)
    yield _TOP_LEVEL, 0, polls


def merge_window_state(
    level: int, stored: list[Poll], incoming: Iterable[Poll]
) -> tuple[list[Poll], dict[Poll, str | None]]:
    """Merge ``incoming`` polls with a window's ``stored`` polls and return the new state and changed decisions."""
    polls = sorted({*stored, *incoming})
    polls = _boundary_polls(polls, _LEVEL_SPANS[level - 1]) if level else polls
    before = _compute_decisions(level, stored)
    after = _compute_decisions(level, polls)
    return polls, {
        poll: after.get(poll)
        for poll in before | after
        if before.get(poll) != after.get(poll)
    }


def _compute_decisions(level: int, polls: list[Poll]) -> dict[Poll, str]:
    def in_same_subwindow(earlier: Poll, later: Poll) -> bool:
        return (
            level > 0
            and earlier.micros // _LEVEL_SPANS[level - 1]
            == later.micros // _LEVEL_SPANS[level - 1]
        )

    changes = (
        pair for pair in pairwise(polls) if pair[0].fingerprint != pair[1].fingerprint
    )
    updates = {
        later: "update"
        for earlier, later in changes
        if not in_same_subwindow(earlier, later)
    }
    return {polls[0]: "create", **updates} if polls and level == _TOP_LEVEL else updates


def _boundary_polls(polls: list[Poll], span: int) -> list[Poll]:
    groups = (list(group) for _, group in groupby(polls, lambda p: p.micros // span))
    return [poll for group in groups for poll in group[:1] + group[1:][-1:]]


def _pack_by_state_key(
    n_cohorts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack polls before the shuffle so that each Arrow batch emits one row per account and window."""
    for batch in batches:
        polls_by_account, rows = defaultdict(list), []
        for account, *poll_fields in zip(*batch.to_pydict().values(), strict=True):
            polls_by_account[account].append(Poll(*poll_fields))
        for account, polls in polls_by_account.items():
            account_hash = zlib.crc32(account.encode())
            for level, window_id, window_polls in assign_polls_to_windows(polls):
                cohort = account_hash % (
                    n_cohorts * _SPLIT_THRESHOLD if level else n_cohorts
                )
                rows.append((level, window_id, cohort, account, _pack(window_polls)))
        if rows:
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.record_batch(
                columns, ["level", "stretch", "cohort", "account", "polls"]
            )


def _update_state(
    key: tuple[int, int, int], mail: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a batch's polls into one group's state and yield revisions. Accounts without new polls stay serialized."""
    level = key[0]
    polls_by_account = defaultdict(list)
    rows = []
    for pdf in mail:
        for account, packed in zip(
            pdf["account"].tolist(), pdf["polls"].tolist(), strict=True
        ):
            polls_by_account[account] += _unpack_polls(packed)
    old_state = dict(zip(*state.get, strict=True)) if state.exists else {}
    new_state = dict(old_state)
    for account, incoming in polls_by_account.items():
        polls, revisions = merge_window_state(
            level, _unpack_polls(old_state.get(account, b"")), incoming
        )
        new_state[account] = _pack(polls)
        rows += [(account, *poll, decision) for poll, decision in revisions.items()]
    if new_state != old_state:
        state.update((list(new_state), list(new_state.values())))
    if rows:
        yield pd.DataFrame(
            rows, columns=["account", *Poll._fields, "decision"], dtype=object
        )


def _pack(polls: list[Poll]) -> bytes:
    return b"".join(struct.pack(_POLL_FORMAT, *poll) for poll in polls)


def _unpack_polls(packed: bytes) -> list[Poll]:
    return list(map(Poll._make, struct.iter_unpack(_POLL_FORMAT, packed)))


def _write_revisions(step: Workspace, batch: DataFrame) -> None:
    revisions = (
        step.write(REVISIONS_TABLE, batch)
        .groupBy(FEED.columns[:-1])
        .agg(F.max("decision").alias("decision"))
    )
    step.upsert(FEED, revisions, removed=F.col("decision").isNull())
