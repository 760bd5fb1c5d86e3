"""Skew-tolerant window operations per key: lag/lead, running totals and runs of equal state.

:func:`analyse_timelines` detects hot keys by sampling. Regular keys use :class:`Timeline`, whose plain
windows share one shuffle. Hot keys use :class:`SlicedTimeline`, which range-partitions their history into
slices, processes the slices in parallel and propagates values across slice boundaries. Both return
the same rows, so sampling only affects performance.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from syncline.operators.keyed import find_hot_keys

# A key below the minimum row count fits in one task, regardless of its share of the data.
SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 20_000

# Sampled boundaries produce uneven slices, so each task gets several. The boundaries are embedded in
# the query plan, so their number is capped.
MIN_TASKS = 8
MIN_ROWS_PER_TASK = 100_000
SLICES_PER_TASK = 16
MAX_SLICES = 16_384

NamedColumns = Mapping[str, Column | str]
_NO_COLUMNS: NamedColumns = MappingProxyType({})
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_SLICE_COLUMNS = ("_slice", "_seam", "_first", "_last", "_carry")


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and sorted by ``order``, which must be a total order."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def within(self, *keys: str) -> Self:
        """Return a timeline with additional partition keys and the same ordering."""
        return replace(self, keys=(*self.keys, *keys))

    def distinct(
        self, df: DataFrame, previous: NamedColumns = _NO_COLUMNS
    ) -> DataFrame:
        """Deduplicate on the key and ordering columns, and add values from the previous distinct row."""
        sort_key = F.struct(*self.order)
        lagged = self.neighbours(df, {"_place_before": sort_key, **previous})
        return lagged.filter(~sort_key.eqNullSafe(F.col("_place_before"))).drop(
            "_place_before"
        )

    def neighbours(
        self,
        df: DataFrame,
        previous: NamedColumns = _NO_COLUMNS,
        following: NamedColumns = _NO_COLUMNS,
    ) -> DataFrame:
        """Add lag (``previous``) and lead (``following``) columns; null where there is no such row."""
        return df.withColumns(_shifted(previous, following, self._window()))

    def running(
        self,
        df: DataFrame,
        sums: NamedColumns = _NO_COLUMNS,
        fills: NamedColumns = _NO_COLUMNS,
        peaks: NamedColumns = _NO_COLUMNS,
    ) -> DataFrame:
        """Add running sums, forward-filled values and running maxima, up to and including the current row."""
        return df.withColumns(
            _cumulative_columns(sums, fills, peaks, _cumulative_window(self._window()))
        )

    def runs(
        self,
        df: DataFrame,
        state_cols: Sequence[str],
        *aggregates: Column,
        following: NamedColumns = _NO_COLUMNS,
    ) -> DataFrame:
        """Aggregate consecutive rows with equal ``state_cols`` (gaps and islands); ``run_no`` starts at 1 per key.

        Use :func:`first_in_run` and :func:`last_in_run` to read a run's first and last rows. In its last row,
        the ``following`` columns hold values from the first row of the next run.
        """
        state = F.struct(*state_cols)
        with_neighbours = self.neighbours(
            df, {"_state_before": state}, {"_state_after": state, **following}
        )
        flagged = with_neighbours.withColumns(
            {
                "_starts_run": ~state.eqNullSafe(F.col("_state_before")),
                "_ends_run": ~state.eqNullSafe(F.col("_state_after")),
            }
        )
        numbered = self.running(
            flagged, sums={"run_no": F.col("_starts_run").cast("long")}
        )
        return numbered.groupBy(*self.keys, "run_no", *state_cols).agg(*aggregates)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A timeline whose window partitions hold either one slice of a key or only its slices' boundary rows.

    ``cuts`` holds the slice boundaries: ascending sort keys, serialised as JSON objects, that each start a
    slice. The number of tasks is fixed because a hot key's rows compress so well that Spark would
    otherwise coalesce their partitions.
    """

    cuts: tuple[str, ...]
    n_tasks: int = MIN_TASKS

    def distinct(
        self, df: DataFrame, previous: NamedColumns = _NO_COLUMNS
    ) -> DataFrame:
        """Deduplicate on the map side first, since duplicates of a single row may be the source of the skew."""
        return self.neighbours(df.distinct(), previous) if previous else df.distinct()

    def neighbours(
        self,
        df: DataFrame,
        previous: NamedColumns = _NO_COLUMNS,
        following: NamedColumns = _NO_COLUMNS,
    ) -> DataFrame:
        """Compute lag and lead within each slice, then correct boundary rows from the adjacent slices."""
        is_first = F.col("_first")
        is_last = F.col("_last")
        per_slice = self._in_slices(df).withColumns(
            _shifted(previous, following, self._window("_slice"))
        )
        cross_slice = _shifted(previous, following, self._window("_seam"))
        boundary_flags = {
            **dict.fromkeys(previous, is_first),
            **dict.fromkeys(following, is_last),
        }
        corrected = {
            name: F.when(flag, cross_slice[name]).otherwise(F.col(name))
            for name, flag in boundary_flags.items()
        }
        return (
            self._gather_seams(per_slice, is_first | is_last)
            .withColumns(corrected)
            .drop(*_SLICE_COLUMNS)
        )

    def running(
        self,
        df: DataFrame,
        sums: NamedColumns = _NO_COLUMNS,
        fills: NamedColumns = _NO_COLUMNS,
        peaks: NamedColumns = _NO_COLUMNS,
    ) -> DataFrame:
        """Compute running aggregates within each slice, then over the slices' last rows, and combine the two."""
        is_last = F.col("_last")
        per_slice = self._in_slices(df).withColumns(
            _cumulative_columns(
                sums, fills, peaks, _cumulative_window(self._window("_slice"))
            )
        )

        earlier_slices = self._window("_seam").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggs = _cumulative_columns(
            *({name: name for name in cols} for cols in (sums, fills, peaks)),
            earlier_slices,
        )
        carry = F.when(
            is_last,
            F.struct(*(value.alias(name) for name, value in prefix_aggs.items())),
        )
        with_boundary_carry = self._gather_seams(per_slice, is_last).withColumn(
            "_carry", carry
        )

        slice_carry = F.first("_carry", ignorenulls=True).over(
            Window.partitionBy(*self.keys, "_slice")
        )
        with_carry = with_boundary_carry.repartition(
            self.n_tasks, *self.keys, "_slice"
        ).withColumn("_carry", slice_carry)
        totals = {
            name: F.coalesce(
                F.col(name) + F.col(f"_carry.{name}"), name, f"_carry.{name}"
            )
            for name in sums
        }
        filled = {name: F.coalesce(name, f"_carry.{name}") for name in fills}
        maxima = {name: F.greatest(name, f"_carry.{name}") for name in peaks}
        return with_carry.withColumns({**totals, **filled, **maxima}).drop(
            *_SLICE_COLUMNS
        )

    def number_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of slice boundaries at or before the row's sort key.

        This is a binary search with one projection per level, which Spark compiles; each level
        determines one bit of the slice index.
        """
        sort_key = F.struct(*self.order)
        slice_index = F.col("_slice")
        pivots_schema = ArrayType(df.select(*self.order).schema)
        df = df.withColumn("_slice", F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            pivot = F.get(
                F.from_json(
                    F.lit(f"[{pivots}]"), pivots_schema, _MICROSECOND_TIMESTAMP_OPTIONS
                ),
                slice_index,
            )
            df = df.withColumn(
                "_slice", 2 * slice_index + F.when(pivot <= sort_key, 1).otherwise(0)
            )
        return df

    def _in_slices(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice, and flag the first and last row of each slice."""
        window = self._window("_slice")
        sliced = self.number_slices(df).repartition(self.n_tasks, *self.keys, "_slice")
        return sliced.withColumns(
            {
                "_first": F.lag("_slice").over(window).isNull(),
                "_last": F.lead("_slice").over(window).isNull(),
            }
        )

    def _gather_seams(self, df: DataFrame, is_boundary: Column) -> DataFrame:
        """Colocate each key's boundary rows in one partition; all other rows stay grouped by slice."""
        regrouped = df.withColumn("_seam", F.when(~is_boundary, F.col("_slice")))
        return regrouped.repartition(self.n_tasks, *self.keys, "_seam")


def first_in_run(column: str) -> Column:
    """Aggregate for :meth:`Timeline.runs`: the column's value in the run's first row."""
    return F.max(F.when(F.col("_starts_run"), F.col(column)))


def last_in_run(column: str) -> Column:
    """Aggregate for :meth:`Timeline.runs`: the column's value in the run's last row."""
    return F.max(F.when(F.col("_ends_run"), F.col(column)))


def analyse_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    analyse: Callable[[DataFrame, Timeline], DataFrame],
    probe: DataFrame | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply ``analyse``, which must process each key independently, to regular and hot keys and union the results.

    Hot keys are detected eagerly, in ``probe`` if given: a DataFrame with the same key and ordering
    columns that is cheaper to scan than ``df``. Regular keys are repartitioned into ``n_partitions`` if given.
    """

    def analyse_regular_keys(subset: DataFrame) -> DataFrame:
        return analyse(
            subset.repartition(n_partitions, *keys) if n_partitions else subset,
            Timeline(keys, order),
        )

    keys, order = tuple(keys), tuple(order)
    probe = df if probe is None else probe
    max_tasks = max(
        n_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MIN_TASKS,
    )
    hot_keys = find_hot_keys(probe, keys, max_tasks, SAMPLE_FRACTION, MIN_HOT_ROWS)
    if not hot_keys:
        return analyse_regular_keys(df)
    is_hot = F.xxhash64(*keys).isin(list(hot_keys))
    n_hot_rows = sum(hot_keys.values())
    n_tasks = min(max_tasks, MIN_TASKS + int(n_hot_rows / MIN_ROWS_PER_TASK))
    n_slices = min(SLICES_PER_TASK * n_tasks, MAX_SLICES)
    boundaries = _sample_slice_boundaries(
        probe.filter(is_hot).select(*order), n_hot_rows, n_slices
    )
    regular_result = analyse_regular_keys(df.filter(~is_hot))
    return regular_result.unionByName(
        analyse(df.filter(is_hot), SlicedTimeline(keys, order, boundaries, n_tasks))
    )


def _sample_slice_boundaries(
    sort_keys: DataFrame, n_rows: float, n_slices: int
) -> tuple[str, ...]:
    """Sample about ``n_slices`` sort keys (at most twice as many) and return them as JSON in ascending order.

    Boundaries use the full sort key rather than just the timestamp, so bursts and ties can be split too.
    """
    sample = sort_keys.sample(min(1.0, n_slices / n_rows), seed=0).limit(2 * n_slices)
    boundaries = F.sort_array(F.collect_set(F.struct(*sort_keys.columns)))
    return tuple(
        sample.agg(
            F.transform(
                boundaries, lambda x: F.to_json(x, _MICROSECOND_TIMESTAMP_OPTIONS)
            )
        ).first()[0]
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _shifted(
    previous: NamedColumns, following: NamedColumns, window: WindowSpec
) -> dict[str, Column]:
    return {
        **{name: F.lag(value).over(window) for name, value in previous.items()},
        **{name: F.lead(value).over(window) for name, value in following.items()},
    }


def _cumulative_columns(
    sums: NamedColumns, fills: NamedColumns, peaks: NamedColumns, frame: WindowSpec
) -> dict[str, Column]:
    return {
        **{name: F.sum(value).over(frame) for name, value in sums.items()},
        **{
            name: F.last(value, ignorenulls=True).over(frame)
            for name, value in fills.items()
        },
        **{name: F.max(value).over(frame) for name, value in peaks.items()},
    }
