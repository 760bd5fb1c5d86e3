"""As-of joins implemented with a union and a sort instead of a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.operators.timeline import Timeline, analyse_timelines


def match_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_order: tuple[str, str],
) -> DataFrame:
    """Add to each distinct row the time and id of its key's latest event at or before ``time_col``, or nulls if none.

    ``event_order`` names the events' time and id columns. Events and rows are unioned into one timeline
    and the events are forward-filled, so the cost is one sort regardless of the number of candidate matches.
    """
    event_time_col, event_id_col = event_order
    tagged_events = events.select(
        *keys,
        F.col(event_time_col).alias(time_col),
        F.lit(False).alias("_is_row"),
        event_id_col
    )
    merged = df.withColumn("_is_row", F.lit(True)).unionByName(
        tagged_events, allowMissingColumns=True
    )
    sort_cols = [
        time_col,
        "_is_row",
        event_id_col,
        *(name for name in df.columns if name not in (*keys, time_col)),
    ]
    event = F.when(
        ~F.col("_is_row"), F.struct(F.col(time_col).alias(event_time_col), event_id_col)
    )

    def forward_fill(part: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running(timeline.distinct(part), fills={"_match": event})

    return (
        analyse_timelines(merged, keys, sort_cols, forward_fill)
        .filter("_is_row")
        .select(*df.columns, "_match.*")
    )


def add_max_before(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add to each row the maximum of every value column in ``events``, over its key's events before ``time_col``.

    Events at the same time as the row are excluded, and events with a null time precede all rows. As in
    :func:`match_as_of`, the cost is one sort.
    """
    max_cols = {
        name: name for name in events.columns if name not in (*keys, event_time_col)
    }
    tagged_events = events.withColumnRenamed(event_time_col, time_col).withColumn(
        "_is_event", F.lit(True)
    )
    merged = df.withColumn("_is_event", F.lit(False)).unionByName(
        tagged_events, allowMissingColumns=True
    )

    def add_running_max(part: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running(part, peaks=max_cols)

    timeline = analyse_timelines(
        merged.withColumn("_lot", F.xxhash64("*")),
        keys,
        [time_col, "_is_event", "_lot"],
        add_running_max,
    )
    return timeline.filter("NOT _is_event").select(*df.columns, *max_cols)
