"""Change detection between consecutive polls of an account."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.operators.timeline import Timeline, analyse_timelines
from syncline.sources.fetches import read_contents
from syncline.sources.schemas import ACCOUNT_KEY, FETCH_ORDER


def observe(fetches: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Project usable fetches to their account key, ordering columns and ``measures`` of their ``content``."""
    measure_cols = (measure.alias(name) for name, measure in measures.items())
    return read_contents(fetches).select(*ACCOUNT_KEY, *FETCH_ORDER, *measure_cols)


def with_previous(observations: DataFrame, probe: DataFrame | None = None) -> DataFrame:
    """Deduplicate observations and add the account's previous values as ``previous_<column>``."""
    lag_cols = {
        f"previous_{name}": name
        for name in observations.columns
        if name not in ACCOUNT_KEY
    }

    def deduplicate_and_lag(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.distinct(df, lag_cols)

    return analyse_timelines(
        observations, ACCOUNT_KEY, FETCH_ORDER, deduplicate_and_lag, probe
    )


def poll_history(fetches: DataFrame, **measures: Column) -> DataFrame:
    """Return each distinct usable fetch with ``measures`` of its content and of the account's previous fetch.

    Measures are computed during the scan, so they are shuffled instead of the full content.
    """
    return with_previous(observe(fetches, measures), probe=fetches)


def has_changed(measure: str) -> Column:
    """True where a measure differs from the previous poll; null for an account's first poll."""
    return F.col(measure) != F.col(f"previous_{measure}")


def write_decision() -> Column:
    """Return ``create`` for an account's first poll, ``update`` where ``new_hash`` changed, otherwise null."""
    return F.when(F.col("previous_new_hash").isNull(), "create").when(
        has_changed("new_hash"), "update"
    )


def filter_changed(history: DataFrame) -> DataFrame:
    """Add ``decision`` to a ``new_hash`` poll history and keep only the polls that require a write."""
    return history.withColumn("decision", write_decision()).filter(
        F.col("decision").isNotNull()
    )
