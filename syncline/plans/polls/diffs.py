"""Line-level diffs between consecutive versions of fetched content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.text import byte_length, lines, trimmed_lines
from syncline.operators.polls import has_changed, poll_history
from syncline.sources.schemas import ACCOUNT_KEY, FETCHES
from syncline.sources.tables import read_table


def cosmetic_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count content changes per origin by kind: whitespace only (``spacing``), line ``order`` only, or ``real``."""
    changes = _text_changes(read_table(spark, input_dir, FETCHES)).select(
        *ACCOUNT_KEY,
        byte_length("content").alias("n_bytes"),
        trimmed_lines("previous_content").alias("old_lines"),
        trimmed_lines("content").alias("new_lines"),
    )
    kind = (
        F.when(F.col("old_lines") == F.col("new_lines"), "spacing")
        .when(F.sort_array("old_lines") == F.sort_array("new_lines"), "order")
        .otherwise("real")
    )
    return changes.groupBy("origin", kind.alias("kind")).agg(
        F.count("*").alias("n_changes"),
        F.count_distinct("username").alias("n_accounts"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def content_line_diffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the added, removed and unchanged lines in each content change, ignoring line order.

    Lines are exploded into rows and aggregated, so the cost is linear in the content length.
    """
    change_key = ("fetch_id", *ACCOUNT_KEY, "previous_fetch_id")
    versions = _text_changes(read_table(spark, input_dir, FETCHES)).select(
        *change_key,
        F.posexplode(F.array("previous_content", "content")).alias("is_new", "text"),
    )
    line, is_new = F.col("line"), F.col("is_new") == 1
    line_counts = (
        versions.select(
            *change_key, "is_new", F.explode_outer(lines("text")).alias("line")
        )
        .groupBy(*change_key, "line")
        .agg(
            F.count(F.when(~is_new, line)).alias("n_old"),
            F.count(F.when(is_new, line)).alias("n_new"),
        )
    )
    n_unchanged = F.least("n_old", "n_new")
    return line_counts.groupBy(*change_key).agg(
        F.sum(F.col("n_new") - n_unchanged).cast("int").alias("n_added"),
        F.sum(F.col("n_old") - n_unchanged).cast("int").alias("n_removed"),
        F.sum(n_unchanged).cast("int").alias("n_kept"),
    )


def _text_changes(fetches: DataFrame) -> DataFrame:
    """Return polls whose ``content`` differs from ``previous_content``, so only these are split into lines.

    The full content is shuffled by account, where an account's duplicate values compress well. This
    moves fewer bytes than comparing digests and joining the old and new content back in.
    """
    return poll_history(fetches, content=F.col("content")).filter(
        has_changed("content")
    )
