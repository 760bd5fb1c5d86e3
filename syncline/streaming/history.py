"""Persisted stream history, used to process late-arriving rows in event-time order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.functions.times import DAY, to_whole_units
from syncline.sources.folders import find_paths
from syncline.sources.tables import Workspace


def epoch_day(timestamp: Column | str) -> Column:
    """Return the UTC day of ``timestamp`` as days since the Unix epoch."""
    return to_whole_units(F.unix_micros(timestamp), DAY).cast("int")


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table partitioned by the day of its ``time`` column.

    Data is never rewritten. A retried batch appends its rows again, so readers must deduplicate.
    """

    name: str
    schema: str
    time: str

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.split()[0] for field in self.schema.split(",")]

    def append(self, workspace: Workspace, rows: DataFrame) -> None:
        """Append ``rows`` to their daily partitions."""
        rows_with_day = rows.select(*self.columns, epoch_day(self.time).alias("day"))
        writer = rows_with_day.write.mode("append").partitionBy("day")
        writer.parquet(f"{workspace.output_dir}/{self.name}", compression="zstd")

    def during(self, workspace: Workspace, time_ranges: DataFrame) -> DataFrame:
        """Read a superset of the rows in ``time_ranges`` (``start`` to ``end`` inclusive, in microseconds).

        Only daily partitions that overlap a range are read, each from its ranges' earliest start to their latest end.
        """
        paths = find_paths(workspace.spark, f"{workspace.output_dir}/{self.name}/day=*")
        path_by_day = {int(path.rpartition("=")[2]): path for path in paths}
        reader = workspace.spark.read.schema(self.schema)
        if not path_by_day:
            return reader.parquet().limit(0)
        first_day = to_whole_units(F.col("start"), DAY)
        last_day = to_whole_units(F.col("end"), DAY)
        overlapping_days = F.filter(
            F.lit(list(path_by_day)), lambda day: day.between(first_day, last_day)
        )
        daily_ranges = time_ranges.withColumn("day", F.explode(overlapping_days))
        bounds = daily_ranges.groupBy("day").agg(F.min("start"), F.max("end")).collect()
        in_range = F.lit(False)
        for start, end in _merged([(start, end) for _, start, end in bounds]):
            in_range |= F.col(self.time).between(
                F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
            )
        return reader.parquet(*(path_by_day[day] for day, _, _ in bounds)).filter(
            in_range
        )


def _merged(time_ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the latest range, where most batches fall, and a single range covering any earlier ones."""
    *earlier, latest = sorted(time_ranges) or [(0, -1)]
    return (
        [latest, (earlier[0][0], max(end for _, end in earlier))]
        if earlier
        else [latest]
    )
