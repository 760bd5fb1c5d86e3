"""Table readers and writers.

A table is either a *landed* table at ``<folder>/<name>.parquet`` or a *versioned* table written by a job
under ``<folder>/<name>/``; the versioned table takes precedence. Each write adds a version and never
overwrites, so a job can read a table while replacing it, and a failed job leaves the previous version
current. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from copy import copy
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from syncline.operators.keyed import distinct_keys
from syncline.settings import require_settings
from syncline.sources.buckets import (
    cluster,
    resolve_bucket_count,
    current_bucket_folders,
    merge_changes,
    read_buckets,
    find_affected_buckets,
    write_buckets,
)
from syncline.sources.folders import (
    MARK_COMMITS_OPTION,
    Version,
    list_committed_versions,
    find_paths,
    next_version,
    remove_own_folder,
    create_scratch_folder,
)
from syncline.sources.schemas import TableSpec

# Takes the existing rows of a set of buckets and the changes to them, and returns the merged rows.
Combine = Callable[[DataFrame, DataFrame], DataFrame]

_log = logging.getLogger(__name__)

_DEFAULT_STEP = "run"


def read_table(
    spark: SparkSession, folder: str, spec: TableSpec, missing_ok: bool = False
) -> DataFrame:
    """Read a landed or versioned table with its declared schema. With ``missing_ok``, a missing table is empty."""
    versions = list_committed_versions(spark, f"{folder}/{spec.name}")
    return (
        _read_versions(spark, spec, versions)
        if versions
        else read_landed(spark, folder, spec, missing_ok)
    )


def read_landed(
    spark: SparkSession, folder: str, spec: TableSpec, missing_ok: bool = False
) -> DataFrame:
    """Read a landed table with its declared schema, ignoring any versions written since."""
    path = f"{folder}/{spec.name}.parquet"
    if missing_ok and not find_paths(spark, path):
        return empty_table(spark, spec)
    return spark.read.schema(spec.schema).parquet(path)


def append_landed(folder: str, spec: TableSpec, rows: DataFrame) -> None:
    """Append ``rows`` to a landed table, where streaming queries can pick them up."""
    rows.select(spec.columns).write.mode("append").parquet(
        f"{folder}/{spec.name}.parquet"
    )


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.read.schema(spec.schema).parquet().limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context so that several Spark jobs can reuse them.

    Intended for small DataFrames or direct scans; prefer staging anything else to storage.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Workspace:
    """Table access for a job that reads from ``input_dir`` and writes to ``output_dir``.

    If no output directory is given, one is created in shared scratch space and ``is_lasting`` is false.
    Jobs that share an output directory build on each other's tables.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.is_lasting = output_dir is not None
        self.output_dir = (
            output_dir if self.is_lasting else create_scratch_folder(spark)
        )
        self.step: str | None = None
        self._own_folders: dict[str, set[str]] = defaultdict(set)
        require_settings(input_dir=self.input_dir, output_dir=self.output_dir)

    def at_step(self, step: str | None) -> Workspace:
        """Return a view scoped to a retryable unit of work, such as a pass or a micro-batch.

        The view reads tables as they were before the step and writes each at most once, so retrying an
        interrupted step performs only the remaining writes. Pass ``None`` for an unscoped view.
        """
        view = copy(self)
        view.step = step
        return view

    def versions(self, name: str) -> list[Version]:
        """List a table's committed versions in the output directory, oldest first."""
        return list_committed_versions(self.spark, f"{self.output_dir}/{name}")

    def wrote(self, name: str) -> bool:
        """Return whether this step wrote the table's latest version."""
        return self._ends_with_step(self.versions(name))

    def read(self, spec: TableSpec, missing_ok: bool = False) -> DataFrame:
        """Read the table's latest version from the output directory, falling back to the input directory."""
        versions = self._earlier_versions(spec)
        if versions:
            return _read_versions(self.spark, spec, versions)
        return read_table(self.spark, self.input_dir, spec, missing_ok)

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read the table's latest version from the output directory, falling back to an empty DataFrame."""
        versions = self._earlier_versions(spec)
        return (
            _read_versions(self.spark, spec, versions)
            if versions
            else empty_table(self.spark, spec)
        )

    def matching(self, spec: TableSpec, keys_df: DataFrame) -> DataFrame:
        """Semi-join the :meth:`stored` rows with ``keys_df`` on the table's lookup columns.

        Only the buckets for those keys are read. The set of buckets is computed eagerly.
        """
        versions = self._earlier_versions(spec)
        join_keys = list(spec.lookup_columns)
        if not versions:
            return empty_table(self.spark, spec)
        if n_buckets := versions[-1].n_buckets:
            rows = read_buckets(
                self.spark,
                spec,
                versions,
                find_affected_buckets(keys_df, spec, n_buckets),
            )
        else:
            rows = _read_versions(self.spark, spec, versions)
        return rows.join(
            distinct_keys(keys_df, join_keys), join_keys, "left_semi"
        ).select(spec.columns)

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace a table with ``rows`` and return a DataFrame that reads the written data."""

        def save(version: Version) -> None:
            rows.write.option(MARK_COMMITS_OPTION, "true").save(
                version.path, file_format
            )

        return self.spark.read.schema(rows.schema).load(
            self._add_version(name, save).path, file_format
        )

    def write_observed(
        self, name: str, rows: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict[str, object]]:
        """Call :meth:`write` and also return the aggregate ``metrics`` observed during the write.

        The metrics need a separate scan only when a retried step has already written the table.
        """
        if self.wrote(name):
            written = self.write(name, rows)
            return written, written.agg(*metrics).first().asDict()
        observation = Observation()
        return self.write(name, rows.observe(observation, *metrics)), observation.get

    def write_together(self, **tables: DataFrame) -> list[DataFrame]:
        """Call :meth:`write` for several tables concurrently. Use only when write order does not matter."""
        return self.together(
            *(partial(self.write, name, rows) for name, rows in tables.items())
        )

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Replace a keyed table with ``rows``, partitioned into buckets."""
        n_buckets = resolve_bucket_count(self.spark, spec, self.versions(spec.name))
        self._write_buckets(spec, cluster(rows, spec, n_buckets), n_buckets)

    def merge(self, spec: TableSpec, changes: DataFrame, merge_fn: Combine) -> None:
        """Rewrite the buckets affected by ``changes``, applying ``merge_fn`` to their rows and the changes.

        Use this for changes that depend on the existing row: each affected bucket is read once, and no others are
        read or written. A table that exists only in the input directory is loaded from there with one shuffle.
        """
        self._merge(spec, changes, merge_fn, self.read)

    def upsert(
        self, spec: TableSpec, rows: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert ``rows``: delete their keys, then insert one row per key from those not matching ``removed``.

        Only the affected buckets are read and written. The table is fully rewritten if it is not yet
        bucketed or its configured bucket count has changed.
        """
        changes = rows.select(
            *spec.columns, (F.lit(False) if removed is None else removed).alias("_goes")
        )
        self._merge(
            spec,
            changes,
            partial(merge_changes, removed=F.col("_goes"), spec=spec),
            self.stored,
        )

    def upsert_together(self, *upserts: tuple) -> None:
        """Call :meth:`upsert` concurrently, once per argument tuple."""
        self.together(*(partial(self.upsert, *args) for args in upserts))

    def together(self, *tasks: Callable[[], object]) -> list:
        """Run callables that submit Spark jobs concurrently and return their results."""
        with ThreadPoolExecutor(len(tasks)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(task))
                for task in tasks
            ]
        return [future.result() for future in futures]

    def adopt(self, spec: TableSpec, missing_ok: bool = False) -> None:
        """Copy an input table to the output directory, if not already there, so that it can receive upserts."""
        if not self.versions(spec.name):
            self.replace(spec, self.read(spec, missing_ok))

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name`` in the output directory for non-table data."""
        return f"{self.output_dir}/{name}/{uuid.uuid4().hex}"

    def discard_superseded(self) -> None:
        """Delete the versions and buckets that this run wrote and has since superseded.

        Each table's previous snapshot is retained for readers that are still using it.
        """
        for name, owned_folders in self._own_folders.items():
            versions = self.versions(name)
            unused = (
                owned_folders
                - _folders_in_use(self.spark, versions)
                - _folders_in_use(self.spark, versions[:-1])
            )
            for folder in unused:
                if folder.rpartition("/")[0] not in unused:
                    remove_own_folder(self.spark, folder)
            owned_folders -= unused

    def _ends_with_step(self, versions: list[Version]) -> bool:
        return bool(versions) and versions[-1].step == self.step

    def _earlier_versions(self, spec: TableSpec) -> list[Version]:
        versions = self.versions(spec.name)
        return versions[:-1] if self._ends_with_step(versions) else versions

    def _merge(
        self,
        spec: TableSpec,
        changes: DataFrame,
        merge_fn: Combine,
        read_full: Callable[[TableSpec], DataFrame],
    ) -> None:
        versions = self.versions(spec.name)
        if self._ends_with_step(versions):
            return
        n_buckets = resolve_bucket_count(self.spark, spec, versions)
        cluster_rows = partial(cluster, spec=spec, n_buckets=n_buckets)
        if not versions or versions[-1].n_buckets != n_buckets:
            self._write_buckets(
                spec,
                merge_fn(cluster_rows(read_full(spec)), cluster_rows(changes)),
                n_buckets,
            )
            return
        with cached(changes):
            bucket_ids = find_affected_buckets(changes, spec, n_buckets)
            merged = merge_fn(
                read_buckets(self.spark, spec, versions, bucket_ids),
                cluster_rows(changes),
            )
            self._write_buckets(spec, merged, n_buckets, bucket_ids)

    def _write_buckets(
        self,
        spec: TableSpec,
        rows: DataFrame,
        n_buckets: int,
        bucket_ids: set[int] | None = None,
    ) -> None:
        is_full = bucket_ids is None or len(bucket_ids) == n_buckets
        self._add_version(
            spec.name,
            partial(write_buckets, rows, spec, rewritten=bucket_ids),
            is_full,
            n_buckets,
        )

    def _add_version(
        self,
        name: str,
        save: Callable[[Version], None],
        is_full: bool = True,
        n_buckets: int = 0,
    ) -> Version:
        versions = self.versions(name)
        if self._ends_with_step(versions):
            return versions[-1]
        version = next_version(
            f"{self.output_dir}/{name}",
            versions,
            self.step or _DEFAULT_STEP,
            is_full,
            n_buckets,
        )
        save(version)
        self._own_folders[name] |= _folders_in_use(self.spark, [version])
        _log.info("wrote %s", version.path)
        return version


def _read_versions(
    spark: SparkSession, spec: TableSpec, versions: list[Version]
) -> DataFrame:
    if versions[-1].n_buckets:
        return read_buckets(spark, spec, versions)
    return spark.read.schema(spec.schema).parquet(versions[-1].path)


def _folders_in_use(spark: SparkSession, versions: list[Version]) -> set[str]:
    """Return the paths readers need: the latest version, latest full version, current buckets and their versions."""
    buckets = (
        set(current_bucket_folders(spark, versions).values())
        if versions and versions[-1].n_buckets
        else set()
    )
    latest_versions = (
        versions[-1:] + [version for version in versions if version.is_whole][-1:]
    )
    return (
        buckets
        | {bucket.rpartition("/")[0] for bucket in buckets}
        | {version.path for version in latest_versions}
    )
