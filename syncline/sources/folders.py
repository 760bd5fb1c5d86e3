"""Hadoop file system utilities for scratch space and versioned table folders."""

import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from syncline.settings import MissingSetting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMMIT_MARKER = "_SUCCESS"
MARK_COMMITS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VERSION_NAME = re.compile(r"(\d+)-([a-z]+)(\d*)-(.*)-[0-9a-f]{8}")
_WHOLE, _PARTIAL = "full", "part"

_staging_lock = Lock()
_staging_ref_counts: Counter[SparkSession] = Counter()
_saved_cleanup_settings: dict[SparkSession, str] = {}


@dataclass(frozen=True, order=True)
class Version:
    """A table version: a full snapshot or a rewrite of some buckets. ``n_buckets`` is 0 for unbucketed tables."""

    number: int
    is_whole: bool
    n_buckets: int
    step: str
    path: str


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory.

    The checkpoint directory is required except in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise MissingSetting(
                f"{SHARED_FOLDER_SETTING} must name a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="syncline-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/syncline/{uuid.uuid4().hex}"


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch space, truncating the lineage.

    Downstream stages read Parquet, so they get column pruning and size statistics, and the data survives
    executor loss. The files are deleted when the application exits.
    """
    folder = create_scratch_folder(rows.sparkSession)
    staged_df = _stage_to_parquet(rows, folder)
    file_system, path = _resolve_hadoop_path(rows.sparkSession, folder)
    file_system.deleteOnExit(path)
    return staged_df


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`staged` whose intermediate tables are deleted when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield lambda rows: _stage_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        remove_own_folder(spark, folder)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders matching a glob pattern, on any file system that Spark can read."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def describe_paths(spark: SparkSession, pattern: str) -> set[tuple[str, int, int]]:
    """Return the path, size and modification time of each match of a glob pattern."""
    return {
        (file.getPath().toString(), file.getLen(), file.getModificationTime())
        for file in _glob_status(spark, pattern)
    }


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and any missing parents."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.mkdirs(path):
        raise OSError(f"could not create {location}")


def make_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def move_folder(spark: SparkSession, source: str, unused: str) -> None:
    """Move ``source`` to the destination path ``unused``, which must not already exist."""
    make_folder(spark, unused.rpartition("/")[0])
    (file_system, src), (_, dst) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, unused)
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"could not move {source} to {unused}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for uniquely named folders created by this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def list_committed_versions(spark: SparkSession, table_dir: str) -> list[Version]:
    """List a table's versions, oldest first, excluding uncommitted writes."""
    versions = []
    for marker in find_paths(spark, f"{table_dir}/*/{COMMIT_MARKER}"):
        if match := _VERSION_NAME.fullmatch(marker.split("/")[-2]):
            number, kind, n_buckets, step = match.groups()
            if kind not in (_WHOLE, _PARTIAL):
                raise ValueError(
                    f"{table_dir}/{match[0]} has a layout that this release cannot read"
                )
            versions.append(
                Version(
                    int(number),
                    kind == _WHOLE,
                    int(n_buckets or 0),
                    step,
                    f"{table_dir}/{match[0]}",
                )
            )
    return sorted(versions)


def next_version(
    table_dir: str, versions: list[Version], step: str, is_whole: bool, n_buckets: int
) -> Version:
    """Return the next version. Each write attempt gets a unique path, so retries need no cleanup."""
    number = versions[-1].number + 1 if versions else 1
    name = f"{number:08d}-{_WHOLE if is_whole else _PARTIAL}{n_buckets or ''}-{step}-{uuid.uuid4().hex[:8]}"
    return Version(number, is_whole, n_buckets, step, f"{table_dir}/{name}")


def _stage_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. The last thread to exit restores the setting."""
    with _staging_lock:
        _saved_cleanup_settings.setdefault(
            spark, spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        _staging_ref_counts[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _staging_lock:
            _staging_ref_counts[spark] -= 1
            if not _staging_ref_counts[spark]:
                del _staging_ref_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings.pop(spark)
                )


def _glob_status(spark: SparkSession, pattern: str) -> list[JavaObject]:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return list(file_system.globStatus(path) or [])


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
