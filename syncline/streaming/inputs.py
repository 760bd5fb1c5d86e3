"""Change detection for tables that a stream reads in full, regardless of their storage layout."""

import logging
import time
import uuid
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from syncline.sources.folders import (
    list_committed_versions,
    describe_paths,
    make_marker,
)
from syncline.sources.schemas import TableSpec
from syncline.sources.tables import Workspace
from syncline.streaming.runner import Pace

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"

_log = logging.getLogger(__name__)


class InputWatcher:
    """Watches input tables for the stream whose step names start with ``step_prefix``.

    Spark's file source only detects new files. When a file is overwritten in place or a job updates a
    table, the watcher writes an empty marker file to trigger a micro-batch.
    """

    def __init__(self, workspace: Workspace, step_prefix: str, *specs: TableSpec):
        self._spark = workspace.spark
        self._tables = [f"{workspace.input_dir}/{spec.name}" for spec in specs]
        self._names = (
            f"{workspace.input_dir}/{{{','.join(spec.name for spec in specs)}}}"
        )
        self._signal_dir = f"{workspace.output_dir}/checkpoints/input_changes"
        self._own_steps = step_prefix
        self._seen: frozenset | None = None

    def state(self) -> frozenset:
        """Record and return a metadata snapshot: file names, sizes, modification times and other jobs' versions."""
        files = describe_paths(self._spark, f"{self._names}.parquet")
        files |= describe_paths(self._spark, f"{self._names}.parquet/*")
        versions = (
            version
            for table in self._tables
            for version in list_committed_versions(self._spark, table)
        )
        self._seen = snapshot = frozenset(files).union(
            v for v in versions if not v.step.startswith(self._own_steps)
        )
        return snapshot

    def changes(self) -> DataFrame:
        """Return a stream that emits ``path`` rows on startup and after every change."""
        self._signal_if_changed()
        reader = self._spark.readStream.format("binaryFile").schema(_FILE_COLUMNS)
        input_files = reader.load(f"{self._names}{{.parquet,/*-full-*}}")
        return input_files.union(reader.load(self._signal_dir)).select("path")

    def follow(self, query: StreamingQuery, trigger: Pace) -> None:
        """Poll for changes at the trigger interval, if one is set, while ``query`` is active."""

        def poll_for_changes() -> None:
            while query.isActive:
                try:
                    self._signal_if_changed()
                except Py4JJavaError:
                    _log.exception("could not look for changes to %s", self._names)
                time.sleep(max(trigger.interval_s, 1))

        if trigger.interval_s is not None:
            Thread(target=poll_for_changes, name="input watch", daemon=True).start()

    def _signal_if_changed(self) -> None:
        if self._seen != self.state():
            make_marker(self._spark, f"{self._signal_dir}/{uuid.uuid4().hex}")
