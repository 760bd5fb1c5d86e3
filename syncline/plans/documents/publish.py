"""Export public documents for serving."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from syncline.functions.text import byte_length
from syncline.operators.store import publish_docs
from syncline.settings import EXAMPLE_LINK_BASE
from syncline.sources.buckets import (
    BUCKET,
    bucket_id,
    current_bucket_folders,
    read_buckets,
)
from syncline.sources.folders import (
    Version,
    list_committed_versions,
    find_paths,
    make_marker,
    move_folder,
    remove_own_folder,
)
from syncline.sources.schemas import DOCS
from syncline.sources.tables import Workspace

# Formats that round-trip content byte for byte and distinguish null from the empty string.
EXPORT_FORMATS = ("parquet", "json", "orc")
EXPORT = "published"
DRAFTS = "export_drafts"
WITHDRAWN = "withdrawn_exports"

# Empty marker files that identify an export, its settings, and the source store version of each bucket.
_EXPORT_MARKER = "_SYNCLINE_EXPORT"
_SETTINGS_MARKER = "_SETTINGS_"
_SOURCE_MARKER = "_FROM_"

_log = logging.getLogger(__name__)


def publish_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE,
    file_format: str = "parquet",
) -> DataFrame:
    """Export every shared, untrashed document with its link to ``published``, and read the export back.

    Only that directory is served. Each export replaces it, removing documents that were trashed or made private.
    For a bucketed store the export is incremental: only changed buckets are read and replaced. Replaced data is
    archived under ``withdrawn_exports``, which must not be served.
    """
    if file_format not in EXPORT_FORMATS:
        raise ValueError(f"file_format must be one of {', '.join(EXPORT_FORMATS)}")
    published = export_documents(
        Workspace(spark, input_dir, output_dir), link_base, file_format
    )
    return published.withColumn("n_bytes", byte_length("content"))


def export_documents(
    workspace: Workspace, link_base: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a draft export, swap it into place once Spark has committed it, and read it back.

    If the write fails, the previous export is left intact. An interruption between the two renames leaves the
    affected bucket, or the entire export, missing until the next run.
    """
    spark = workspace.spark
    export = f"{workspace.output_dir}/{EXPORT}"
    is_managed = find_paths(
        spark, f"{export}/{_EXPORT_MARKER}"
    ) or list_committed_versions(spark, export)
    if find_paths(spark, export) and not is_managed:
        raise FileExistsError(
            f"{export} is not an export of this job, and is left alone"
        )
    versions = workspace.versions(DOCS.name) or list_committed_versions(
        spark, f"{workspace.input_dir}/{DOCS.name}"
    )
    if versions and versions[-1].n_buckets:
        public_docs = _export_buckets(workspace, versions, link_base, file_format)
    else:
        public_docs = publish_docs(workspace.read(DOCS), link_base)
        draft = workspace.new_folder(DRAFTS)
        public_docs.write.save(draft, file_format)
        make_marker(spark, f"{draft}/{_EXPORT_MARKER}")
        _swap_folders(spark, draft, export, workspace.new_folder(WITHDRAWN))
    return (
        spark.read.schema(public_docs.schema)
        .option("recursiveFileLookup", "true")
        .load(export, file_format)
    )


def _export_buckets(
    workspace: Workspace, versions: list[Version], link_base: str, file_format: str
) -> DataFrame:
    """Replace the buckets whose source version changed, or all buckets if the export settings changed.

    Each bucket moves with its marker in a single rename, so an interrupted run can resume from the markers.
    """
    spark = workspace.spark
    export = f"{workspace.output_dir}/{EXPORT}"
    n_buckets = versions[-1].n_buckets
    settings_marker = (
        _SETTINGS_MARKER
        + hashlib.sha256(f"{n_buckets} {file_format} {link_base}".encode()).hexdigest()
    )
    settings_match = bool(find_paths(spark, f"{export}/{settings_marker}"))
    source_versions = {
        bucket: folder.split("/")[-2]
        for bucket, folder in current_bucket_folders(spark, versions).items()
    }
    exported_versions = _read_exported_versions(spark, export) if settings_match else {}
    stale_buckets = {
        bucket for bucket, _ in source_versions.items() ^ exported_versions.items()
    }
    public_docs = publish_docs(
        read_buckets(spark, DOCS, versions, stale_buckets), link_base
    )
    if settings_match and not stale_buckets:
        return public_docs

    draft = workspace.new_folder(DRAFTS)
    withdrawn = workspace.new_folder(WITHDRAWN)
    public_docs.select("*", bucket_id(DOCS, n_buckets)).write.partitionBy(BUCKET).save(
        draft, file_format
    )
    for bucket in stale_buckets & source_versions.keys():
        make_marker(
            spark,
            f"{draft}/{BUCKET}={bucket}/{_SOURCE_MARKER}{source_versions[bucket]}",
        )
    if settings_match:
        for bucket in stale_buckets:
            _swap_folders(
                spark,
                *(
                    f"{folder}/{BUCKET}={bucket}"
                    for folder in (draft, export, withdrawn)
                ),
            )
        remove_own_folder(spark, draft)
    else:
        for marker in (_EXPORT_MARKER, settings_marker):
            make_marker(spark, f"{draft}/{marker}")
        _swap_folders(spark, draft, export, withdrawn)
    return public_docs


def _read_exported_versions(spark: SparkSession, export: str) -> dict[int, str]:
    markers = (
        path.split("/")[-2:]
        for path in find_paths(spark, f"{export}/{BUCKET}=*/{_SOURCE_MARKER}*")
    )
    return {
        int(folder.rpartition("=")[2]): name.removeprefix(_SOURCE_MARKER)
        for folder, name in markers
    }


def _swap_folders(spark: SparkSession, draft: str, served: str, withdrawn: str) -> None:
    """Archive ``served`` to ``withdrawn``, then move ``draft`` to ``served``. Either source may be missing."""
    if find_paths(spark, served):
        move_folder(spark, served, withdrawn)
        _log.info("kept what was at %s at %s", served, withdrawn)
    if find_paths(spark, draft):
        move_folder(spark, draft, served)
