"""Incrementally maintain the latest fetch per URL, so each pass reads only newly landed files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import is_usable_response
from syncline.operators.accounts import resolve_urls
from syncline.operators.bloom import might_contain
from syncline.operators.keyed import distinct_keys, latest_per_key
from syncline.sources.fetches import fingerprint_contents, latest_contents
from syncline.sources.folders import scratch_space
from syncline.sources.schemas import ACCOUNTS, FETCH_ORDER, FETCHES, ORIGINS, TableSpec
from syncline.sources.tables import Workspace

# A usable fetch stores its ``content``, or its source file in ``left_in`` if no account used the URL at ingestion.
LATEST_FETCHES = TableSpec(
    "latest_fetches",
    "url string, fetched_at timestamp, fetch_id bigint, content string, left_in string",
    ("url",),
)
PROCESSED_FILES = TableSpec(
    "read_fetch_files",
    "uri string, path string, n_bytes bigint, modified_ms bigint",
    ("uri",),
)


def refresh_latest_fetches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh ``latest_fetches`` and return the latest fetch for each account URL.

    ``content`` is null if that fetch failed or was empty. Sync passes that share the output directory
    also refresh the table; running this between passes reduces how much they have to read.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    urls = resolve_urls(workspace.read(ACCOUNTS), workspace.read(ORIGINS))
    ingest_fetches(workspace, urls)
    return (
        workspace.stored(LATEST_FETCHES)
        .join(distinct_keys(urls, ["url"]), "url", "left_semi")
        .drop("left_in")
    )


def get_contents_for_urls(workspace: Workspace, urls: DataFrame) -> DataFrame:
    """Return :func:`latest_contents` for at least every ``url`` in ``urls``.

    A Bloom filter keeps almost all other URLs' content out of the shuffle. Without an output
    directory there is no subsequent pass, so no incremental state is persisted.
    """
    if not workspace.is_lasting:
        return latest_contents(
            workspace.read(FETCHES).filter(might_contain(urls, "url"))
        )
    ingest_fetches(workspace, urls)
    return fingerprint_contents(
        workspace.stored(LATEST_FETCHES).select("url", "content").dropna()
    )


def ingest_fetches(workspace: Workspace, urls: DataFrame) -> None:
    """Merge newly landed fetches into ``latest_fetches``, storing the content for ``urls``.

    A processed file is reread only for content that was skipped earlier and is now needed. If a processed
    file has been modified or deleted, the table is fully rebuilt. Reprocessing a file is idempotent, so
    the list of processed files is written last.
    """
    with scratch_space(workspace.spark) as stage:
        file_listing = stage(_list_landed_files(workspace))
        files = set(file_listing.collect())
        processed_files = set(workspace.stored(PROCESSED_FILES).collect())
        if not processed_files or processed_files - files:
            workspace.replace(
                LATEST_FETCHES, _latest_in([file.path for file in files], urls)
            )
        else:
            deferred = workspace.stored(LATEST_FETCHES).filter("left_in IS NOT NULL")
            required_files = (
                deferred.join(distinct_keys(urls, ["url"]), "url", "left_semi")
                .select("left_in")
                .distinct()
            )
            uris_to_reread = {uri for (uri,) in required_files.collect()}
            paths = [
                file.path
                for file in files
                if file not in processed_files or file.uri in uris_to_reread
            ]
            if not paths:
                return
            _merge(workspace, stage(_latest_in(paths, urls)))
        workspace.write(PROCESSED_FILES.name, file_listing)


def _list_landed_files(workspace: Workspace) -> DataFrame:
    """Return metadata for the files that a scan of the fetches would list on the driver, without opening them."""
    files = workspace.spark.read.format("binaryFile").load(
        f"{workspace.input_dir}/{FETCHES.name}.parquet"
    )
    metadata = files.select(
        "_metadata.file_path", "path", "length", F.unix_millis("modificationTime")
    )
    return metadata.toDF(*PROCESSED_FILES.columns)


def _latest_in(paths: list[str], urls: DataFrame) -> DataFrame:
    escaped_paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
    fetches = (
        urls.sparkSession.read.schema(FETCHES.schema)
        .parquet(*escaped_paths)
        .filter("url IS NOT NULL")
    )
    needs_content = F.when(is_usable_response(), might_contain(urls, "url")).alias(
        "is_wanted"
    )
    attempts = fetches.select("*", "_metadata.file_path", needs_content).select(
        "url",
        *FETCH_ORDER,
        F.when(F.col("is_wanted"), F.col("body")).alias("content"),
        F.when(~F.col("is_wanted"), F.col("file_path")).alias("left_in"),
    )
    return latest_per_key(attempts, ["url"], FETCH_ORDER)


def _merge(workspace: Workspace, incoming: DataFrame) -> None:
    """Upsert fetches that have a new URL, are newer than the stored fetch, or fill in its missing content."""
    sort_key = F.struct(*FETCH_ORDER, F.col("content").isNotNull().alias("has_text"))
    existing = workspace.matching(LATEST_FETCHES, incoming).select(
        "url", sort_key.alias("known")
    )
    updates = incoming.join(existing, "url", "left").filter(
        F.col("known").isNull() | (sort_key > F.col("known"))
    )
    workspace.upsert(LATEST_FETCHES, updates)
