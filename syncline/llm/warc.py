"""Read and write WARC 1.1 archives (ISO 28500) as a table of chunks.

Each record is split into one row per payload chunk, so it never has to fit in memory. A row has the ``record_id``,
a zero-based ``chunk_no``, ``is_last``, the record's WARC ``headers``, the ``http_head`` for an HTTP message, and
the chunk's ``content``. Ids may be missing or duplicated, so the reader also adds the source ``archive`` and the
zero-based ``record_no`` within it. Tasks stream files through Arrow's file systems.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

CHUNK_BYTES = 1 << 20
MAX_HEAD_BYTES = 16 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "http_head": pa.binary(),
        "content": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "record_no": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_KEY_COLUMNS = ("archive", "record_no", "record_id")
_BATCH_BYTES = 4 << 20
_GZIP_WBITS = 31


class DamagedArchive(ValueError):
    """Raised when an archive, or the chunks being written to one, contains incomplete or malformed records."""


def get_header(name: str) -> Column:
    """Return the first value of a WARC header in a chunk's ``headers`` (case-insensitive), or null if absent."""
    return F.get(
        F.filter("headers", lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def read_archives(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    report_damage: bool = False,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder as chunks. Each file is streamed by a single task.

    Each row also has the cumulative ``payload_bytes`` and base32 SHA-1 ``payload_digest`` up to and including
    that chunk, so the last chunk describes the full payload. An empty payload gives one empty chunk, and a
    folder without archives gives no rows.

    A truncated or corrupt record or gzip member raises :class:`DamagedArchive`. With ``report_damage``, the
    file's output instead ends with an error row containing only ``archive``, ``record_no`` and ``damage``; see
    :func:`drop_damaged_records`. File system errors always raise, so that Spark retries the task.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            location for batch in batches for location in batch["path"].to_pylist()
        ):
            yield from _batch_chunks(_read_file(location, chunk_bytes, report_damage))

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(folder)
    )
    return files.select("path").mapInArrow(read_files, from_arrow_schema(_CHUNK_SCHEMA))


def drop_damaged_records(chunks: DataFrame) -> DataFrame:
    """Drop the error rows and all chunks of the incomplete records they refer to.

    ``chunks`` is read twice, so write it to a table first.
    """
    damaged = chunks.where(F.col("damage").isNotNull()).select("archive", "record_no")
    return chunks.join(damaged, damaged.columns, "left_anti").select(chunks.columns)


def write_archives(
    chunks: DataFrame, folder: str, in_order: bool = False, compression_level: int = 1
) -> int:
    """Write chunks to a new or empty folder, one gzip member per record, and return the number of records.

    Chunks are first repartitioned and sorted by ``record_id``, plus ``archive`` and ``record_no`` if present.
    Set ``in_order`` to skip this when each record's chunks are already ordered within one partition. Each
    partition becomes a file that is renamed into place once complete, so a retried task overwrites its own output.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    if file_system.get_file_info(pyarrow.fs.FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            temp_path = f"{path}/_{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 20
            ) as archive:
                n_records = _write_chunks(
                    chain([first_row], rows), archive, compression_level
                )
            file_system.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            )
            yield pa.record_batch({"n_records": [n_records]})

    key_columns = [name for name in _RECORD_KEY_COLUMNS if name in chunks.columns]
    ordered = (
        chunks
        if in_order
        else chunks.repartition(*key_columns).sortWithinPartitions(
            *key_columns, "chunk_no"
        )
    )
    record_counts = ordered.select(_CHUNK_SCHEMA.names[:6]).mapInArrow(
        write_partition, "n_records long"
    )
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    local_path = re.sub(r"^file:(//)?", "", location)
    if "://" not in local_path:
        return pyarrow.fs.LocalFileSystem(), local_path
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def _write_chunks(
    chunks: Iterable[dict], archive: BinaryIO, compression_level: int
) -> int:
    n_records = expected_chunk_no = 0
    for chunk in chunks:
        if chunk["chunk_no"] != expected_chunk_no:
            raise DamagedArchive(
                f"{chunk['record_id']} has chunk {chunk['chunk_no']} where {expected_chunk_no} is due"
            )
        if expected_chunk_no == 0:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            http_head = chunk["http_head"] or b""
            header_lines = "".join(
                f"{field['name']}: {field['value']}\r\n" for field in chunk["headers"]
            )
            if header_lines.count("\n") != len(chunk["headers"]):
                raise DamagedArchive(
                    f"{chunk['record_id']} has a line break in a header"
                )
            archive.write(
                compressor.compress(
                    f"WARC/1.1\r\n{header_lines}\r\n".encode() + http_head
                )
            )
            remaining = _parse_content_length(chunk["headers"]) - len(http_head)
        content = chunk["content"] or b""
        archive.write(compressor.compress(content))
        remaining = remaining - len(content)
        expected_chunk_no = expected_chunk_no + 1
        if chunk["is_last"]:
            if remaining:
                raise DamagedArchive(
                    f"{chunk['record_id']} does not have its Content-Length"
                )
            archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            n_records, expected_chunk_no = n_records + 1, 0
    if expected_chunk_no:
        raise DamagedArchive("the last record has no last chunk")
    return n_records


def _read_file(location: str, chunk_bytes: int, report_damage: bool) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(location)
    record_key = {"archive": location, "record_no": 0}
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), 1 << 16
    ) as stream:
        try:
            for chunk in _read_chunks(
                gzip.open(stream) if path.endswith(".gz") else stream, chunk_bytes
            ):
                yield chunk | record_key
                record_key["record_no"] += chunk["is_last"]
        except (DamagedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not report_damage:
                raise DamagedArchive(f"{location}: {error}") from error
            yield {**record_key, "damage": str(error)}


def _read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while version := archive.readline(MAX_HEAD_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise DamagedArchive(f"a record begins with {version[:20]!r}")
        headers = _parse_headers(_read_header_block(archive, MAX_HEAD_BYTES))
        remaining = _parse_content_length(headers)
        is_http = (_find_header_value(headers, "content-type") or "").startswith(
            "application/http"
        )
        http_head = (
            _read_header_block(archive, min(remaining, MAX_HEAD_BYTES))
            if is_http
            else b""
        )
        record = {
            "record_id": _find_header_value(headers, "warc-record-id"),
            "headers": headers,
            "http_head": http_head,
        }
        remaining = remaining - len(http_head)
        n_read = 0
        digest = hashlib.sha1()
        for chunk_no in count():
            content = archive.read(min(chunk_bytes, remaining))
            if len(content) < min(chunk_bytes, remaining):
                raise DamagedArchive(f"{record['record_id']} is cut off")
            digest.update(content)
            remaining = remaining - len(content)
            n_read = n_read + len(content)
            payload_stats = {
                "payload_bytes": n_read,
                "payload_digest": base64.b32encode(digest.digest()).decode(),
            }
            yield {
                **record,
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "content": content,
                **payload_stats,
            }
            if not remaining:
                break


def _read_header_block(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line."""
    header_block = bytearray()
    while line := archive.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header_block) == MAX_HEAD_BYTES:
        raise DamagedArchive("a record's headers do not end")
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> list[dict]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header_block.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return [
        {"name": name, "value": value.strip(" \t\r")}
        for name, colon, value in fields
        if colon
    ]


def _find_header_value(headers: list[dict], lower_name: str) -> str | None:
    return next(
        (field["value"] for field in headers if field["name"].lower() == lower_name),
        None,
    )


def _parse_content_length(headers: list[dict]) -> int:
    length = _find_header_value(headers, "content-length") or ""
    if not length.isdecimal():
        raise DamagedArchive("a record has no Content-Length")
    return int(length)


def _batch_chunks(chunks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for chunk in chunks:
        rows.append(chunk)
        size += (
            len(chunk.get("content", ""))
            + len(chunk.get("http_head", ""))
            + 100 * len(chunk.get("headers", ""))
        )
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
