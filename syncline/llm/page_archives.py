"""Archive web pages as WARC records (:mod:`syncline.llm.warc`), deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.llm.columns import bind_once
from syncline.llm.findings import join_findings
from syncline.llm.warc import CHUNK_BYTES, get_header, write_archives
from syncline.operators.keyed import lookup
from syncline.sources.folders import scratch_space, staged

PAGE_ID_HEADER = "Page-ID"

# Defined by the standards: the WARC revisit profile for identical payloads, and the base32 alphabet.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the record count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is a
    ``response`` and the rest are ``revisit`` records that refer to it. All other pages are responses. Records are
    dated ``captured_at``, which defaults to the current time.

    Null html is treated as empty, and a null or empty URL becomes ``about:blank``. Spaces, tabs and line breaks in
    a URL are percent-encoded. Null ids sort lowest. Rows with the same id and payload each produce a record, with
    the same record id. A very long page is written in full, in chunks of ``chunk_bytes``. Other columns are ignored,
    and empty input produces an empty directory.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        _target_uri().alias("uri"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("identity", F.unhex(F.sha2("payload", 256)))
    with scratch_space(pages.sparkSession) as stage:
        groups = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy(
            "identity"
        )
        duplicates = groups.agg(
            F.max("page_id").alias("original"), F.count("*").alias("n")
        ).filter("n > 1")
        records = join_findings(rows, stage(duplicates.drop("n")), "left", "identity")
        return write_archives(
            _split_into_chunks(records, date, chunk_bytes), output_dir, in_order=True
        )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one summary row per record written by :func:`archive_pages`, given the chunks read from the archive.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``. Size
    and digest are computed from the stored payload, which for a revisit belongs to the page it ``refers_to``.
    ``is_intact`` indicates whether that digest matches the one in the record's header.
    """
    records = staged(
        chunks.filter("is_last").select(
            get_header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
            get_header("WARC-Type").alias("record_type"),
            get_header("WARC-Target-URI").alias("url"),
            get_header("WARC-Payload-Digest").alias("declared"),
            F.coalesce(get_header("WARC-Refers-To"), "record_id").alias("stored_in"),
            F.struct("payload_bytes", "payload_digest").alias("measured"),
        )
    )
    is_response = F.col("record_type") == "response"
    responses = records.filter(is_response).select(
        "stored_in", F.col("page_id").alias("original"), "measured.*"
    )
    return lookup(records, responses.distinct(), ["stored_in"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(~is_response, F.col("original")).alias("refers_to"),
        "url",
        F.col("declared")
        .eqNullSafe(F.concat(F.lit("sha1:"), "payload_digest"))
        .alias("is_intact"),
    )


def _split_into_chunks(records: DataFrame, date: str, chunk_bytes: int) -> DataFrame:
    """Split each page's record into chunks. A revisit record has the HTTP headers and a single empty chunk."""
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    stored_payload = F.when(is_revisit, b"").otherwise(F.col("payload"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), bind_once(F.sha1("payload"), _hex_to_base32)
        ),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(stored_payload).cast("long"),
    }
    fields = (
        F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in headers.items()
    )
    n_chunks = F.greatest(
        F.ceil(F.length(stored_payload) / chunk_bytes), F.lit(1)
    ).cast("int")

    def split_payload(payload: Column) -> Column:
        chunk_indices = F.sequence(F.lit(0), F.col("n_chunks") - 1)
        return F.transform(
            chunk_indices,
            lambda i: F.substring(payload, i * chunk_bytes + 1, chunk_bytes),
        )

    warc_records = records.select(
        _record_id("page_id").alias("record_id"),
        F.filter(F.array(*fields), lambda field: field["value"].isNotNull()).alias(
            "headers"
        ),
        http_head.cast("binary").alias("http_head"),
        stored_payload.alias("stored"),
        n_chunks.alias("n_chunks"),
    )
    chunks = warc_records.select(
        "*",
        F.posexplode(bind_once(F.col("stored"), split_payload)).alias(
            "chunk_no", "content"
        ),
    )
    return chunks.withColumn("is_last", F.col("chunk_no") == F.col("n_chunks") - 1)


def _target_uri() -> Column:
    uri = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID from a page's id and payload, so a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat_ws(":", F.col(id_column).cast("string"), F.hex("identity")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to base32. Every five hex digits map to four base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(hex_digest, start, 5), 16, 32), 4, "0")
        for start in range(1, 40, 5)
    )
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS
    )
