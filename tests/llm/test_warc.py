"""WARC archives, by round trips and against hand-written records."""

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from syncline.llm.page_archives import archive_pages, summarize_archived_pages
from syncline.llm.warc import (
    get_header,
    read_archives,
    drop_damaged_records,
    write_archives,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# A synthetic record that mimics the output of a third-party WARC writer.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nX: one\r\n two\r\n"
    b"content-length: 5\r\n\r\nhello\r\n\r\n"
)


def make_pages_df(spark, rows):
    docs_df = make_documents_df(
        spark,
        [(page_id, html) for page_id, _, html in rows],
        url=[url for _, url, _ in rows],
    )
    return docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, output_dir, min_revisit_bytes
):
    htmls = [
        None,
        "",
        "é😀",
        "é😀",
        "tiny",
        "tiny",
        EXTERNAL_WARC.decode(),
        random_text(random.Random(1), 2000),
        "é😀",
        "\r\n\r\n",
    ]
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [(None, None, "é😀"), rows[8], (20, "http://a b\r\nWARC-Type: x", "own")]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "payload", "original", "headers"
    )
    assert archive_pages(
        pages_df, output_dir, min_revisit_bytes, chunk_bytes=1000
    ) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, text in rows
            if other_id is not None and (text or "") == (html or "")
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload), *type_and_reference, True)
        )
    records_df = summarize_archived_pages(
        read_archives(spark, output_dir, chunk_bytes=777)
    )
    assert collect_sorted_rows(records_df.drop("url")) == sort_rows(expected)
    assert {("about:blank",), ("http://a%20b%0D%0AWARC-Type:%20x",)} <= set(
        collect_sorted_rows(records_df, "url")
    )


def test_oversized_payload_streams_as_chunks_with_running_digests(spark, tmp_path):
    html = random_text(random.Random(2), 200)
    archive_pages(
        make_pages_df(
            spark,
            [(1, "https://example.org/", html), (2, "https://example.org/b", "b")],
        ),
        f"{tmp_path}/a",
    )
    assert (
        write_archives(
            read_archives(spark, f"{tmp_path}/a", 999).repartition(5), f"{tmp_path}/b"
        )
        == 2
    )
    chunks = (
        read_archives(spark, f"{tmp_path}/b", 4096)
        .filter(get_header("page-id") == "1")
        .orderBy("chunk_no")
        .collect()
    )
    payload = html.encode()
    assert [chunk.content for chunk in chunks] == [
        payload[offset : offset + 4096] for offset in range(0, len(payload), 4096)
    ]
    assert all(
        chunk.payload_digest == sha1(payload[: chunk.payload_bytes]) for chunk in chunks
    )
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, output_dir):
    archive_pages(
        make_pages_df(
            spark, [(1, "https://example.org/", "one"), (2, "u", "two")]
        ).coalesce(1),
        output_dir,
    )
    members = []
    for file in Path(output_dir).iterdir():
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == 2
    for header, block in (member.split(b"\r\n\r\n", 1) for member in members):
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
            (b"one\r\n\r\n", b"two\r\n\r\n")
        )
    with pytest.raises(FileExistsError):
        archive_pages(make_pages_df(spark, []), output_dir)


def test_reads_external_archives(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(EXTERNAL_WARC)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC * 2))
    chunks_df = read_archives(spark, str(tmp_path)).select(
        "record_id", get_header("WARC-Type"), get_header("x"), "content"
    )
    assert (
        collect_sorted_rows(chunks_df)
        == [("<urn:a>", "resource", "one two", b"hello")] * 3
    )


@pytest.mark.parametrize(
    "damaged",
    [
        EXTERNAL_WARC[:-7],
        EXTERNAL_WARC + b"junk",
        EXTERNAL_WARC.replace(b": 5", b": five"),
    ],
)
def test_damaged_archive_error_includes_file_name(spark, tmp_path, damaged):
    (tmp_path / "bad.warc").write_bytes(damaged)
    with pytest.raises(PythonException, match="DamagedArchive: .*bad.warc"):
        read_archives(spark, str(tmp_path)).collect()


def test_records_with_duplicate_or_missing_ids_are_written_separately(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        (EXTERNAL_WARC + EXTERNAL_WARC.replace(b"WARC-Record-ID", b"Other")) * 2
    )
    assert (
        write_archives(
            read_archives(spark, str(tmp_path), chunk_bytes=2), f"{tmp_path}/copy"
        )
        == 4
    )
    copied_rows = collect_sorted_rows(
        read_archives(spark, f"{tmp_path}/copy"), "record_id", "content"
    )
    assert copied_rows == sort_rows([("<urn:a>", b"hello"), (None, b"hello")] * 2)


def test_report_damage_skips_only_remainder_of_damaged_file(spark, tmp_path):
    member = gzip.compress(EXTERNAL_WARC)
    damaged_files = {
        "cut.warc": EXTERNAL_WARC + EXTERNAL_WARC[:-5],
        "cut.warc.gz": member + member[:40],
        "garbled.warc.gz": member + member[:10] + b"\xff" * 40,
        "junk.warc.gz": member + b"junk",
    }
    for name, content in {**damaged_files, "sound.warc.gz": member}.items():
        (tmp_path / name).write_bytes(content)
    chunks_df = read_archives(spark, str(tmp_path), chunk_bytes=2, report_damage=True)
    damage_reports = collect_sorted_rows(
        chunks_df.filter("damage IS NOT NULL"), "archive", "record_no"
    )
    assert {
        Path(archive).name: record_no for archive, record_no in damage_reports
    } == dict.fromkeys(damaged_files, 1)
    assert write_archives(drop_damaged_records(chunks_df), f"{tmp_path}/salvaged") == 5
    assert (
        collect_sorted_rows(read_archives(spark, f"{tmp_path}/salvaged"), "content")
        == [(b"hello",)] * 5
    )
    with pytest.raises(PythonException, match="DamagedArchive: .*cut.warc.gz"):
        read_archives(spark, f"{tmp_path}/cut.warc.gz").collect()


def test_empty_input(spark, output_dir):
    assert archive_pages(make_pages_df(spark, []), output_dir) == 0
    assert summarize_archived_pages(read_archives(spark, output_dir)).count() == 0
