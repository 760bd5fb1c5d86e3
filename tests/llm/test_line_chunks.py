"""Tests for content-defined line chunking and deduplication, checked against a sequential reference."""

import random
from itertools import groupby, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from syncline.llm import findings
from syncline.llm import line_chunks as module
from syncline.llm.line_chunks import (
    MAX_CHUNK_LINES,
    dedup_line_chunks,
    drop_repeated_chunks,
    line_chunks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import evaluate, collect_sorted_rows

REMOVAL_COUNT_COLUMNS = ("doc_id", "n_lines_removed")


def find_chunk_boundaries(lines):
    """Return chunk boundaries as line offsets. Flipping the top bit reproduces the order of Spark's signed hashes."""
    hashes = [xxhash.xxh64_intdigest(line, seed=42) for line in lines]
    rolling_hashes = [
        None,
        *(
            (prev << 1 | prev >> 63) % 2**64 ^ curr ^ 2**63
            for prev, curr in pairwise(hashes)
        ),
    ]
    minima = [
        0,
        *(
            i
            for i in range(2, len(lines) - 1)
            if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
        ),
    ]
    segments = pairwise([*minima, len(lines)])
    chunk_starts = [
        boundary
        for start, end in segments
        for boundary in range(start, max(end - 1, 1), MAX_CHUNK_LINES - 1)
    ]
    return [*chunk_starts, len(lines)]


def reference_chunk_dedup(rows):
    texts = [tuple((text or "").split("\n")) for _, text in rows]
    chunks = {
        lines[start:end]
        for lines in texts
        for start, end in pairwise(find_chunk_boundaries(lines))
    }
    first_occurrences = {}
    for doc_index, ((doc_id, text), lines) in enumerate(zip(rows, texts, strict=True)):
        boundaries = find_chunk_boundaries(lines)
        repeated = set()
        spans = [
            (start, n)
            for start in range(len(lines))
            for n in range(2, MAX_CHUNK_LINES + 1)
        ]
        for start, n in spans:
            if start + n > len(lines) or lines[start : start + n] not in chunks:
                continue
            source_index, source_start = first_occurrences.setdefault(
                lines[start : start + n], (doc_index, start)
            )
            if (source_index, source_start + n) > (doc_index, start):
                continue
            for offsets in (
                range(-1, -MAX_CHUNK_LINES, -1),
                range(n + MAX_CHUNK_LINES - 1),
            ):
                for offset in offsets:
                    in_bounds = 0 <= start + offset < len(
                        lines
                    ) and 0 <= source_start + offset < len(texts[source_index])
                    if (
                        not in_bounds
                        or lines[start + offset]
                        != texts[source_index][source_start + offset]
                    ):
                        break
                    repeated.add(start + offset)
        retained_lines, n_chunks = [], 0
        for is_repeated, group in groupby(range(len(lines)), repeated.__contains__):
            line_numbers = list(group)
            run = [lines[line_number] for line_number in line_numbers]
            if is_repeated and sum(bool(line.strip()) for line in run) > 1:
                n_chunks += 1 + len(set(line_numbers[1:]).intersection(boundaries))
            else:
                retained_lines += run
        yield doc_id, text and "\n".join(retained_lines), n_chunks, len(lines) - len(
            retained_lines
        )


def test_chunking_is_lossless_and_shift_resistant(spark):
    rng = random.Random(1)
    block = random_text(rng, 300)
    texts = [
        block,
        f"{random_text(rng, 1)}\n{block}\n{random_text(rng, 4)}",
        *EDGE_CASE_TEXTS,
    ]
    chunked = evaluate(spark, line_chunks, texts)
    assert ["\n".join(chunks) for chunks in chunked] == [text or "" for text in texts]
    assert all("\n" in chunk for chunk in chunked[0]) and 80 < len(chunked[0]) < 120
    assert set(chunked[0][1:-1]) <= set(chunked[1])


@pytest.mark.parametrize("max_broadcast_bytes", [0, findings.MAX_BROADCAST_BYTES])
def test_removes_duplicate_chunks_after_first_occurrence(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(findings, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = random.Random(2)
    block = random_text(rng, 25)
    line = random_text(rng, 1)
    texts = [
        f"{random_text(rng, n)}\n{block}\n{random_text(rng, 2)}" for n in range(1, 6)
    ] + ["\n".join([random_text(rng, 30)] * 2)]
    texts += [
        texts[0],
        line,
        line,
        "a\nb",
        "a\nb",
        f"{random_text(rng, 20_000)}\n{block}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "same\n" * 40,
        *("\n".join(rng.choices(["p", "q", "r", ""], k=12)) for _ in range(30)),
    ]
    rows = [(None, texts[1]), *enumerate(texts)]
    expected = list(reference_chunk_dedup(rows))
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[3]]), "key", "chunk", "numbers"
    )
    assert collect_sorted_rows(dedup_line_chunks(docs)) == sort_rows(
        [*expected, expected[3]]
    )
    assert (
        expected[0][1] == texts[1]
        and expected[7][1] == ""
        and all(row[3] >= 15 for row in expected[1:7])
    )


def test_fully_removes_duplicate_texts_regardless_of_chunk_size(spark):
    rng = random.Random(5)
    texts = [
        random_text(rng, 12).replace("\n", sep) + suffix
        for sep in ("\n\n", "\n\n \n\n")
        for suffix in ("", "\n\n\n")
    ]
    texts.append("\n".join(f"item {n}" for n in range(40)))
    result = dedup_line_chunks(make_documents_df(spark, list(enumerate(texts * 2))))
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        enumerate(texts + [""] * len(texts))
    )


def test_fully_removes_short_duplicate_blocks_regardless_of_context(spark):
    rng = random.Random(6)
    blocks = [
        random_text(rng, n_lines).replace("\n", sep)
        for n_lines in range(2, 7)
        for sep in ("\n", "\n\n")
    ]
    blocks.append("\n".join(f"menu entry {n}" for n in range(5)))
    copies = [
        (
            random_text(rng, rng.randint(1, 5)),
            block,
            random_text(rng, rng.randint(1, 5)),
        )
        for block in blocks * 10
    ]
    result = dedup_line_chunks(
        make_documents_df(spark, list(enumerate([*blocks, *map("\n".join, copies)])))
    )
    expected = [*blocks, *(f"{prefix}\n{suffix}" for prefix, _, suffix in copies)]
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        enumerate(expected)
    )


def test_recall_increases_with_length_for_blocks_occurring_twice(spark):
    rng = random.Random(7)
    min_recall = {2: 0.15, 3: 0.45, 4: 0.7, 5: 0.85, 6: 0.93, 8: 0.99}
    blocks = [random_text(rng, n_lines) for n_lines in min_recall for _ in range(200)]
    texts = [
        f"{random_text(rng, 4)}\n{block}\n{random_text(rng, 4)}" for block in blocks * 2
    ]
    removed_counts = [
        n
        for _, n in sorted(
            collect_sorted_rows(
                dedup_line_chunks(make_documents_df(spark, list(enumerate(texts)))),
                *REMOVAL_COUNT_COLUMNS,
            )
        )
    ]
    assert not any(removed_counts[: len(blocks)])
    assert all(
        n in (0, block.count("\n") + 1)
        for n, block in zip(removed_counts[len(blocks) :], blocks, strict=True)
    )
    recall = {n_lines: removed_counts.count(n_lines) / 200 for n_lines in min_recall}
    assert all(
        recall[n_lines] >= threshold for n_lines, threshold in min_recall.items()
    ), recall


def test_removes_nothing_without_chunks(spark, monkeypatch):
    chunk_spans = module._chunk_spans
    text = random_text(random.Random(8), 20)
    monkeypatch.setattr(
        module, "_chunk_spans", lambda hashes: F.slice(chunk_spans(hashes), 1, 0)
    )
    assert collect_sorted_rows(
        dedup_line_chunks(make_documents_df(spark, [(1, text), (2, text)])),
        *REMOVAL_COUNT_COLUMNS,
    ) == [(1, 0), (2, 0)]


def test_min_bytes_threshold_is_inclusive(spark):
    docs = make_documents_df(spark, list(enumerate(["a\nbc", "d\ne"] * 2)))
    assert collect_sorted_rows(
        dedup_line_chunks(docs, min_bytes=4), *REMOVAL_COUNT_COLUMNS
    ) == [(0, 0), (1, 0), (2, 2), (3, 0)]


def test_hash_collisions_do_not_remove_lines(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(n, random_text(rng, 2)) for n in range(5)]
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("long") * 0
    )
    assert (
        collect_sorted_rows(
            dedup_line_chunks(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_drops_rows_emptied_by_dedup_and_preserves_columns(spark):
    text = random_text(random.Random(4), 8)
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, text), (2, text), (3, None), (4, "")]), "row"
    )
    assert collect_sorted_rows(drop_repeated_chunks(docs)) == [
        (1, text, "extra"),
        (3, None, "extra"),
        (4, "", "extra"),
    ]


def test_empty_input(spark):
    assert dedup_line_chunks(make_documents_df(spark, [])).count() == 0
