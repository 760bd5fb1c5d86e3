"""Detect secrets in text using three regex patterns, plus a CRF tagger for secrets the patterns miss."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.llm.arrays import PackedTexts, slice_batches
from syncline.llm.columns import select_id_and_text
from syncline.llm.secret_examples import generate_labelled_examples
from syncline.llm.secret_tagger import FILE_MARKERS, PIECE_BYTES, SecretTagger

# Secret kind -> (regex, minimum capture group length for a match to be reported).
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED_KIND = "tagged"
SECRET_KINDS = (*PATTERNS, TAGGED_KIND)

_EXCERPT_CHARS = 100
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def train_secret_tagger(docs: DataFrame, n_examples: int = 3000) -> SecretTagger:
    """Train a tagger on ``n_examples`` synthetic secrets and hard negatives embedded in excerpts of ``docs``.

    Up to ``n_examples`` excerpts are sampled as normal text for this corpus, excluding any that match a pattern.
    Alternate examples use the file-level features of their full document; the rest simulate short files.
    """
    sample_hash = F.xxhash64("doc_id", F.octet_length("text"))
    sampled_df = select_id_and_text(docs).filter(
        F.pmod(sample_hash, F.lit(max(docs.count() // n_examples, 1))) == 0
    )
    start = (
        F.pmod(
            F.xxhash64(sample_hash),
            F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1)),
        ).cast("int")
        + 1
    )
    excerpts_df = sampled_df.select(
        sample_hash.alias("draw"),
        F.substring("text", start, _EXCERPT_CHARS).alias("excerpt"),
        "text",
    )
    clean_df = excerpts_df.filter(
        ~F.col("excerpt").rlike(
            "|".join(f"(?:{pattern})" for pattern, _ in PATTERNS.values())
        )
    )
    remaining_counts = F.zip_with(
        _file_marker_counts("text"),
        _file_marker_counts("excerpt"),
        lambda doc_count, excerpt_count: doc_count - excerpt_count,
    ).alias("rest")
    rows = (
        clean_df.select("draw", "excerpt", remaining_counts)
        .orderBy("draw", "excerpt")
        .limit(n_examples)
        .collect()
    )
    extra_marker_counts = np.resize(
        np.array([row.rest for row in rows], np.int64),
        (n_examples, 1 + len(FILE_MARKERS)),
    )
    extra_marker_counts[1::2] = 0
    return SecretTagger.train(
        generate_labelled_examples([row.excerpt for row in rows], n_examples),
        extra_marker_counts,
    )


def scan_secrets(docs: DataFrame, tagger: SecretTagger | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its secrets: ``kind``, ``start`` and ``end``.

    Offsets are in code points and ``end`` is exclusive. Each regex in :data:`PATTERNS` reports the full spans of its
    leftmost non-overlapping matches. The ``tagger`` (trained on ``docs`` by default) adds any spans not contained
    in a regex match. Spans are sorted by start, then in :data:`SECRET_KINDS` order.

    Null or empty texts have no spans. Very long texts are scanned fully in chunks, using a few times their size in
    memory. Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    tagger = tagger or train_secret_tagger(docs)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, PIECE_BYTES):
            spans_by_row = [[] for _ in range(len(batch))]
            for row, kind, start, end in (
                *_find_pattern_spans(batch["text"]),
                *_find_tagger_spans(batch["text"], tagger),
            ):
                spans_by_row[row].append((kind, start, end))
            spans = pa.array(
                [
                    list(_drop_covered_tagger_spans(row_spans))
                    for row_spans in spans_by_row
                ],
                _SPANS_TYPE,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return select_id_and_text(docs).mapInArrow(scan_batches, schema)


def _file_marker_counts(text_col: str) -> Column:
    return F.array(
        F.octet_length(text_col),
        *(
            F.regexp_count(text_col, F.lit(f"[{marker_chars}]"))
            for marker_chars in FILE_MARKERS
        ),
    )


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
    """Yield ``(row, kind, start, end)`` for each regex match, using Arrow to prefilter the texts."""
    for kind, (pattern, min_chars) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[1]) >= min_chars:
                    yield row, kind, *match.span()


def _find_tagger_spans(
    column: pa.Array, tagger: SecretTagger
) -> Iterator[tuple[int, str, int, int]]:
    """Yield ``(row, kind, start, end)`` for each tagger span, converting byte offsets to code point offsets."""
    texts = PackedTexts.of(column)
    starts, ends = tagger.find(texts)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    byte_offset, char_offset = 0, 0
    for row, start, end in zip(
        rows.tolist(), starts.tolist(), ends.tolist(), strict=True
    ):
        if byte_offset <= texts.offsets[row]:
            byte_offset = int(texts.offsets[row])
            char_offset = 0
        char_start = char_offset + _count_chars(texts.data[byte_offset:start])
        byte_offset = end
        char_offset = char_start + _count_chars(texts.data[start:end])
        yield row, TAGGED_KIND, char_start, char_offset


def _count_chars(utf8: np.ndarray) -> int:
    return int(np.count_nonzero(utf8 >> 6 != 0b10))


def _drop_covered_tagger_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
    ):
        if kind != TAGGED_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
