"""Remove every passage of a given length that occurs more than once in a corpus, using sparse suffix arrays.

1. Every *window* of ``min_bytes`` is anchored at its minimum-hash substring of a quarter of that length.
   Equal windows have equal anchors at equal offsets. Adjacent windows usually share an anchor, and are
   shuffled together as one *segment* of text if that anchor occurs anywhere else.
2. The segments that share an anchor are suffix-sorted from it twice, forwards and backwards
   (:mod:`syncline.llm.suffix_sort`). Two windows are equal if and only if both LCP arrays show a match.
3. An anchor with too many segments is salted into *portions*. Each portion resolves its own duplicates and
   forwards one copy of each window, re-keyed by a longer substring, until no key needs splitting.

Hashes are used only to partition and order segments: every removal is confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.llm.arrays import (
    GOLDEN_RATIO_64,
    PackedTexts,
    find_run_offsets,
    mix64,
    sizes_to_offsets,
    sum_segments,
)
from syncline.llm.columns import select_id_and_text
from syncline.llm.parcels import PARCEL_BYTES, ParcelTable, read_lookup_results
from syncline.llm.suffix_sort import sort_suffixes
from syncline.operators.keyed import lookup
from syncline.sources.folders import staged

# A row is either a segment, anchored at offset ``lead`` and one of ``n_stretches`` with its ``key``, or, if
# ``content`` is null, a confirmed repeated span. ``start`` and ``end`` are byte offsets within the parcel.
_NUMERIC_COLUMNS = ("parcel", "start", "end", "key", "lead", "n_stretches")
_ROW_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _NUMERIC_COLUMNS), "content binary"]
)
_ARROW_ROW_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("content", pa.binary())]
)

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Windows anchored per block, sized so that their hashes fit in the CPU cache.
_SCAN_WINDOWS = 1 << 15
# Sort groups per parcel. A parcel of fully duplicated text yields about 27,000 segments to split between them.
_SORTS_PER_PARCEL = 3
# Each round divides the range of offsets that share a key by this factor.
_NARROWING_FACTOR = 8


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    portion_size: int = 4096,
    parcel_bytes: int = PARCEL_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position.

    All occurrences are removed, within or across texts, overlapping or not. Substrings are matched against the
    original input and never cross text boundaries. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte
    spans (end exclusive) and the ``kept`` bytes, which may contain partial UTF-8 characters.
    ``portion_size`` (segments of one key sorted together) and ``parcel_bytes`` affect only performance.

    Each row is a separate text, so duplicate rows are removed from each other. Null, empty and short texts
    lose no bytes. A very long text is processed whole in its own parcel, using up to 40 times its size in
    memory. Null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 4 or portion_size < 2:
        raise ValueError("min_bytes must be at least 4 and portion_size at least 2")
    parcels = ParcelTable.pack(select_id_and_text(docs), staged, parcel_bytes)
    frequencies = parcels.frequencies(
        lambda parcel: (
            _find_anchored_segments(PackedTexts.of(parcel["text"]), min_bytes)[0],
            None,
        )
    )
    rows = parcels.with_rows(
        frequencies, partial(_find_shared_segments, window=min_bytes), _ROW_SCHEMA
    )
    spans = None
    n_sort_groups = _SORTS_PER_PARCEL * max(parcels.count, 1)
    key_range = _max_anchor_offset(min_bytes) + 1
    while n_sort_groups:
        key_range = -(-key_range // _NARROWING_FACTOR)
        rows = staged(
            _run_sort_round(rows, n_sort_groups, min_bytes, portion_size, key_range)
        )
        confirmed_spans = rows.filter(F.col("content").isNull()).select(
            "parcel", "start", "end"
        )
        spans = confirmed_spans if spans is None else spans.unionByName(confirmed_spans)
        pending_segments = rows.filter(F.col("content").isNotNull()).drop("n_stretches")
        shared_keys = (
            pending_segments.groupBy("key")
            .agg(F.count("*").alias("n_stretches"))
            .filter("n_stretches > 1")
        )
        rows = lookup(pending_segments, shared_keys, ["key"], "inner")
        n_sort_groups = -(-pending_segments.count() // portion_size)
    return parcels.with_rows(spans, _remove_spans, _RESULT_SCHEMA)


def _run_sort_round(
    rows: DataFrame, n_sort_groups: int, window: int, portion_size: int, key_range: int
) -> DataFrame:
    """Salt each key's segments into portions, then suffix-sort the portions in ``n_sort_groups`` groups."""

    def sort_group(table: pa.Table) -> pa.Table:
        confirmed_spans = (
            table.filter(table["content"].is_null())
            .select(_ARROW_ROW_SCHEMA.names)
            .cast(_ARROW_ROW_SCHEMA)
        )
        segments = table.filter(table["content"].is_valid()).sort_by("portion")
        if not len(segments):
            return confirmed_spans
        is_repeated, is_first = _compare_windows(segments, window)
        is_salted = segments["n_stretches"].to_numpy() > portion_size
        pending_segments = _split_and_rekey_segments(
            segments.filter(is_salted), is_first[is_salted], window, key_range
        )
        new_spans = _find_repeated_spans(segments, is_repeated, window)
        return pa.concat_tables(
            [
                confirmed_spans,
                new_spans,
                pa.Table.from_pylist(list(pending_segments), _ARROW_ROW_SCHEMA),
            ]
        )

    position_hash = F.xxhash64("parcel", "start")
    salt = F.coalesce(
        F.pmod(position_hash, F.ceil(F.col("n_stretches") / portion_size)),
        position_hash,
    )
    salted = rows.withColumn("portion", F.xxhash64("key", salt)).withColumn(
        "sort", F.pmod("portion", F.lit(n_sort_groups))
    )
    return salted.groupBy("sort").applyInArrow(sort_group, _ROW_SCHEMA)


def _max_anchor_offset(window: int) -> int:
    """Return the last offset in a window at which its anchor can start."""
    return window - window // 4


def _find_anchored_segments(texts: PackedTexts, window: int) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, anchor position, start and end of every segment."""
    anchor_bytes = window - _max_anchor_offset(window)
    n_windows = np.maximum(texts.lengths - window + 1, 0)
    run_lengths = np.column_stack([n_windows, texts.lengths - n_windows]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(n_windows)), run_lengths)
    powers = np.cumprod(np.full(_SCAN_WINDOWS + window, GOLDEN_RATIO_64))
    block_results = [(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)]
    for base in range(0, len(texts.data) - window + 1, _SCAN_WINDOWS):
        block = texts.data[base : base + _SCAN_WINDOWS + window - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        hashes *= powers[::-1][: len(hashes)]
        anchors = _sliding_argmin(hashes, _max_anchor_offset(window) + 1)
        anchors[~is_window_start[base : base + len(anchors)]] = -1
        runs = find_run_offsets(anchors)
        is_valid = anchors[runs[:-1]] >= 0
        first = runs[:-1][is_valid]
        last = runs[1:][is_valid] - 1
        block_results.append(
            (
                mix64(hashes[anchors[first]]),
                base + anchors[first],
                base + first,
                base + last + window,
            )
        )
    return tuple(np.concatenate(column) for column in zip(*block_results, strict=True))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes by their upper 32 bits, leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _find_shared_segments(
    parcel: pa.Table, frequencies: pa.Table, window: int
) -> pa.Table:
    """Return one copy of each segment with a non-unique anchor, plus the spans of duplicates within the parcel."""
    if not len(frequencies):
        return _ARROW_ROW_SCHEMA.empty_table()
    texts = PackedTexts.of(parcel["text"])
    keys, anchors, starts, ends = _find_anchored_segments(texts, window)
    counts = read_lookup_results(keys, frequencies, np.uint32)
    keys, anchors, starts, ends, counts = (
        column[counts > 1] for column in (keys, anchors, starts, ends, counts)
    )
    data = texts.data.tobytes()
    first_index_by_content = {}
    contents = (data[start:end] for start, end in zip(starts, ends, strict=True))
    first_indices = np.fromiter(
        (
            first_index_by_content.setdefault(content, index)
            for index, content in enumerate(contents)
        ),
        np.int64,
    )
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    is_first = first_indices == np.arange(len(first_indices))
    parcel_id = frequencies["parcel"][0].as_py()
    span_starts, span_ends = texts.runs(
        _build_coverage_mask(starts[is_repeated], ends[is_repeated], len(data))
    )
    segments = _build_row_table(
        parcel=np.full(len(first_index_by_content), parcel_id),
        start=starts[is_first],
        key=keys[is_first].view(np.int64),
        lead=(anchors - starts)[is_first],
        n_stretches=counts[is_first],
        content=list(first_index_by_content),
    )
    confirmed_spans = _build_row_table(
        parcel=np.full(len(span_starts), parcel_id), start=span_starts, end=span_ends
    )
    return pa.concat_tables([segments, confirmed_spans])


def _compare_windows(segments: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of repeated windows and of first occurrences, indexed by segment and anchor offset."""
    texts = PackedTexts.of(segments["content"])
    anchor_offsets = segments["lead"].to_numpy()
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    n_bytes = len(texts.data)
    portion_sizes = np.diff(find_run_offsets(segments["portion"].to_numpy()))
    forward_order, forward_lcp = sort_suffixes(
        texts.data, starts + anchor_offsets, ends, portion_sizes
    )
    backward_order, backward_lcp = sort_suffixes(
        texts.data[::-1],
        n_bytes - starts - anchor_offsets,
        n_bytes - starts,
        portion_sizes,
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)
    min_offsets = anchor_offsets - (texts.lengths - window)
    is_repeated, is_first = np.zeros(
        (2, _max_anchor_offset(window) + 1, len(anchor_offsets)), bool
    )
    for offset in range(min_offsets.min(), anchor_offsets.max() + 1):
        candidates = np.flatnonzero(
            (min_offsets <= offset) & (offset <= anchor_offsets)
        )
        prefix_classes = np.cumsum(backward_lcp < offset)[backward_rank[candidates]]
        suffix_classes = np.cumsum(forward_lcp < window - offset)[
            forward_rank[candidates]
        ]
        classes = prefix_classes << 32 | suffix_classes
        order = np.argsort(classes)
        runs = find_run_offsets(classes[order])
        is_repeated[offset, candidates[order]] = np.repeat(
            np.diff(runs) > 1, np.diff(runs)
        )
        is_first[offset, np.minimum.reduceat(candidates[order], runs[:-1])] = True
    return is_repeated.T, is_first.T


def _find_repeated_spans(
    segments: pa.Table, is_repeated: np.ndarray, window: int
) -> pa.Table:
    """Return the byte span covered by each run of repeated windows."""
    segment_indices, edges = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    segment_indices = segment_indices[::2]
    min_offsets = edges[::2]
    max_offsets = edges[1::2] - 1
    anchors = (segments["start"].to_numpy() + segments["lead"].to_numpy())[
        segment_indices
    ]
    parcel_ids = segments["parcel"].to_numpy()[segment_indices]
    return _build_row_table(
        parcel=parcel_ids,
        start=anchors - max_offsets,
        end=anchors - min_offsets + window,
    )


def _split_and_rekey_segments(
    segments: pa.Table, window_masks: np.ndarray, window: int, key_range: int
) -> Iterator[dict]:
    """Split the selected windows into offset ranges, each keyed by the bytes common to all its windows."""
    for segment, mask in zip(segments.to_pylist(), window_masks, strict=True):
        content = segment["content"]
        anchor = segment["lead"]
        anchor_offsets = np.flatnonzero(mask)
        runs = find_run_offsets(anchor_offsets // key_range)
        for min_offset, max_offset in zip(
            anchor_offsets[runs[:-1]].tolist(),
            anchor_offsets[runs[1:] - 1].tolist(),
            strict=True,
        ):
            low = min_offset - min_offset % key_range
            high = min(low + key_range - 1, _max_anchor_offset(window))
            yield {
                "parcel": segment["parcel"],
                "start": segment["start"] + anchor - max_offset,
                "key": xxhash.xxh3_64_intdigest(
                    content[anchor - low : anchor - high + window], low
                )
                >> 1,
                "lead": max_offset,
                "content": content[anchor - max_offset : anchor - min_offset + window],
            }


def _remove_spans(parcel: pa.Table, spans: pa.Table) -> pa.Table:
    texts = PackedTexts.of(parcel["text"])
    is_covered = _build_coverage_mask(
        spans["start"].to_numpy(), spans["end"].to_numpy(), len(texts.data)
    )
    starts, ends = texts.runs(is_covered)
    run_offsets = np.searchsorted(starts, texts.offsets)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    kept_texts = PackedTexts(
        texts.data[~is_covered],
        sizes_to_offsets(
            texts.lengths - sum_segments(ends - starts, run_offsets, np.int64)
        ),
    )
    removed_spans = pa.ListArray.from_arrays(run_offsets, runs)
    return pa.table(
        {
            "doc_id": parcel["doc_id"],
            "n_bytes": texts.lengths,
            "removed": removed_spans,
            "kept": kept_texts.to_arrow(),
        }
    )


def _build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return a mask of length ``n_bytes`` marking the bytes covered by at least one span."""
    depth = np.zeros(n_bytes + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def _build_row_table(**columns: np.ndarray | list) -> pa.Table:
    """Build a table of segments or spans, filling missing columns with nulls."""
    nulls = pa.nulls(len(columns["start"]))
    return pa.table(
        {name: columns.get(name, nulls) for name in _ARROW_ROW_SCHEMA.names}
    ).cast(_ARROW_ROW_SCHEMA)
