"""Deduplicate runs of lines using content-defined chunking.

Chunk boundaries are placed at the local minima of a rolling hash over a text's line hashes. A boundary
depends only on the two lines on either side, so a block of lines is chunked the same way wherever it
appears, and inserting lines elsewhere does not move its boundaries. Chunks average three lines.

Near the ends of a duplicate block, boundaries depend on the surrounding lines. Chunks are therefore searched for
at every line of the corpus, not just at boundaries, and each match is extended line by line against the
chunk's first occurrence. A block is removed in full if any of its occurrences contains a complete chunk.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.llm.columns import to_keyed_rows, bind_once
from syncline.llm.findings import join_findings
from syncline.operators.keyed import lookup, salted_lookup
from syncline.sources.folders import Stage, scratch_space, staged

# Runs without a local minimum get forced boundaries so that no chunk exceeds this length.
MAX_CHUNK_LINES = 9

_DIGEST_BYTES = 16
_TWO_NONBLANK_LINES_PATTERN = r"\S[^\S\n]*+\n\s*+\S"


def dedup_line_chunks(docs: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Remove exact duplicates of earlier chunks in the corpus, along with the surrounding lines that also match.

    Earlier means a smaller ``doc_id``, or a preceding non-overlapping span of the same text. Adjacent or overlapping
    duplicates are merged into one run, which is removed if it has at least two non-blank lines and ``min_bytes``
    bytes. Returns ``doc_id``, the remaining ``text``, ``n_chunks_removed`` (a partial chunk counts as one) and
    ``n_lines_removed``.

    Null and empty texts are unchanged. Long texts are processed without truncation, using several times their size
    in memory. Null ids sort first, and ties on id are broken by text hash. Rows with the same id and text are treated
    as one document and each get its result. Other columns are ignored, and empty input returns no rows.
    """
    deduped = _with_deduplicated_text(docs, min_bytes)
    return deduped.select(
        "key.doc_id",
        F.col("remainder").alias("text"),
        "n_chunks_removed",
        "n_lines_removed",
    )


def drop_repeated_chunks(
    docs: DataFrame, min_bytes: int = 0, stub_share: float = 0
) -> DataFrame:
    """Deduplicate texts as in :func:`dedup_line_chunks`, preserving all columns.

    Rows are dropped if deduplication reduces them to blank text or to at most ``stub_share`` of their bytes.
    """
    is_stub = F.octet_length("remainder") <= stub_share * F.octet_length("row.text")
    should_keep = (F.col("n_lines_removed") == 0) | (
        F.col("remainder").rlike(r"\S") & ~is_stub
    )
    deduped = _with_deduplicated_text(docs, min_bytes).filter(should_keep)
    return deduped.select(
        F.col("row").withField("text", F.col("remainder")).alias("row")
    ).select("row.*")


def line_chunks(text: Column) -> Column:
    """Split a text into chunks that reproduce it when joined by newlines. Only a one-line text has a one-line chunk."""

    def build_chunks(lines: Column) -> Column:
        return F.transform(
            bind_once(_hash_lines(lines), _chunk_spans),
            lambda span: _extract_span_text(lines, span),
        )

    return bind_once(_split_lines(text), build_chunks)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_span(first: Column, last: Column) -> Column:
    """Build a span from line ``first`` to line ``last``, inclusive."""
    return F.struct(first.alias("first"), last.alias("last"))


def _line_numbers(span: Column) -> Column:
    return F.sequence(span["first"], span["last"])


def _join_lines(lines: Column, line_numbers: Column) -> Column:
    return F.array_join(
        F.transform(line_numbers, lambda line_number: F.get(lines, line_number)), "\n"
    )


def _extract_span_text(lines: Column, span: Column) -> Column:
    return _join_lines(lines, _line_numbers(span))


def _map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of adjacent values."""

    def map_pairs(array: Column) -> Column:
        n_pairs = F.greatest(F.size(array) - 1, F.lit(0))
        return F.zip_with(F.slice(array, 1, n_pairs), F.slice(array, 2, n_pairs), func)

    return bind_once(values, map_pairs)


def _hash_lines(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _chunk_spans(hashes: Column) -> Column:
    """Compute content-defined chunk spans from line ``hashes``."""

    def rolling_hash(pos: Column) -> Column:
        prev_hash = F.get(hashes, pos - 1)
        return (
            F.shiftleft(prev_hash, 1)
            .bitwiseOR(F.shiftrightunsigned(prev_hash, 63))
            .bitwiseXOR(F.get(hashes, pos))
        )

    def is_boundary(pos: Column) -> Column:
        is_minimum = (rolling_hash(pos) < rolling_hash(pos - 1)) & (
            rolling_hash(pos) <= rolling_hash(pos + 1)
        )
        return (
            pos.isin(0, F.size(hashes))
            | pos.between(2, F.size(hashes) - 2) & is_minimum
        )

    def with_forced_boundaries(start: Column, next_start: Column) -> Column:
        return F.sequence(
            start, F.greatest(next_start - 2, start), F.lit(MAX_CHUNK_LINES - 1)
        )

    starts = F.flatten(
        _map_adjacent_pairs(
            F.filter(F.sequence(F.lit(0), F.size(hashes)), is_boundary),
            with_forced_boundaries,
        )
    )
    return _map_adjacent_pairs(
        F.concat(starts, F.array(F.size(hashes))),
        lambda start, next_start: _line_span(start, next_start - 1),
    )


def _to_contiguous_spans(line_numbers: Column) -> Column:
    """Collapse sorted ``line_numbers`` into maximal contiguous spans."""
    starts = F.filter(
        line_numbers,
        lambda number, i: ~F.get(line_numbers, i - 1).eqNullSafe(number - 1),
    )
    ends = F.filter(
        line_numbers,
        lambda number, i: ~F.get(line_numbers, i + 1).eqNullSafe(number + 1),
    )
    return F.zip_with(starts, ends, _line_span)


def _with_deduplicated_text(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return keyed rows with the deduplicated text (``remainder``), ``n_chunks_removed`` and ``n_lines_removed``."""

    def build_result(remainder: Column, n_chunks: Column, n_lines: Column) -> Column:
        counts = n_chunks.alias("n_chunks_removed"), n_lines.alias("n_lines_removed")
        return F.struct(remainder.alias("remainder"), *counts)

    def meets_min_size(passage: Column) -> Column:
        return (F.octet_length(passage) >= min_bytes) & passage.rlike(
            _TWO_NONBLANK_LINES_PATTERN
        )

    def remove_duplicates(lines: Column) -> Column:
        def remove_runs(runs: Column) -> Column:
            removed = F.flatten(F.transform(runs, _line_numbers))
            retained = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
            boundaries = bind_once(_hash_lines(lines), _chunk_spans)["first"]
            chunk_starts = F.array_union(
                runs["first"], F.array_intersect(removed, boundaries)
            )
            return build_result(
                _join_lines(lines, retained), F.size(chunk_starts), F.size(removed)
            )

        return bind_once(
            F.filter(
                _to_contiguous_spans(F.col("numbers")),
                lambda run: bind_once(_extract_span_text(lines, run), meets_min_size),
            ),
            remove_runs,
        )

    rows = to_keyed_rows(docs)
    text = F.col("row.text")
    unchanged = build_result(text, F.lit(0).cast("long"), F.lit(0).cast("long"))
    result = F.when(F.col("numbers").isNull() | text.isNull(), unchanged).otherwise(
        bind_once(_split_lines(text), remove_duplicates)
    )
    return join_findings(
        rows, _find_duplicate_lines(rows.select("key", text)), "left"
    ).select("*", F.inline(F.array(result)))


def _find_duplicate_lines(texts: DataFrame) -> DataFrame:
    """Return the sorted line ``numbers`` of duplicate chunks and their extensions per ``key``, excluding first occurrences.

    Chunks are compared byte for byte, and surrounding lines by SHA-256 digest. Extensions are limited to
    the length of a chunk, since the next complete chunk is matched independently.
    """

    def extract_passages(lines: Column) -> Column:
        def extract_passage(digests: Column, span: Column) -> Column:
            def get_context(edge: Column, step: int) -> Column:
                return F.array(
                    *(
                        F.get(digests, edge + step * distance)
                        for distance in range(1, MAX_CHUNK_LINES)
                    )
                )

            with_context = span.withField(
                "above", get_context(span["first"], -1)
            ).withField("below", get_context(span["last"], 1))
            return with_context.withField("passage", _extract_span_text(lines, span))

        digests = F.transform(
            lines,
            lambda line: F.unhex(F.substring(F.sha2(line, 256), 1, 2 * _DIGEST_BYTES)),
        )
        return bind_once(
            digests,
            lambda line_digests: F.transform(
                spans, lambda span: extract_passage(line_digests, span)
            ),
        )

    def count_matching_lines(context_col: str) -> Column:
        matches = F.zip_with(
            context_col,
            f"original.{context_col}",
            lambda left, right: (left == right).eqNullSafe(True),
        )
        return (F.array_position(F.concat(matches, F.lit([False])), False) - 1).cast(
            "int"
        )

    spans = F.zip_with("firsts", "lasts", _line_span)
    with scratch_space(texts.sparkSession) as stage:
        candidate_docs = join_findings(
            texts, stage(_find_candidate_spans(texts, stage)), "inner"
        )
        candidates = stage(
            candidate_docs.select(
                "key",
                F.inline(bind_once(_split_lines(F.col("text")), extract_passages)),
            )
        )
        original = F.min(F.struct("key", "last", "above", "below")).alias("original")
        originals = candidates.groupBy("passage").agg(original)
        is_duplicate = (F.col("key") != F.col("original.key")) | (
            F.col("first") > F.col("original.last")
        )
        duplicates = salted_lookup(candidates, originals, ["passage"], "inner").filter(
            is_duplicate
        )
        extended_span = _line_span(
            F.col("first") - count_matching_lines("above"),
            F.col("last") + count_matching_lines("below"),
        )
        duplicate_lines = duplicates.select(
            "key", F.explode(_line_numbers(extended_span)).alias("number")
        )
        return staged(
            duplicate_lines.groupBy("key").agg(
                F.sort_array(F.collect_set("number")).alias("numbers")
            )
        )


def _find_candidate_spans(texts: DataFrame, stage: Stage) -> DataFrame:
    """Find spans whose hash is duplicated and matches a chunk, returning their ``firsts`` and ``lasts`` per ``key``.

    Each position is checked only at the lengths of chunks that start with the same two lines.
    """
    hashes = F.col("hashes")
    first = F.col("first")
    length = F.col("length")

    def pad_chunk_length(span: Column) -> Column:
        n_padding = span["last"] - span["first"]
        return F.concat(
            F.array(n_padding + 1), F.array_repeat(F.lit(None).cast("int"), n_padding)
        )

    def build_position(chunk_length: Column, line_number: Column) -> Column:
        prefix_hash = F.xxhash64(
            F.get(hashes, line_number), F.get(hashes, line_number + 1)
        )
        return F.struct(
            line_number.alias("first"),
            chunk_length.alias("chunk_length"),
            prefix_hash.alias("head"),
        )

    def with_lookahead(start: Column) -> Column:
        lookahead = (
            F.get(hashes, start["first"] + distance)
            for distance in range(MAX_CHUNK_LINES)
        )
        return start.withField("ahead", F.array(*lookahead))

    hashed_docs = stage(
        texts.select("key", _hash_lines(_split_lines(F.col("text"))).alias("hashes"))
    ).filter(F.size(hashes) > 1)
    positions = hashed_docs.select(
        "key",
        F.inline(
            F.transform(
                F.flatten(F.transform(_chunk_spans(hashes), pad_chunk_length)),
                build_position,
            )
        ),
    )
    prefixes = positions.groupBy("head").agg(
        F.count("*").alias("n"), F.bit_or(F.expr("1 << chunk_length")).alias("lengths")
    )
    prefix_matches = salted_lookup(
        positions, prefixes.filter("n > 1 AND lengths > 0"), ["head"], "inner"
    ).groupBy("key")
    starts = prefix_matches.agg(
        F.collect_set(F.struct("first", "chunk_length", "lengths")).alias("openings")
    )

    candidates = lookup(hashed_docs, starts, ["key"], "inner").select(
        "key", F.inline(F.transform("openings", with_lookahead))
    )
    candidates = candidates.withColumn(
        "length", F.explode(F.lit(list(range(2, MAX_CHUNK_LINES + 1))))
    )
    candidates = candidates.filter(
        "bit_get(lengths, length) = 1 AND ahead[length - 1] IS NOT NULL"
    ).select(
        "key",
        _line_span(first, first + length - 1).alias("span"),
        F.xxhash64(F.slice("ahead", 1, length)).alias("hash"),
        (length == F.col("chunk_length")).alias("is_chunk"),
    )
    candidates = stage(candidates)
    duplicate_hashes = (
        candidates.groupBy("hash")
        .agg(((F.count("*") > 1) & F.bool_or("is_chunk")).alias("recurs"))
        .filter("recurs")
    )
    matches = salted_lookup(candidates, duplicate_hashes, ["hash"], "left_semi")
    spans = F.collect_set("span")
    return matches.groupBy("key").agg(
        spans["first"].alias("firsts"), spans["last"].alias("lasts")
    )
