"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), implemented entirely in Spark SQL.

A rolling hash is computed over a text's token k-grams. The minimum of each window of consecutive hashes, the
rightmost on ties, is kept with its position as a fingerprint. Selection depends only on the window, so a passage
that spans a window gets the same fingerprint wherever it occurs, and a passage shorter than k tokens gets none.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncline.llm.columns import document_key, bind_once
from syncline.operators.keyed import salted_lookup
from syncline.sources.folders import staged

# Token patterns. Chinese and Japanese have no spaces, so each of their characters counts as a word.
WORD_PATTERN = r"[^\s\x{3040}-\x{9FFF}]++|\S"
CHAR_PATTERN = r"\S"

# Long texts are winnowed in chunks of this many tokens, keeping only the fingerprints of each chunk.
PIECE_TOKENS = 16_384

# Splitting a text takes two extra passes, which is only worthwhile if it is likely to have several chunks.
_UNCUT_BYTES_PER_TOKEN = 16
_HASH_BITS = 64
# Appending to an array copies it, so the rolling hash restarts after this many positions.
_ROLL_LENGTH = 16


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: hash every ``k`` consecutive ``token`` matches and keep one hash per sliding ``window``.

    Case and whitespace are ignored. About 2 / (window + 1) of a text's hashes are kept. The pattern must not
    match the empty string, look outside its match, or use numbered backreferences.
    """

    k: int = 5
    window: int = 8
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.k < _HASH_BITS or self.window < 1:
            raise ValueError(f"k must be in [1, {_HASH_BITS}) and window positive")

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: texts that share this many consecutive tokens share a fingerprint within them."""
        return self.k + self.window - 1


def fingerprint_texts(
    docs: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    text: str = "text",
    into: str = "fingerprint",
) -> DataFrame:
    """Add the column ``into``: the ordered fingerprints of ``text``, each a zero-based token ``position`` and ``hash``.

    A null, empty or blank text has no fingerprints. A text with fewer than k tokens gets a single fingerprint for
    all of them, and one shorter than a window gets its minimum hash. Very long texts are processed in full, in linear
    time and in chunks, using about ten times their size in memory; chunking does not change the fingerprints.
    Rows are independent, so null ids, duplicate rows and empty input need no special handling. Other columns are
    kept, except an existing ``into`` column.
    """

    def fingerprint_chunk(chunk: Column, chunk_index: Column) -> Column:
        hashes = rolling_hashes(hash_tokens(chunk, config.token), config.k)
        fingerprints = winnow(hashes, config.window, chunk_index * PIECE_TOKENS)
        # A chunk starts with the last window of the previous chunk, which has already emitted that fingerprint.
        return bind_once(
            fingerprints,
            lambda arr: F.slice(
                arr, F.when(chunk_index == 0, 1).otherwise(2), F.size(arr)
            ),
        )

    return docs.withColumn(
        into,
        F.flatten(
            F.transform(_split_with_overlap(F.col(text), config), fingerprint_chunk)
        ),
    )


def fingerprint_similarity(fingerprints: Column, other: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprint arrays, or 1 if both are empty."""
    n_shared, n_union = (
        F.size(set_op(fingerprints["hash"], other["hash"]))
        for set_op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(n_shared, n_union), F.lit(1.0))


def find_fingerprint_sources(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return one row per fingerprint that also occurs in an earlier document.

    The columns are ``doc_id``, ``position``, ``source_id`` and ``source_position``. Every passage of
    :attr:`WinnowingConfig.guarantee` tokens that occurs in an earlier document contains such a fingerprint. The source
    is the fingerprint's first occurrence in the corpus, so a passage in a million documents gives a million rows, not
    one per pair. Documents are ordered by id, nulls first. Rows with the same id and text count as one document.
    """
    return _match_to_first_occurrence(docs, config).selectExpr(
        "key.doc_id",
        "position",
        "source.key.doc_id AS source_id",
        "source.position AS source_position",
    )


def find_passage_sources(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Merge the matches from :func:`find_fingerprint_sources` into passages.

    The columns are ``doc_id``, ``start``, ``end``, ``source_id`` and ``source_start``. Fingerprints are merged if they
    have the same source and offset and are at most a window apart, as in a copied passage. Positions are in tokens,
    and ``end`` is exclusive. A passage from a single source is recovered except for less than a window at either end.
    Fingerprints there depend on the surrounding text, and may form a short passage from another earlier copy. The few
    tokens between two fingerprints are not compared, so a word replaced there is not detected. Edge cases are handled
    as in :func:`find_fingerprint_sources`.
    """
    position = F.col("position")
    alignment_keys = ["key", "source_key", "shift"]
    aligned = _match_to_first_occurrence(docs, config).select(
        "key",
        "position",
        F.col("source.key").alias("source_key"),
        (F.col("source.position") - position).alias("shift"),
    )
    window_spec = Window.partitionBy(*alignment_keys).orderBy("position")
    with_gaps = aligned.withColumn(
        "after_gap", position - F.lag("position").over(window_spec) > config.window
    )
    passages = with_gaps.withColumn(
        "passage", F.count_if("after_gap").over(window_spec)
    ).groupBy(*alignment_keys, "passage")
    spans = passages.agg(
        F.min(position).alias("start"), (F.max(position) + config.k).alias("end")
    )
    return spans.selectExpr(
        "key.doc_id",
        "start",
        "`end`",
        "source_key.doc_id AS source_id",
        "start + shift AS source_start",
    )


def hash_tokens(text: Column, token_pattern: str) -> Column:
    """Return the 64-bit hash of each lowercased token in a text. A null text gives an empty array."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(token_pattern), 0)
    return F.transform(tokens, lambda token: F.xxhash64(F.lower(token)))


def rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Return the cyclic polynomial hash of each k-gram of token hashes, or of all of them if fewer than ``k``.

    Each hash is derived from the previous one in constant time: rotate it, remove the oldest token and add the next.
    """

    def hash_kgrams(tokens: Column) -> Column:
        last_start = F.greatest(F.size(tokens) - k, F.lit(0))

        def add_token(acc: Column, index: Column) -> Column:
            return _rotate_left(acc, 1).bitwiseXOR(tokens[index])

        def roll(hashes: Column, oldest_index: Column) -> Column:
            next_hash = add_token(
                F.element_at(hashes, -1), oldest_index + k
            ).bitwiseXOR(_rotate_left(tokens[oldest_index], k))
            return F.concat(hashes, F.array(next_hash))

        def hash_segment(start: Column) -> Column:
            initial = F.aggregate(
                _index_range(start, F.least(start + k, F.size(tokens))),
                F.lit(0).cast("long"),
                add_token,
            )
            return F.aggregate(
                _index_range(start, F.least(start + _ROLL_LENGTH - 1, last_start)),
                F.array(initial),
                roll,
            )

        segments = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_ROLL_LENGTH)), hash_segment
        )
        return F.when(F.size(tokens) > 0, F.flatten(segments)).otherwise(tokens)

    return bind_once(token_hashes, hash_kgrams)


def winnow(hashes: Column, window: int, offset: Column | int = 0) -> Column:
    """Return the ``position``, counted from ``offset``, and ``hash`` of each window's rightmost minimum, deduplicated.

    An array shorter than ``window`` is treated as a single window.
    """

    def select_fingerprints(values: Column) -> Column:
        def argmin(left: Column, right: Column) -> Column:
            return F.when(values[right] <= values[left], right).otherwise(left)

        def sliding_argmin(width: int) -> Column:
            """Find the index of each window's minimum by recursively comparing the minima of its two halves."""
            if width == 1:
                return _index_range(F.lit(0), F.size(values))
            shift = width // 2

            def merge_halves(halves: Column) -> Column:
                n_windows = F.greatest(F.size(halves) - shift, F.lit(1))
                return F.zip_with(
                    F.slice(halves, 1, n_windows),
                    F.slice(halves, -n_windows, n_windows),
                    argmin,
                )

            return bind_once(sliding_argmin(width - shift), merge_halves)

        min_indices = F.array_distinct(sliding_argmin(window))
        return F.transform(
            min_indices,
            lambda i: F.struct((offset + i).alias("position"), values[i].alias("hash")),
        )

    return bind_once(hashes, select_fingerprints)


def _split_with_overlap(text: Column, config: WinnowingConfig) -> Column:
    """Split a text into chunks that start every :data:`PIECE_TOKENS` tokens and overlap by one window."""
    next_token = f"(?:(?s:.*?)(?:{config.token}))"
    chunk_pattern = rf"\G(?=({next_token}{{1,{PIECE_TOKENS + config.guarantee}}}+)){next_token}{{1,{PIECE_TOKENS}}}+"
    is_long = F.octet_length(text) > _UNCUT_BYTES_PER_TOKEN * PIECE_TOKENS
    return F.when(
        is_long, F.regexp_extract_all(text, F.lit(chunk_pattern), 1)
    ).otherwise(F.array(text))


def _match_to_first_occurrence(docs: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return ``key`` and ``position`` for each fingerprint whose first occurrence (``source``) is in another document."""
    fingerprinted = fingerprint_texts(
        docs.select(document_key().alias("key"), "text"), config
    )
    fingerprints = staged(
        fingerprinted.select("key", F.inline_outer("fingerprint"))
        .filter("hash IS NOT NULL")
        .distinct()
    )
    sources = fingerprints.groupBy("hash").agg(
        F.min(F.struct("key", "position")).alias("source"), F.count("*").alias("n")
    )
    return salted_lookup(
        fingerprints, sources.filter("n > 1"), ["hash"], "inner"
    ).filter("key != source.key")


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(
        F.shiftrightunsigned(value, _HASH_BITS - bits)
    )


def _index_range(start: Column, stop: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )
