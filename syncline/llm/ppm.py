"""Score texts with a byte-level PPM model and a word unigram baseline.

Prediction by partial matching (Cleary and Witten, 1984) predicts a byte from the longest context in
which it has been seen. Each longer context contributes an escape probability, estimated by method C
(Moffat, 1990), and its symbols are excluded from the shorter contexts.

The context trie is stored as a table: each path is packed into an integer with the newest symbol in the lowest
bits, so a bit mask gives a node's parent. The top two levels have at most 257 * 257 counts and are sent to every
task. The subtrees below them are processed independently, and the alphabet bounds their size for any corpus.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.llm.arrays import PackedTexts, factorize, sizes_to_offsets, sum_segments
from syncline.llm.columns import select_id_and_text
from syncline.llm.parcels import PARCEL_BYTES, ParcelTable, read_lookup_results
from syncline.sources.folders import scratch_space, staged

# The alphabet is the 256 byte values plus a boundary symbol, which ends a text and pads the contexts at its start.
_BOUNDARY_SYMBOL = 256
_N_SYMBOLS = 257
_SYMBOL_BITS = 9
_TOP_LEVELS = 2

# Words and trie paths are counted together. Word keys have the sign bit set, which path keys never use.
_WORD_BIT = np.uint64(1 << 63)

_SCORE_TOTALS_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, log_counts double, score double"


def score_texts(
    docs: DataFrame, trains: Column, order: int = 4, parcel_bytes: int = PARCEL_BYTES
) -> DataFrame:
    """Train on the rows where ``trains`` is true and score all rows, after lowercasing A-Z.

    Returns ``doc_id``, ``trains`` and:

    - ``score``: the log10 probability of the text's bytes and end marker under PPM with contexts of up to
      ``order`` bytes. Divide by ``-log10(2)`` to get the code length in bits.
    - ``n_tokens``: the word count plus one end marker; ``n_known``: how many of those were seen in training;
      ``train_tokens``: the total token count of the training rows.
    - ``base_score``: the log10 probability of the tokens under add-one smoothed unigram counts, with
      one extra type for all out-of-vocabulary words. Words are identified by 63-bit hashes.

    A null or empty text has only the end marker, and a null ``trains`` is treated as false. Duplicate rows are each
    counted and scored, null ids are preserved, other columns are ignored, and empty input returns an empty result.
    Without training rows every byte has probability 1/257. A very long text is not split: it is counted and scored
    as its own parcel, using up to 40 times its size in memory.
    """
    if not _TOP_LEVELS <= order <= 6:
        raise ValueError("order must be from 2 to 6")
    rows = select_id_and_text(docs, F.coalesce(trains, F.lit(False)).alias("trains"))
    with scratch_space(docs.sparkSession) as stage:
        parcels = ParcelTable.pack(rows, stage, parcel_bytes)
        key_counts = parcels.tally(partial(_extract_training_keys, order=order))
        totals = stage(key_counts.totals())
        words = totals.filter("key < 0")
        paths = totals.filter("key >= 0")
        n_tokens, n_types = words.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
        ).first()
        word_values = words.select(
            "bucket", "key", F.col("count").cast("double").alias("value")
        )
        values = word_values.unionByName(
            _compute_log_probabilities(paths, order, max(parcels.count, 1))
        )
        scores = staged(
            parcels.with_rows(
                key_counts.answer_from(values),
                partial(_aggregate_scores, order=order),
                _SCORE_TOTALS_SCHEMA,
            )
        )
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(n_tokens + n_types + 1)
    )
    train_tokens = F.lit(n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        "trains",
        "n_tokens",
        "n_known",
        train_tokens,
        base_score.alias("base_score"),
        "score",
    )


def _extract_keys(parcel: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all token keys followed by all trie path keys, and the per-text segment sizes of both."""
    texts = PackedTexts.of(parcel["text"]).lowered()
    words, word_offsets = texts.word_hashes()
    tokens = np.insert(words, word_offsets[1:], 0) | _WORD_BIT
    symbols = np.insert(
        texts.data.astype(np.uint16), np.repeat(texts.offsets, order), _BOUNDARY_SYMBOL
    )
    n_paths = texts.lengths + 1
    run_lengths = np.column_stack([n_paths, np.full(len(n_paths), order - 1)]).ravel()
    is_path_start = np.repeat(np.tile([True, False], len(n_paths)), run_lengths)
    keys = np.zeros(len(tokens) + n_paths.sum(), np.uint64)
    keys[: len(tokens)], paths = tokens, keys[len(tokens) :]
    for offset in range(order + 1):
        paths <<= _SYMBOL_BITS
        paths |= symbols[offset : offset + len(is_path_start)][is_path_start]
    return keys, np.concatenate([np.diff(word_offsets) + 1, n_paths])


def _extract_training_keys(
    parcel: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    keys, sizes = _extract_keys(parcel, order)
    return keys, np.repeat(np.tile(parcel["trains"].to_numpy(), 2), sizes)


def _aggregate_scores(parcel: pa.Table, answers: pa.Table, order: int) -> pa.Table:
    keys, sizes = _extract_keys(parcel, order)
    values = read_lookup_results(keys, answers, np.float64)
    offsets = sizes_to_offsets(sizes)
    n_texts = len(parcel)
    counts = values[: offsets[n_texts]]
    token_offsets = offsets[: n_texts + 1]
    return pa.table(
        {
            "doc_id": parcel["doc_id"],
            "trains": parcel["trains"],
            "n_tokens": sizes[:n_texts],
            "n_known": sum_segments(counts > 0, token_offsets, np.int64),
            "log_counts": sum_segments(np.log10(counts + 1), token_offsets),
            "score": sum_segments(values, offsets)[n_texts:],
        }
    )


def _symbol_mask(n_symbols: int) -> int:
    return (1 << _SYMBOL_BITS * n_symbols) - 1


def _compute_log_probabilities(
    paths: DataFrame, order: int, n_shards: int
) -> DataFrame:
    """Compute each path's ``value``: the log10 probability of its last symbol given the preceding context."""
    bigrams = (
        paths.groupBy(F.col("key").bitwiseAND(_symbol_mask(_TOP_LEVELS)))
        .agg(F.sum("count"))
        .toArrow()
    )
    bigram_keys, bigram_counts = (column.to_numpy() for column in bigrams.columns)
    bigram_matrix = np.zeros((_N_SYMBOLS, _N_SYMBOLS))
    bigram_matrix[bigram_keys >> _SYMBOL_BITS, bigram_keys & _symbol_mask(1)] = (
        bigram_counts
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        values = _score_with_backoff(
            shard["key"].to_numpy(), shard["count"].to_numpy(), bigram_matrix, order
        )
        return pa.table(
            {"bucket": shard["bucket"], "key": shard["key"], "value": values}
        )

    subtree = F.shiftright("key", _SYMBOL_BITS).bitwiseAND(_symbol_mask(_TOP_LEVELS))
    shards = paths.withColumn(
        "shard", F.pmod(F.xxhash64(subtree), F.lit(n_shards))
    ).groupBy("shard")
    return shards.applyInArrow(score_shard, "bucket long, key long, value double")


def _score_with_backoff(
    paths: np.ndarray, counts: np.ndarray, bigram_matrix: np.ndarray, order: int
) -> np.ndarray:
    """Return each path's log10 probability, backing off to shorter contexts until one has seen its symbol.

    Every symbol seen in a context is also seen in its shorter contexts, so only the symbols of the
    previous context need to be excluded.
    """
    symbol = paths & _symbol_mask(1)
    probability = np.ones(len(paths))
    escaping = np.ones(len(paths), bool)
    longer_context = np.zeros(len(paths), int)
    longer_weight = np.zeros(len(paths))
    n_excluded = 0
    for length in range(order, -1, -1):
        node = paths & _symbol_mask(length + 1)
        if length >= _TOP_LEVELS:
            context = factorize(node >> _SYMBOL_BITS)[1]
            node = factorize(node)[1]
            count = np.bincount(node, counts)[node]
            total = np.bincount(context, counts)[context]
            # Split each node's weight evenly among its paths, so that summing the weights counts each seen symbol once.
            weight = (count > 0) / np.bincount(node)[node]
            n_seen = np.rint(np.bincount(context, weight))[context]
        else:
            context = node >> _SYMBOL_BITS
            level = (
                bigram_matrix if length else bigram_matrix.sum(axis=0, keepdims=True)
            )
            count = level[context, symbol]
            total = level.sum(axis=1)[context]
            n_seen = (level > 0).sum(axis=1)[context]
        excluded = (
            np.bincount(longer_context, longer_weight * count)
            if length
            else (bigram_matrix > 0) @ level[0]
        )
        n_candidates = n_seen - n_excluded
        denominator = total - np.rint(excluded)[longer_context] + n_candidates
        active = escaping & (n_candidates > 0)
        probability[active] *= (
            np.where(count > 0, count, n_candidates)[active] / denominator[active]
        )
        escaping &= count == 0
        longer_context = context
        longer_weight = weight
        n_excluded = n_seen
    probability[escaping] /= _N_SYMBOLS - n_excluded[escaping]
    return np.log10(probability)
