"""Sample the part of a corpus that resembles a target, using importance resampling on hashed n-grams.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A text's
weight is the log ratio of its probabilities under two bag-of-n-grams models, of the target and of the corpus.
Adding Gumbel noise and taking the top scores samples texts in proportion to that ratio, without replacement.

Corpora contain many duplicate lines, so texts are split on newlines and each distinct line is hashed and
weighted only once; its counts are multiplied by its number of occurrences. The few n-grams that span a newline
are added separately for each text. Weights are integers, so the sums exactly match those over the unsplit texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.llm.arrays import PackedTexts, slice_batches, sum_segments
from syncline.llm.columns import select_id_and_text, text_or_empty
from syncline.llm.ngram_features import NgramFeatures, unpack_buckets
from syncline.operators.keyed import salted_lookup
from syncline.sources.folders import scratch_space, staged

# Fixed-point scale: weights and scores are natural logarithms in units of 1/1000.
SCALE = 1000

_SLICE_BYTES = 1 << 20
_LINE_KEY_BYTES = 16
# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` (rounded down) of the texts with at least ``min_words`` words, using ``seed``."""

    percent: float = 5
    min_words: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be in [0, 100]")


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: NgramFeatures = NgramFeatures(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, its 1-based ``rank``.

    The score is the weight from :func:`compute_importance_weights` plus Gumbel noise that depends only on the seed
    and the id. Ties are broken by ascending id, nulls last. For the noise, a null id is hashed as an empty string.
    Duplicate rows are each counted and get consecutive ranks. Other edge cases are handled as for the weights.
    """
    with scratch_space(docs.sparkSession) as stage:
        weights = compute_importance_weights(docs, target, features)
        scored = weights.withColumns(
            {
                "score": F.col("weight") + _gumbel_noise(config.seed),
                "is_eligible": F.col("n_words") >= config.min_words,
            }
        )
        sort_keys = (
            F.desc("is_eligible"),
            F.desc("score"),
            F.asc_nulls_last("doc_id"),
            "n_features",
        )
        sorted_docs = scored.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        ranked = _add_global_rank(
            stage(sorted_docs.withColumn("place", F.monotonically_increasing_id())),
            config.percent,
        )
        return staged(ranked.select("doc_id", "n_features", "weight", "score", "rank"))


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, features: NgramFeatures = NgramFeatures()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` against the ``text`` of ``target``.

    The weight sums, over the text's features, the log ratio of their bucket's add-one smoothed probabilities in
    the target and in ``docs``, each rounded down to thousandths.

    Null and empty texts have no features and a weight of 0. A long text is processed whole, using about ten times
    its size in memory. Null ids are preserved, duplicate rows in either input are each counted, and other columns
    are ignored. Empty ``docs`` produces empty output, and an empty target is treated as the uniform distribution.
    """
    target_docs = target.select(
        F.lit(None).cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    with scratch_space(docs.sparkSession) as stage:
        lines = stage(featurize_distinct_lines(docs, features))
        doc_summaries = stage(_build_doc_summaries(docs, features))
        corpus_counts = _count_buckets(lines, doc_summaries, features)
        target_counts = _count_buckets(
            featurize_distinct_lines(target_docs, features),
            _build_doc_summaries(target_docs, features),
            features,
        )
        weight = _sum_bucket_weights(
            F.col("buckets"), _compute_bucket_weights(target_counts, corpus_counts)
        ).alias("weight")

        occurrences = doc_summaries.select("row", F.explode("lines").alias("line"))
        line_weights = salted_lookup(
            occurrences, stage(lines.select("line", weight)), ["line"], "inner"
        ).drop("line")
        partial_weights = doc_summaries.select(
            "row", "doc_id", "n_words", weight
        ).unionByName(line_weights, allowMissingColumns=True)
        doc_weights = partial_weights.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.sum("weight").alias("weight"),
        )
        n_features = sum(
            F.greatest(F.col("n_words") - n, F.lit(0))
            for n in range(features.max_words)
        )
        return staged(
            doc_weights.select(
                "doc_id", "n_words", n_features.alias("n_features"), "weight"
            )
        )


def featurize_distinct_lines(docs: DataFrame, features: NgramFeatures) -> DataFrame:
    """Return one row per distinct non-empty line: its ``line`` key, ``n_occurrences`` and packed feature ``buckets``."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            buckets = features.within(PackedTexts.of(batch["text"]))
            yield batch.drop_columns("text").append_column(
                "buckets", buckets.to_arrow()
            )

    line_counts = (
        docs.select(F.explode(_split_non_empty_lines()).alias("text"))
        .groupBy("text")
        .agg(F.count("*").alias("n_occurrences"))
    )
    keyed_lines = line_counts.select(
        _line_key(F.col("text")).alias("line"), "n_occurrences", "text"
    )
    return keyed_lines.mapInArrow(
        hash_lines, "line binary, n_occurrences long, buckets binary"
    )


def _build_doc_summaries(docs: DataFrame, features: NgramFeatures) -> DataFrame:
    """Return each document's ``row`` id, ``doc_id``, ``lines`` keys, ``n_words`` and cross-line n-gram ``buckets``."""

    def hash_cross_line_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            n_words, buckets = features.across(PackedTexts.of(batch["text"]))
            passthrough_columns = {name: batch[name] for name in ("doc_id", "lines")}
            yield pa.record_batch(
                {
                    **passthrough_columns,
                    "n_words": n_words,
                    "buckets": buckets.to_arrow(),
                }
            )

    texts = select_id_and_text(
        docs, F.transform(_split_non_empty_lines(), _line_key).alias("lines")
    )
    doc_summaries = texts.mapInArrow(
        hash_cross_line_ngrams,
        "doc_id long, lines array<binary>, n_words long, buckets binary",
    )
    return doc_summaries.withColumn("row", F.monotonically_increasing_id())


def _split_non_empty_lines() -> Column:
    return F.array_remove(F.split(text_or_empty(), "\n"), "")


def _line_key(line: Column) -> Column:
    return F.unhex(F.substring(F.sha2(line, 256), 1, 2 * _LINE_KEY_BYTES))


def _count_buckets(
    lines: DataFrame, doc_summaries: DataFrame, features: NgramFeatures
) -> np.ndarray:
    """Count the features in each bucket. Each task emits, and the driver collects, at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            buckets, offsets = unpack_buckets(PackedTexts.of(batch["buckets"]))
            np.add.at(
                counts,
                buckets,
                np.repeat(batch["n_occurrences"].to_numpy(), np.diff(offsets)),
            )
        yield pa.record_batch({"bucket": np.arange(len(counts)), "n": counts}).filter(
            counts > 0
        )

    segments = lines.select("buckets", "n_occurrences").union(
        doc_summaries.select("buckets", F.lit(1).cast("long"))
    )
    totals = (
        segments.mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
    )
    counts = np.zeros(features.n_buckets, np.int64)
    for bucket, total in totals.collect():
        counts[bucket] = total
    return counts


def _compute_bucket_weights(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's weight: the scaled log ratio of its smoothed target and corpus probabilities."""
    smoothed_target = target_counts + 1
    smoothed_corpus = corpus_counts + 1
    ratios = (
        smoothed_target
        * float(smoothed_corpus.sum())
        / (smoothed_corpus * float(smoothed_target.sum()))
    )
    return np.floor(SCALE * np.log(ratios)).astype(np.int32)


def _sum_bucket_weights(packed_buckets: Column, bucket_weights: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def sum_weights(packed: pa.Array) -> pa.Array:
        buckets, offsets = unpack_buckets(PackedTexts.of(packed))
        return pa.array(sum_segments(bucket_weights[buckets], offsets, np.int64))

    return sum_weights(packed_buckets)


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _add_global_rank(sorted_docs: DataFrame, percent: float) -> DataFrame:
    """Add ``rank`` to sampled rows from their ``place`` in sorted range partitions. Collects only partition sizes."""
    partition_id = F.shiftright("place", _POSITION_BITS)
    partition_sizes = dict(
        sorted_docs.filter("is_eligible").groupBy(partition_id).count().collect()
    )
    partition_offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )
    sample_size = Fraction(str(percent)) * sum(partition_sizes.values()) // 100
    rank = (
        F.get(F.lit(partition_offsets), partition_id.cast("int"))
        + F.col("place") % 2**_POSITION_BITS
        + 1
    )
    return sorted_docs.withColumn(
        "rank", F.when(F.col("is_eligible") & (rank <= sample_size), rank)
    )
