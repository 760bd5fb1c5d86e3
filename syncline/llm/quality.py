"""Quality rules: two fixed thresholds, then robust outlier detection within each language and source.

Implemented entirely in Spark SQL. Texts are scanned once; the estimates are fitted on their statistics.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.llm.columns import document_key, to_keyed_rows, bind_once, text_or_empty
from syncline.llm.findings import join_findings
from syncline.llm.mcd import (
    chi_squared_quantile,
    fit_mcd,
    shrink_estimates,
    squared_mahalanobis_distance,
)
from syncline.operators.keyed import lookup, salted_lookup
from syncline.sources.folders import scratch_space, staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Lowercase letters and spaces dominate most texts, so strip them once before counting symbols, capitals and non-letters.
_PLAIN_TEXT_PATTERN = "[a-z ]+"
_REPEATED_WORD_HASH = 0

# Feature expressions, each mapped to its minimum standard deviation within a group. The square root and log
# transforms stabilize the variance of the counts.
_FEATURE_MIN_DEVIATIONS = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.03,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "n_stutters / n_words": 0.04,
    "n_repeat_words / n_words": 0.1,
    "n_dup_lines / n_lines": 0.1,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated windows. Otherwise it is rejected if its tail probability under a normal distribution fitted
    to its group is below ``false_alarm_rate``. Short texts have noisier statistics, so a text of ``noisy_words``
    words is allowed twice the variance. Each (language, source) estimate is shrunk towards the language estimate,
    which is in turn shrunk towards the corpus estimate. A group of ``half_weight_texts`` texts is shrunk halfway.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_alarm_rate: float = 1e-5
    noisy_words: int = 50
    half_weight_texts: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``distance``.

    ``distance`` is the squared Mahalanobis distance from the minimum-covariance-determinant estimate
    of all texts with the same ``lang`` and ``source`` that pass the base checks. It is null for texts that fail them.

    Null and empty texts have no words and fail. A null language or source forms its own group, and null ids
    are preserved. Long texts are processed whole, using about 200 bytes of memory per word. A text exactly at a
    threshold is kept. Duplicate rows are each counted and get the same verdict. Other columns are ignored,
    and empty input produces empty output.
    """
    return _compute_verdicts(docs, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    rejected_keys = (
        _compute_verdicts(docs, rules).filter(~F.col("kept")).select("key").distinct()
    )
    return join_findings(to_keyed_rows(docs), rejected_keys, "left_anti").select(
        "row.*"
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    n_features = len(_FEATURE_MIN_DEVIATIONS)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    feature_vector = F.when(
        ~F.col("base_failed"), F.array(*map(F.expr, _FEATURE_MIN_DEVIATIONS))
    )
    group_keys = [
        F.to_json(F.array("lang", "source")),
        F.to_json(F.array("lang")),
        F.lit("[]"),
    ]
    with scratch_space(docs.sparkSession) as stage:
        stats = _compute_text_stats(docs).withColumn(
            "base_failed", (n_words < max(rules.min_words, 1)) | too_repetitive
        )
        featurized = stage(stats).withColumn("point", feature_vector)
        points = featurized.filter(~F.col("base_failed")).select(
            "point", F.explode(F.array(*group_keys)).alias("group")
        )
        estimates = fit_mcd(points, list(_FEATURE_MIN_DEVIATIONS.values()), stage)

        group_levels = featurized.select(
            group_keys[0].alias("own"),
            F.posexplode(F.array(*group_keys)).alias("breadth", "group"),
        )
        estimate = F.struct("breadth", "n_points", "center", "covariance")
        broadest_first = F.sort_array(F.collect_list(estimate), asc=False).alias(
            "estimates"
        )
        estimates_by_group = (
            lookup(group_levels.distinct(), estimates, ["group"], "inner")
            .groupBy("own")
            .agg(broadest_first)
        )
        shrunk_estimates = stage(
            shrink_estimates(estimates_by_group, n_features, rules.half_weight_texts)
        )
        with_estimates = salted_lookup(
            featurized.withColumn("own", group_keys[0]), shrunk_estimates, ["own"]
        )
        scored = with_estimates.withColumn(
            "distance",
            squared_mahalanobis_distance(n_features)
            * n_words
            / (n_words + rules.noisy_words),
        )
        is_inlier = F.col("distance") <= chi_squared_quantile(
            1 - rules.false_alarm_rate, n_features
        )
        is_kept = (~F.col("base_failed") & is_inlier).alias("kept")
        return staged(
            scored.select("key", *COUNT_COLUMNS, "base_failed", is_kept, "distance")
        )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, ``lang``, ``source`` and the counts used to compute its features."""
    tokenized = docs.select(
        document_key().alias("key"),
        *(F.col(name).cast("string") for name in ("lang", "source")),
        F.regexp_replace(text_or_empty(), _PLAIN_TEXT_PATTERN, "").alias("marks"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("marks", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), F.col("pairs")),
        "n_capitals": F.length(F.regexp_replace("marks", r"\P{Lu}+", "")),
        "n_non_letters": F.length(F.regexp_replace("marks", r"[\p{L}\s\p{M}]+", "")),
        "n_stutters": F.size("pairs")
        - F.size(F.array_remove("pairs", _REPEATED_WORD_HASH)),
        "n_lines": F.size("lines"),
    }
    with_pairs = tokenized.withColumn(
        "pairs", _map_offset_pairs(F.col("words"), 1, _hash_word_pair)
    )
    return with_pairs.select(
        "key",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _map_offset_pairs(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair ``(items[i], items[i + offset])``."""
    n_pairs = F.greatest(F.size(items) - offset, F.lit(0))
    return F.zip_with(
        F.slice(items, 1, n_pairs), F.slice(items, offset + 1, n_pairs), combine
    )


def _hash_word_pair(word: Column, next_word: Column) -> Column:
    """Hash a word pair to an odd value, or return the sentinel ``_REPEATED_WORD_HASH`` if the words are equal."""
    return F.when(word == next_word, _REPEATED_WORD_HASH).otherwise(
        F.xxhash64(word, next_word).bitwiseOR(1)
    )


def _count_repeated_words(words: Column, pair_hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    If a window repeats, so does every half window in it. Full windows are therefore hashed only in texts with at
    least that many duplicate half-window hashes, and compared only in texts with a duplicate full-window hash.
    """
    half_window = REPEAT_WINDOW // 2

    def merge_adjacent_hashes(hashes: Column, width: int) -> Column:
        return _map_offset_pairs(
            hashes, width, lambda left, right: F.xxhash64(left, right)
        )

    def count_duplicates(hashes: Column) -> Column:
        return F.size(hashes) - F.size(F.array_distinct(hashes))

    def build_window(window_hash: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(
            window_hash.alias("hash"), phrase.alias("phrase"), start.alias("start")
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return window["phrase"].isin(
                F.get(sorted_windows, index - 1)["phrase"],
                F.get(sorted_windows, index + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        strides = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(strides, F.lit(0), lambda acc, stride: acc + stride)

    def count_from_window_hashes(hashes: Column) -> Column:
        starts = bind_once(
            F.sort_array(F.transform(hashes, build_window)), find_repeated_starts
        )
        return F.when(
            count_duplicates(hashes) > 0, bind_once(starts, count_covered_words)
        ).otherwise(0)

    def prefilter_and_count(half_hashes: Column) -> Column:
        return F.when(
            count_duplicates(half_hashes) > half_window,
            bind_once(
                merge_adjacent_hashes(half_hashes, half_window),
                count_from_window_hashes,
            ),
        ).otherwise(0)

    return bind_once(merge_adjacent_hashes(pair_hashes, 2), prefilter_and_count)
