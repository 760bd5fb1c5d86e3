"""Classify URLs by rules, falling back to two character n-gram models trained on the labelled URLs.

One Markov model is trained on the allowed URLs and one on the blocked. Each interpolates contexts of every
length up to its order with Witten-Bell smoothing, so it relies on long contexts only where they are frequent.
The models are DataFrames that are joined, never collected to the driver. A URL's score is the difference of its
two per-character log-likelihoods, and Platt scaling converts that to a probability.

The models are more confident on hosts seen in training than on unseen ones. The holdout set therefore includes
both entire hosts and individual URLs of the remaining hosts, and seen and unseen hosts are calibrated separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncline.llm.columns import bind_once
from syncline.operators.keyed import lookup, flag_matches, salted_lookup
from syncline.sources.folders import scratch_space, staged

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# One in this many hosts, and one in this many remaining URLs, is held out of training for score calibration.
CALIBRATION_STRIDE = 5

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
# The models operate on UTF-8, in which this byte never occurs. It pads the start of a URL and marks its end.
_BOUNDARY_BYTE = b"\xff"
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"verdict must be one of {', '.join(VERDICTS)}")
        if not set(self.host).isdisjoint(ascii_uppercase):
            raise ValueError(
                f"hosts are compared in lower case, so {self.host} would fit no URL"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_blocked: Column | None = None,
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``, ``p_block`` and ``held_out``.

    The longest matching rule takes precedence, with ties going to the first. Otherwise the ``is_blocked`` label
    applies if it is not null. The models train on both, and any other URL is blocked if ``p_block`` exceeds
    ``block_threshold``. Rules match on host and path; the models use everything after ``://``, including the query
    string and fragment, and a positive ``score`` favours allowing. Rules compile to a single expression, which
    scales to a few hundred of them; join a longer list to the pages and pass it as the label.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated. Unless both
    verdicts occur in the training set and in a URL's holdout group (seen or unseen host), its ``p_block`` is null
    and the models do not block it; nor do they at exactly ``block_threshold``. Null ids are passed through,
    duplicate rows each count, other columns are ignored, and empty input gives empty output.
    """
    host, path, suffix = (
        F.coalesce(F.regexp_extract("url", _URL_PARTS_PATTERN, n), F.lit(""))
        for n in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    label = (
        F.lit(None)
        if is_blocked is None
        else F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW)
    )
    address = F.concat(host, path, suffix).alias("address")
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), address, label.alias("label")
    )
    key = F.unhex(F.md5("address"))
    verdict = F.col("verdict")
    with scratch_space(pages.sparkSession) as stage:
        with_rules = parsed.select(
            "*", key.alias("key"), F.inline(F.array(_longest_matching_rule(rules)))
        ).drop("label")
        urls = _assign_holdout(stage(with_rules))
        train_label = F.when(~F.col("held_out"), verdict)
        addresses = stage(
            urls.groupBy("key", "address").agg(
                *(F.count_if(train_label == v).alias(v) for v in VERDICTS)
            )
        )
        ngrams = addresses.withColumn("gram", _explode_ngrams(order))
        counts = stage(
            ngrams.groupBy("gram").agg(*(F.sum(v).alias(v) for v in VERDICTS))
        )
        ngram_scores = salted_lookup(
            ngrams.select("key", "gram"),
            stage(_compute_log_ratios(counts, order)),
            ["gram"],
            "inner",
        )
        known_hosts = stage(
            urls.filter(train_label.isNotNull()).select("host").distinct()
        )
        flagged = flag_matches(
            urls, known_hosts, ["host"], "has_known_host", probe=urls
        )
        scores = ngram_scores.groupBy("key").agg(F.avg("log_ratio").alias("score"))
        scored = staged(salted_lookup(flagged, scores, ["key"], probe=urls))
    calibrated = scored.withColumn("p_block", _calibrate_scores(scored))
    model_verdict = F.when(F.col("p_block") > block_threshold, BLOCK).otherwise(ALLOW)
    classified = calibrated.withColumn("verdict", F.coalesce(verdict, model_verdict))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "p_block", "held_out"
    )


def _assign_holdout(urls: DataFrame) -> DataFrame:
    """Add ``held_out``. The host with the most labelled URLs is exempt from host-level holdout, as it may be the only one."""
    host_counts = urls.filter(F.col("verdict").isNotNull()).groupBy("host").count()
    top_hosts = [
        row.host for row in host_counts.orderBy(F.desc("count"), "host").take(1)
    ]
    is_url_sampled, is_host_sampled = (
        F.pmod(F.xxhash64(name), F.lit(CALIBRATION_STRIDE)) == 0
        for name in ("key", "host")
    )
    return urls.withColumn(
        "held_out", is_url_sampled | (is_host_sampled & ~F.col("host").isin(top_hosts))
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, falling back to ``label`` if no rule matches."""

    def build_decision(rule: str | None, verdict: str | Column) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"),
            F.lit(verdict).cast("string").alias("verdict"),
        )

    def matches(rule: UrlRule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    candidates = (
        F.when(matches(rule), build_decision(rule.host + rule.path, rule.verdict))
        for rule in longest_first
    )
    return F.coalesce(*candidates, build_decision(None, F.col("label")))


def _explode_ngrams(order: int) -> Column:
    """Explode ``address`` into n-grams: each byte, and the end marker, with the ``order`` preceding bytes."""

    def extract_ngrams(padded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(padded) - order)
        return F.transform(starts, lambda start: F.substring(padded, start, order + 1))

    padded = F.concat(
        F.lit(_BOUNDARY_BYTE * order),
        F.col("address").cast("binary"),
        F.lit(_BOUNDARY_BYTE),
    )
    return F.explode(bind_once(padded, extract_ngrams))


def _compute_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute ``log_ratio`` per ``gram``: the log-likelihood ratio of its last byte, allowed versus blocked."""
    length = F.col("length")
    suffixes = counts.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    suffixes = suffixes.withColumn(
        "tail", F.substring("gram", order + 1 - length, length + 1)
    )
    suffix_counts = suffixes.groupBy("tail", "length").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )

    # A context has at most 256 continuations. The more distinct ones it has, the higher its backoff weight.
    context_window = Window.partitionBy(F.substring("tail", 1, length))

    def smoothing_terms(verdict: str) -> Column:
        n_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + n_distinct
        discounted = F.try_divide(F.col(verdict), denominator)
        backoff = F.try_divide(n_distinct, denominator)
        return F.struct(
            F.coalesce(discounted, F.lit(0.0)).alias("own"),
            F.coalesce(backoff, F.lit(1.0)).alias("left"),
        )

    def log_probability(verdict: str) -> Column:
        terms = F.col("levels")[verdict]
        return F.log(
            F.aggregate(
                terms,
                F.lit(1 / 256),
                lambda acc, term: term["own"] + term["left"] * acc,
            )
        )

    levels = suffix_counts.select(
        "tail",
        F.struct("length", *(smoothing_terms(v).alias(v) for v in VERDICTS)).alias(
            "level"
        ),
    )
    backoff_chains = lookup(
        suffixes.select("gram", "tail"), levels, ["tail"], "inner"
    ).groupBy("gram")
    backoff_chains = backoff_chains.agg(
        F.sort_array(F.collect_list("level")).alias("levels")
    )
    return backoff_chains.select(
        "gram", (log_probability(ALLOW) - log_probability(BLOCK)).alias("log_ratio")
    )


def _calibrate_scores(scored: DataFrame) -> Column:
    """Return the block probability given ``score``, fitted on a histogram of the held-out URLs' verdicts.

    Scores grow only logarithmically with the counts, so there are at most about ten thousand bins.
    """
    score_bin = F.when(F.col("held_out"), F.round("score", 2)).alias("bin")
    counts = (F.count_if(F.col("verdict") == verdict) for verdict in VERDICTS)
    bins = (
        scored.groupBy("has_known_host", score_bin)
        .agg(*counts)
        .orderBy("has_known_host", "bin")
    )
    histogram = np.array(bins.collect(), float).reshape(-1, 4)
    is_training = np.isnan(histogram[:, 1])
    probability = F.lit(None).cast("double")
    for has_known_host in (False, True):
        held_out = histogram[~is_training & (histogram[:, 0] == has_known_host), 1:]
        if (
            histogram[is_training, 2:].sum(axis=0).all()
            and held_out[:, 1:].sum(axis=0).all()
        ):
            slope, intercept = _fit_platt(*held_out.T)
            fitted = 1 / (1 + F.exp(-(slope * F.col("score") + intercept)))
            probability = F.when(
                F.col("has_known_host") == has_known_host, fitted
            ).otherwise(probability)
    return probability


def _fit_platt(
    scores: np.ndarray, n_allowed: np.ndarray, n_blocked: np.ndarray
) -> list[float]:
    """Fit a logistic regression with damped Newton steps. Platt's smoothed targets keep the slope finite."""
    targets = n_blocked * (n_blocked.sum() + 1) / (n_blocked.sum() + 2) + n_allowed / (
        n_allowed.sum() + 2
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    bin_counts = n_allowed + n_blocked
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            bin_counts * predicted * (1 - predicted)
        ) @ design + 1e-6 * np.eye(2)
        weights += (
            np.linalg.solve(hessian, design.T @ (targets - bin_counts * predicted)) / 2
        )
    return weights.tolist()
