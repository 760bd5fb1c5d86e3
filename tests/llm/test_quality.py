"""Tests for quality rules. Counts are checked against brute force, estimates against NumPy, predictions against labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from syncline.llm.mcd import MAX_STEPS, fit_mcd
from syncline.llm.quality import COUNT_COLUMNS, evaluate_quality, drop_low_quality
from syncline.llm.queries import quality_report, read_corpus_table
from syncline.sources.folders import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def reference_quality_metrics(doc_id, text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_and_fixed_thresholds_match_reference(spark):
    rng = random.Random(1)
    phrase = " ".join(f"p{n}" for n in range(9))
    filler = [f"r{n}" for n in range(42)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \n<#|>",
        " ".join(filler[:19]),
        " ".join(filler[:20]),
    ]
    texts += [" ".join([phrase, *filler[:n], phrase]) for n in (41, 42)] + [
        random_text(rng, 2000) + f" {phrase}" * 3
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(20)]
    rows = [*enumerate(texts), (None, texts[11]), (12, texts[12])]
    docs = make_documents_df(
        spark, rows, lang=[None] * len(rows), source=[None] * len(rows)
    )
    result = evaluate_quality(
        with_conflicting_columns(docs, "words", "group", "kept", "key")
    )
    assert collect_sorted_rows(
        result, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(reference_quality_metrics(*row) for row in rows)
    assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_detects_outliers_per_source_with_language_fallback_for_small_sources(spark):
    rng = random.Random(2)
    sources = ["news"] * 600 + ["tables"] * 110 + ["news", "tables", "tiny", "tiny"]
    is_table = [False] * 600 + [True] * 110 + [True, False, True, False]
    rows = [
        (n, " | ".join(words(rng, 80)) if table else random_text(rng, 6))
        for n, table in enumerate(is_table)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows, lang=["en"] * len(rows), source=sources),
        "row",
        "key",
    )
    filtered_docs = drop_low_quality(docs)
    assert filtered_docs.columns == docs.columns
    assert set(range(len(rows))) - {
        doc_id for (doc_id,) in collect_sorted_rows(filtered_docs, "doc_id")
    } == {710, 711, 712}


def test_scores_are_stable_when_source_size_changes_by_one(spark):
    rng = random.Random(4)
    tables = [" | ".join(words(rng, 80)) for _ in range(100)]
    sources = {
        "news": [random_text(rng, 6) for _ in range(1200)],
        **{str(n): tables[:n] for n in (40, 41, 99, 100)},
    }
    names, texts = zip(
        *(
            (name, text)
            for name, source_texts in sources.items()
            for text in source_texts
        ),
        strict=True,
    )
    result = evaluate_quality(
        make_documents_df(
            spark, list(enumerate(texts)), lang=["en"] * len(texts), source=names
        )
    ).collect()
    median_distance = {
        name: np.median([row.distance for row in result if names[row.doc_id] == name])
        for name in sources
    }
    assert all(row.kept for row in result if names[row.doc_id] in ("99", "100"))
    assert median_distance["99"] == pytest.approx(median_distance["100"], rel=0.1)
    assert median_distance["40"] == pytest.approx(median_distance["41"], rel=0.1)


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(3)
    center = np.array([1.0, -2.0, 0.5])
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 2.0, -0.5], [0.0, -0.5, 1.0]])
    points = np.concatenate(
        [rng.multivariate_normal(center, covariance, 8000), rng.normal(9, 1, (2000, 3))]
    )
    groups = ["clean"] * 8000 + ["dirty"] * len(points)
    points_df = spark.createDataFrame(
        pa.table(
            {"group": groups, "point": [*points[:8000].tolist(), *points.tolist()]}
        )
    )
    fitted = {
        row.group: row for row in fit_mcd(points_df, [1e-3] * 3, staged).collect()
    }
    assert np.linalg.inv(
        np.reshape(fitted["clean"].precision, (3, 3))
    ) == pytest.approx(covariance, abs=0.15)

    offsets = points - fitted["dirty"].center
    precision = np.reshape(fitted["dirty"].precision, (3, 3))
    nearest = np.argsort(np.einsum("ni,ij,nj->n", offsets, precision, offsets))[:7500]
    assert nearest.max() < 8000
    assert fitted["dirty"].center == pytest.approx(
        points[nearest].mean(axis=0), abs=0.01
    )


def test_mcd_converges_independently_per_group(spark):
    rng, iterations = np.random.default_rng(5), []

    def stage_and_record(estimates):
        iterations.append(staged(estimates))
        return iterations[-1]

    groups = ["large"] * 2000 + [f"small {n}" for n in range(60) for _ in range(3 + n)]
    points_df = spark.createDataFrame(
        pa.table(
            {"group": groups, "point": rng.standard_t(3, (len(groups), 3)).tolist()}
        )
    )
    fits_by_group = {
        row.group: row
        for row in fit_mcd(points_df, [0.1] * 3, stage_and_record).collect()
    }
    (single_group_fit,) = fit_mcd(
        points_df.filter("group = 'large'"), [0.1] * 3, staged
    ).collect()
    assert fits_by_group.keys() == set(groups)
    assert fits_by_group["large"].covariance == pytest.approx(
        single_group_fit.covariance, abs=1e-9
    )
    assert (
        len(iterations) < MAX_STEPS / 2
        and iterations[-1].count() < iterations[0].count() / 4
    )


def test_predictions_match_held_out_labels(spark, sample_dir):
    labelled = quality_report(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    counts = Counter(
        collect_sorted_rows(labelled.filter("NOT base_failed"), "quality", "kept")
    )
    assert counts.keys() == {(1, True), (0, False)}


def test_empty_input(spark):
    assert (
        evaluate_quality(make_documents_df(spark, [], lang=[], source=[])).count() == 0
    )
