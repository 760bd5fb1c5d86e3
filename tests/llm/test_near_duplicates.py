"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syncline.llm import near_duplicates
from syncline.llm.near_duplicates import drop_near_duplicates, similarity_classes
from syncline.llm.shingles import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_near_duplicates(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= 75 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = [i]
        for node in component:
            component += set(neighbors[node]) - set(component)
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(neighbors[i])


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = words(rng, 1)[0]
    return " ".join(edited)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    chain_words = words(rng, 200)
    threshold_words = words(rng, 8)
    long_doc_words = words(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords ",
        "É b",
        "é b",
        " ".join(threshold_words),
        " ".join(threshold_words[:7]),
    ]
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 140, 6)] + [
        apply_random_edits(rng, long_doc_words, 90),
        " ".join(long_doc_words),
    ]
    for size in (12, 36, 70, 135):
        original = words(rng, size)
        texts += [
            apply_random_edits(
                rng, original[: size - rng.randrange(6)], rng.randrange(5)
            )
            for _ in range(35)
        ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text under a used id"),
        (None, texts[9]),
        (None, "nameless"),
    ]


def test_clusters_match_reference_with_default_config(spark, corpus):
    docs = with_conflicting_columns(
        make_documents_df(spark, corpus), "digest", "node", "component_id"
    )
    assert collect_sorted_rows(similarity_classes(docs)) == sort_rows(
        row[:3] for row in reference_near_duplicates(corpus)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_match_reference_with_small_blocks_and_low_class_limits(
    spark, corpus, count_links
):
    config = SimilarityConfig(class_limits=(2, 12))
    result = similarity_classes(
        make_documents_df(spark, corpus), config, count_links, 1500, parcel_bytes=9000
    )
    assert collect_sorted_rows(result) == sort_rows(
        row[: 3 + count_links] for row in reference_near_duplicates(corpus)
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of texts sent for comparison in each round."""
    counts = []
    compare_tiles = near_duplicates._compare_tiles

    def compare_tiles_spy(nodes, tiles, **kwargs):
        counts.append(tiles.count())
        return compare_tiles(nodes, tiles, **kwargs)

    monkeypatch.setattr(near_duplicates, "_compare_tiles", compare_tiles_spy)
    return counts


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_texts_sharing_only_a_template_skip_pairwise_comparison(
    spark, seats, with_bare_template
):
    template = words(random.Random(8), 100)
    rows = [
        (n, " ".join([*template, *(f"own{n}x{k}" for k in range(22))]))
        for n in range(1, 2001)
    ]
    rows += [(0, " ".join(template))] * with_bare_template
    result = collect_sorted_rows(
        similarity_classes(make_documents_df(spark, rows), block_shingles=20_000),
        "doc_id",
        "component_id",
    )
    assert result == sort_rows((n, 0 if with_bare_template else n) for n, _ in rows)
    assert sum(seats) <= 1.1 * len(rows) * with_bare_template


def test_large_cluster_avoids_all_pairs_block_comparison(spark, seats):
    original = words(random.Random(6), 80)
    rows = [(n, " ".join([*original, str(n)])) for n in range(3000)]
    result = similarity_classes(make_documents_df(spark, rows), block_shingles=18_000)
    assert set(collect_sorted_rows(result, "component_id")) == {(0,)}
    assert sum(seats) < 2 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(random.Random(7), 50))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, None),
        (8, ""),
        (9, "other"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "key", "row", "n_shingles"
    )
    deduplicated = drop_near_duplicates(docs)
    assert (deduplicated.columns, collect_sorted_rows(deduplicated, "doc_id")) == (
        docs.columns,
        [(2,), (7,), (8,), (9,)],
    )


def test_empty_input(spark):
    assert similarity_classes(make_documents_df(spark, [])).count() == 0


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.sampled_from([0.3, 0.5, 0.75, 0.9, 1.0]),
    st.integers(0, 2**32),
)
def test_sets_at_the_threshold_share_a_signature(n_common, threshold, seed):
    rng = np.random.default_rng(seed)
    config = SimilarityConfig(threshold=threshold, class_limits=(2, 4))
    n_union = int(n_common / config.ratio)
    shingles = np.sort(rng.integers(0, 2**64, n_union, np.uint64))
    membership = rng.permutation(
        np.where(
            np.arange(n_union) < n_common, 0, 1 + (rng.random(n_union) < rng.random())
        )
    )
    frequencies = rng.integers(2, 5) + rng.integers(0, 2, n_union) + (membership == 0)
    smaller, larger = sorted((membership != 1, membership != 2), key=np.sum)
    indexed = set(
        config.signatures(shingles[smaller], frequencies[smaller], indexed=True)
    )
    assert indexed & set(config.signatures(shingles[larger], frequencies[larger]))
    assert indexed <= set(config.signatures(shingles[smaller], frequencies[smaller]))
