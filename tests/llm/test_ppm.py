"""Tests for language model scores, checked against naive reference models."""

import random
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from syncline.llm.ppm import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

END_SYMBOL = 256


def get_context_symbol_pairs(text, order):
    symbols = [END_SYMBOL] * order + list((text or "").encode().lower()) + [END_SYMBOL]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def train(texts, order):
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in texts for pair in get_context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1
    return trie


def reference_probability(trie, context, symbol):
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            candidate: n
            for candidate, n in trie[context[start:]].items()
            if candidate not in excluded
        }
        if counts:
            probability *= counts.get(symbol, len(counts)) / (
                sum(counts.values()) + len(counts)
            )
        if symbol in counts:
            return probability
        excluded |= set(counts)
    return probability / (257 - len(excluded))


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_reference_probabilities_sum_to_one():
    trie = train(["abracadabra", "cadabra bra"], 3)
    for context in (tuple(b"abr"), tuple(b"xxa"), (END_SYMBOL,) * 3):
        assert sum(
            reference_probability(trie, context, symbol) for symbol in range(257)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4, 6])
def test_scores_match_reference_models(spark, order):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 3) for _ in range(30)),
        random_text(rng, 300),
        "Quite NEW words?",
        "Quite NEW, É",
    ]
    rows = [*enumerate(texts), (None, "no id"), (8, texts[8])]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    trie = train(training_texts, order)
    counts = Counter(token for text in training_texts for token in tokens(text))
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "trains", "score", "key"
    )
    scores = score_texts(
        docs, F.col("doc_id") % 3 != 0, order, parcel_bytes=2000
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        text = dict(rows)[row.doc_id]
        frequencies = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(
                log10((n + 1) / (counts.total() + len(counts) + 1)) for n in frequencies
            )
        )
        assert row.score == pytest.approx(
            sum(
                log10(reference_probability(trie, *pair))
                for pair in get_context_symbol_pairs(text, order)
            ),
            1e-10,
        )


def test_distribution_is_uniform_without_training_rows(spark):
    (row,) = score_texts(
        make_documents_df(spark, [(1, "ab c")]), F.lit(False)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-5 * log10(257))


def test_empty_input(spark):
    assert score_texts(make_documents_df(spark, []), F.lit(True)).count() == 0
