"""Test importance resampling over deduplicated lines against a whole-document reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syncline.llm.arrays import PackedTexts
from syncline.llm.ngram_features import NgramFeatures, unpack_buckets
from syncline.llm.resampling import SamplingConfig, featurize_distinct_lines, resample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    "a",
    "Bc",
    "7",
    "É",
    "😀",
    "x" * 47,
    "y" * 130,
    " ",
    ", ",
    "_",
    "\n",
    "\n\n",
    "\r\n",
    "\x00",
]


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams_to_buckets(text, features):
    tokens = tokenize_words(text)
    ngrams = (
        tokens[i : i + n]
        for n in range(1, features.max_words + 1)
        for i in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]


def reference_resample(
    rows, targets, config=SamplingConfig(), features=NgramFeatures()
):
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams_to_buckets(text, features)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams_to_buckets(text, features)
    )
    n_corpus = corpus_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_corpus / ((corpus_counts[b] + 1) * n_target)
            )
        )
        for b in corpus_counts
    }
    eligible, too_short = [], []
    for doc_id, text in rows:
        doc_log_ratios = [
            log_ratios[bucket] for bucket in hash_ngrams_to_buckets(text, features)
        ]
        digest = hashlib.sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        (
            eligible if len(tokenize_words(text)) >= config.min_words else too_short
        ).append(
            (
                doc_id,
                len(doc_log_ratios),
                sum(doc_log_ratios),
                sum(doc_log_ratios) + gumbel_noise,
            )
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    sample_size = len(eligible) * config.percent // 100
    return sort_rows(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + too_short, 1)
    )


def count_buckets_per_doc(packed):
    buckets, offsets = unpack_buckets(packed)
    return [Counter(buckets[start:end].tolist()) for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=4
    ),
    st.integers(1, 5),
)
def test_within_line_and_cross_line_features_count_each_ngram_once(texts, max_words):
    features = NgramFeatures(max_words, 65_536)
    n_words, cross_line_buckets = features.across(
        PackedTexts.of(pa.array(texts, pa.string()))
    )
    assert n_words.tolist() == [len(tokenize_words(text)) for text in texts]
    for text, cross_line_counts in zip(
        texts, count_buckets_per_doc(cross_line_buckets), strict=True
    ):
        within_line_counts = count_buckets_per_doc(
            features.within(PackedTexts.of(pa.array(text.split("\n"))))
        )
        assert within_line_counts == [
            Counter(hash_ngrams_to_buckets(line, features)) for line in text.split("\n")
        ]
        assert sum(within_line_counts, cross_line_counts) == Counter(
            hash_ngrams_to_buckets(text, features)
        )


@pytest.mark.parametrize(
    "options",
    [(), (SamplingConfig(percent=100, min_words=0, seed=7), NgramFeatures(2, 97))],
)
def test_matches_reference_on_edge_case_long_and_duplicate_rows(spark, options):
    rng = random.Random(1)
    footer = random_text(rng, 2)
    texts = [f"{random_text(rng, 3)}\n{footer}" for _ in range(60)] + [
        "a\nb\n\n-\nc\nd e",
        random_text(rng, 4000),
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(words(rng, n)) for n in (19, 20, 100_000)] + ["z" * 200_000]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, texts[4]),
        (None, texts[5]),
        (None, None),
        (-1, texts[6]),
    ]
    targets = [texts[3], texts[3], None, "", "a\nb c"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "line", "weight", "buckets", "rank"
    )
    target_df = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(targets))), "n_occurrences"
    )
    assert collect_sorted_rows(
        resample(docs_df, target_df, *options)
    ) == reference_resample(rows, targets, *options)


def test_duplicate_lines_are_hashed_once(spark):
    rows = [(n, f"menu and more\n\nown line {n}\nmenu and more") for n in range(50)]
    lines_df = featurize_distinct_lines(make_documents_df(spark, rows), NgramFeatures())
    assert Counter(collect_sorted_rows(lines_df, "n_occurrences")) == {
        (1,): 50,
        (100,): 1,
    }


def test_ties_break_by_lowest_id_across_range_partitions_with_skewed_line(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, "one common line") for n in range(6000)]
    config = SamplingConfig(percent=60, min_words=1)
    expected = reference_resample(rows, [], config)
    assert len({score for _, _, _, score, rank in expected if rank}) < 3000
    assert (
        collect_sorted_rows(
            resample(
                make_documents_df(session, rows), make_documents_df(session, []), config
            )
        )
        == expected
    )


def test_sampling_favours_texts_similar_to_target(spark):
    rng = random.Random(2)
    background_vocab = words(rng, 300)
    target_vocab = [f"term{n}" for n in range(300)]
    rows = [
        (n, " ".join(rng.choices(background_vocab if n % 10 else target_vocab, k=60)))
        for n in range(400)
    ]
    target_df = make_documents_df(
        spark, [(n, " ".join(rng.choices(target_vocab, k=60))) for n in range(50)]
    )
    sampled_rows = collect_sorted_rows(
        resample(make_documents_df(spark, rows), target_df).filter("rank IS NOT NULL"),
        "doc_id",
    )
    assert len(sampled_rows) == 20 and all(
        doc_id % 10 == 0 for (doc_id,) in sampled_rows
    )


def test_empty_input(spark):
    assert (
        resample(
            make_documents_df(spark, []), make_documents_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
