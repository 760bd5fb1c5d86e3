"""Test repeated passage removal and suffix sorting against brute-force implementations."""

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from syncline.llm.queries import repeated_passage_report
from syncline.llm.repeated_passages import remove_repeated_passages
from syncline.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_repeated_passages(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeated_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            repeated_mask[i : i + width] |= counts[text[i : i + width]] > 1
        spans = [
            list(span)
            for is_repeated, span in groupby(
                range(len(text)), repeated_mask.__getitem__
            )
            if is_repeated
        ]
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeated_mask, strict=True)
            if not is_repeated
        )
        yield doc_id, len(text), [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ], retained_bytes


def test_removes_passages_at_min_length_and_keeps_shorter_ones(spark):
    rng = random.Random(1)
    passage, short_passage, intra_doc_passage = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (400, 399, 450)
    )
    long_text = random_text(rng, 600)
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{short_passage}6",
        f"7{short_passage}8",
        f"{intra_doc_passage}-{intra_doc_passage}",
        "ab" * 201,
        "z" * 400,
    ]
    texts += [
        passage[:200],
        passage[200:],
        long_text,
        long_text[40_000:41_000],
        "é" * 3000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(rng, 9)),
        *[(50, random_text(rng, 9))] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "parcel", "content", "kept"
    )
    assert collect_sorted_rows(remove_repeated_passages(docs_df)) == sort_rows(
        reference_repeated_passages(rows, 400)
    )


def test_report_measures_passage_length_in_bytes_not_words(spark, input_dir):
    # Two synthetic 60-word passages: one of 299 bytes and one of 479.
    short_passage, long_passage = (
        " ".join(f"{stem}{number:02}" for number in range(60))
        for stem in ("ab", "cdefg")
    )
    texts = [
        f"<{short_passage}>",
        f"[{short_passage}]",
        f"<{long_passage}>",
        f"[{long_passage}]",
        f"<{long_passage[::-1]}>",
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    report = collect_sorted_rows(
        repeated_passage_report(spark, input_dir), "doc_id", "n_bytes", "n_removed"
    )
    assert report == [
        (0, 301, 0),
        (1, 301, 0),
        (2, 481, 479),
        (3, 481, 479),
        (4, 481, 0),
    ]


@pytest.mark.parametrize(
    ("width", "alphabet"), [(4, "abcdefgh"), (13, "ab"), (90, "abc")]
)
def test_frequent_anchors_are_sorted_in_batches(spark, width, alphabet):
    rng = random.Random(width)

    def random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    shared_text = random_string(width - 1)
    contexts = [random_string(width) for _ in range(90)]
    rows = [
        (
            n,
            rng.choice(contexts)
            + shared_text
            + rng.choice(contexts)[: rng.randrange(width)],
        )
        for n in range(120)
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), width, portion_size=8, parcel_bytes=1500
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        reference_repeated_passages(rows, width)
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("bases", [HASH_BASES, (1, 0, HASH_BASES[0])])
def test_suffix_sort_handles_hash_collisions(bases):
    text = bytes(random.Random(2).choices(b"\x00ab\xff", k=300))
    order, lcp_lengths = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(300), np.full(300, 300), [300], bases
    )
    assert order.tolist() == sorted(range(300), key=lambda start: text[start:])
    assert lcp_lengths.tolist() == [
        -1,
        *(len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(order)),
    ]


def test_suffix_sort_raises_when_all_hash_bases_fail():
    text = np.array(random.Random(3).choices(b"ab", k=200), np.uint8)
    with pytest.raises(ArithmeticError):
        sort_suffixes(text, np.arange(200), np.full(200, 200), [200], bases=[1])
