"""Test winnowing against a brute-force reference that hashes every k-gram and scans every window."""

import random
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F

from syncline.llm import winnowing as module
from syncline.llm.winnowing import (
    CHAR_PATTERN,
    WinnowingConfig,
    fingerprint_texts,
    fingerprint_similarity,
    hash_tokens,
    find_fingerprint_sources,
    find_passage_sources,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def hash_of(token_hashes):
    unsigned = reduce(
        lambda acc, token_hash: ((acc << 1 | acc >> 63) ^ token_hash) % 2**64,
        token_hashes,
        0,
    )
    return unsigned - (unsigned >> 63 << 64)


def rightmost_minima(hashes, window):
    starts = range(max(len(hashes) - window + 1, min(len(hashes), 1)))
    min_positions = {
        min(range(len(hashes))[start : start + window], key=lambda i: (hashes[i], -i))
        for start in starts
    }
    return [(i, hashes[i]) for i in sorted(min_positions)]


def collect_fingerprints(spark, texts, winnowing=WinnowingConfig()):
    fingerprinted_df = fingerprint_texts(
        make_documents_df(spark, list(enumerate(texts))), winnowing
    )
    return [
        [tuple(entry) for entry in row.fingerprint]
        for row in sorted(fingerprinted_df.collect())
    ]


@pytest.mark.parametrize(
    "winnowing",
    [
        WinnowingConfig(),
        WinnowingConfig(1, 1),
        WinnowingConfig(3, 7),
        WinnowingConfig(40, 21, CHAR_PATTERN),
    ],
)
@pytest.mark.parametrize("piece_tokens", [1, 5, 70, module.PIECE_TOKENS])
def test_rolling_hashes_match_reference_for_any_chunk_size(
    spark, monkeypatch, winnowing, piece_tokens
):
    monkeypatch.setattr(module, "PIECE_TOKENS", piece_tokens)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 50,
        random_text(rng, 150),
        *(" ".join(words(rng, n)) for n in range(1, 45)),
    ]
    texts += [
        " \n" * 200_000,
        "two words" + " " * 300_000,
        "".join(rng.choices("ab 東京\n😀", k=2000)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "x"), (3, "x")]),
        "fingerprint",
        "hash",
    )
    fingerprinted_df = fingerprint_texts(docs_df, winnowing)
    rows = fingerprinted_df.select(
        hash_tokens(F.col("text"), winnowing.token), "fingerprint"
    ).collect()
    assert fingerprinted_df.columns == docs_df.columns and len(rows) == len(texts) + 2
    for token_hashes, fingerprint in rows:
        starts = range(
            max(len(token_hashes) - winnowing.k + 1, min(len(token_hashes), 1))
        )
        kgram_hashes = [
            hash_of(token_hashes[start : start + winnowing.k]) for start in starts
        ]
        assert fingerprint == rightmost_minima(kgram_hashes, winnowing.window)


@pytest.mark.parametrize("window", [2, 4, 5, 11])
def test_ties_break_by_rightmost_position(spark, window):
    rng = random.Random(window)
    rows = [([rng.randrange(3) for _ in range(n % 30)],) for n in range(200)]
    winnowed_df = spark.createDataFrame(rows, "hashes array<long>").select(
        "hashes", winnow(F.col("hashes"), window)
    )
    assert all(
        fingerprint == rightmost_minima(hashes, window)
        for hashes, fingerprint in winnowed_df.collect()
    )


def test_ignores_case_and_whitespace_and_tokenizes_cjk_text(spark):
    text = random_text(random.Random(2), 5)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E80)))
    original_fingerprint, reformatted_fingerprint, cjk_fingerprint = (
        collect_fingerprints(
            spark, [text, text.upper().replace(" ", " \n\t"), cjk_text]
        )
    )
    assert original_fingerprint == reformatted_fingerprint and len(cjk_fingerprint) > 15


def test_long_text_is_fully_fingerprinted_at_expected_density(spark):
    (fingerprint,) = collect_fingerprints(
        spark, [" ".join(words(random.Random(3), 400_000))]
    )
    assert fingerprint[-1][0] >= 400_000 - WinnowingConfig().guarantee
    assert len(fingerprint) / 400_000 == pytest.approx(2 / 9, rel=0.02)


def test_detects_passages_at_guarantee_threshold_and_ignores_those_below_k(spark):
    rng = random.Random(4)
    winnowing = WinnowingConfig()
    source_tokens = [f"s{n}" for n in range(500)]
    rows = [(0, " ".join(source_tokens))] * 2
    expected_offsets = {}
    for doc_id in range(1, 201):
        length = winnowing.guarantee if doc_id % 2 else winnowing.k - 1
        start = rng.randrange(480)
        prefix_tokens = [f"d{doc_id}w{n}" for n in range(rng.randrange(30))]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *prefix_tokens,
                        *source_tokens[start : start + length],
                        f"end{doc_id}",
                    ]
                ),
            )
        )
        if doc_id % 2:
            expected_offsets[doc_id] = start - len(prefix_tokens)
    matches = collect_sorted_rows(
        find_fingerprint_sources(
            with_conflicting_columns(
                make_documents_df(spark, [*rows, (None, None)]), "key", "source"
            )
        )
    )
    assert {
        (doc_id, source_pos - doc_pos)
        for doc_id, doc_pos, source_id, source_pos in matches
        if not source_id
    } == expected_offsets.items()
    tokens_by_doc = {doc_id: text.split() for doc_id, text in rows}
    for doc_id, doc_pos, source_id, source_pos in matches:
        assert (
            source_id < doc_id
            and tokens_by_doc[doc_id][doc_pos:][: winnowing.k]
            == tokens_by_doc[source_id][source_pos:][: winnowing.k]
        )


def test_copied_passages_are_located_separately_to_within_one_window(spark):
    rng = random.Random(6)
    window = WinnowingConfig().window
    source_tokens = [f"s{n}" for n in range(600)]
    rows, expected_passages = [(0, " ".join(source_tokens)), (None, None), (99, "")], []
    for doc_id in range(1, 61):
        tokens = [f"d{doc_id}w{n}" for n in range(300)]
        offset = rng.randrange(300)
        for start in (rng.randrange(30), rng.randrange(160, 190)):
            end = start + rng.randrange(WinnowingConfig().guarantee, 100)
            tokens[start:end] = source_tokens[start + offset : end + offset]
            expected_passages.append((doc_id, start, end, offset))
        rows += [(doc_id, " ".join(tokens))] * (1 + doc_id % 2)
    matches = sorted(
        collect_sorted_rows(
            find_passage_sources(
                with_conflicting_columns(
                    make_documents_df(spark, rows), "shift", "start"
                )
            )
        )
    )
    tokens_by_doc = {doc_id: (text or "").split() for doc_id, text in rows}
    for doc_id, match_start, match_end, source_id, source_start in matches:
        assert (
            tokens_by_doc[doc_id][match_start:match_end]
            == tokens_by_doc[source_id][source_start:][: match_end - match_start]
        )
        assert (
            source_id == 0
            or source_id < doc_id
            and match_end - match_start < WinnowingConfig().guarantee
        )
    source_matches = [passage for passage in matches if passage[3] == 0]
    for passage, (doc_id, start, end, offset) in zip(
        source_matches, expected_passages, strict=True
    ):
        match_doc_id, match_start, match_end, _, source_start = passage
        assert (match_doc_id, source_start - match_start) == (doc_id, offset)
        assert start <= match_start < start + window and end - window < match_end <= end
    assert find_passage_sources(make_documents_df(spark, [])).isEmpty()


def test_similarity_reflects_fraction_of_shared_text(spark):
    rng = random.Random(5)
    first, second, third = (" ".join(words(rng, 3000)) for _ in range(3))
    pairs = [
        (first, first),
        (f"{first} {second}", f"{third} {first}"),
        (first, second),
        (None, ""),
        (first, None),
    ]
    docs_df = make_documents_df(
        spark,
        list(enumerate(text for text, _ in pairs)),
        other=[other for _, other in pairs],
    )
    fingerprinted_df = fingerprint_texts(
        fingerprint_texts(docs_df), text="other", into="marks"
    )
    similarities = collect_sorted_rows(
        fingerprinted_df.select(
            "doc_id", fingerprint_similarity(F.col("fingerprint"), F.col("marks"))
        )
    )
    assert [value for _, value in similarities] == [
        1,
        pytest.approx(1 / 3, abs=0.02),
        0,
        1,
        0,
    ]


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark, capsys):
    assert find_fingerprint_sources(make_documents_df(spark, [])).count() == 0
    fingerprint_texts(spark.range(3).selectExpr("CAST(id AS string) AS text")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
