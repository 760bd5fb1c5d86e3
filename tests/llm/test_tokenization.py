"""Test byte-level BPE against tiktoken and with encode/decode round trips."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from syncline.llm.arrays import PackedTexts
from syncline.llm.bpe import SPLIT_PATTERN, Encoder, Vocabulary
from syncline.llm.tokenization import (
    DEFAULT_RANKS_FILE,
    decode_ids,
    encode_texts,
    reencode_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\x1c\x85\xa0'aelst0.=-é漢😀", max_size=40)


@cache
def tokenizers(name=DEFAULT_RANKS_FILE):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Encoder(Vocabulary.read(path)), reference


@pytest.mark.parametrize("name", [DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=500, derandomize=True)
@given(
    EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(exclude_categories=["Cs", "Cn"]))
)
def test_token_ids_match_tiktoken(name, text):
    encoder, reference = tokenizers(name)
    expected = reference.encode_ordinary(text)
    assert encoder.encode(text).tolist() == expected
    assert encoder.encode_all(
        PackedTexts.of(pa.array([text, "", text]))
    ).to_pylist() == [expected, [], expected]


def test_prefix_table_encodes_every_prefix_after_appends_and_edits():
    (encoder, reference), rng = tokenizers(), random.Random(1)
    word, prefix_table = "", []
    for _ in range(60):
        prefix_length = max(len(word) - rng.choice([0, 0, 5]), 0)
        word = word[:prefix_length] + "".join(rng.choices("aaeinrst", k=9))
        encoder.extend(prefix_table := prefix_table[:prefix_length], word.encode())
    assert all(
        encoder.ids_of_prefix(prefix_table, n) == reference.encode_ordinary(word[:n])
        for n in range(len(word) + 1)
    )


@settings(deadline=None, max_examples=500)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
def test_reencode_matches_full_encoding_of_edited_text(prefix, old, new, suffix):
    encoder, reference = tokenizers()
    reencoded_ids = encoder.reencode(
        encoder.encode(prefix + old + suffix), prefix + new + suffix
    )
    assert reencoded_ids.tolist() == reference.encode_ordinary(prefix + new + suffix)


def test_corpus_encode_decode_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        "ab" * 20_000,
        " " * 5000,
        random_text(random.Random(2), 9000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    reference = tokenizers()[1]
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents_df(spark, rows), "ids", "decoded"),
        decode=True,
    )
    expected = sort_rows(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert collect_sorted_rows(encoded_df) == expected
    assert collect_sorted_rows(decode_ids(encoded_df)) == [
        (doc_id, decoded) for doc_id, _, decoded in expected
    ]


def test_reencodes_edited_rows(spark):
    reference = tokenizers()[1]
    rows = [
        (1, "one two and three", reference.encode_ordinary("one two three")),
        (2, "new", None),
        (3, None, [15]),
    ]
    reencoded_df = reencode_texts(
        spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    )
    assert collect_sorted_rows(reencoded_df) == [
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text, _ in rows
    ]


def test_unknown_ids_decode_to_null(spark):
    rows = [
        (1, [64, 65]),
        (2, [64, 50_256]),
        (3, [-1]),
        (4, [None]),
        (5, None),
        (6, []),
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, b"ab"),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
        (6, b""),
    ]


def test_empty_input(spark):
    assert encode_texts(make_documents_df(spark, [])).count() == 0
