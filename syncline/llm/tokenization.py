"""Encode a corpus to byte-level BPE token ids (:mod:`syncline.llm.bpe`) and decode them back to bytes."""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.llm.arrays import PackedTexts, slice_batches, sizes_to_offsets
from syncline.llm.bpe import Encoder, Vocabulary
from syncline.llm.columns import select_id_and_text

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_SLICE_BYTES = 4 << 20
_TOKEN_IDS_SCHEMA = "doc_id long, ids array<int>"


def encode_texts(
    docs: DataFrame, ranks_path: str | None = None, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus their ``decoded`` bytes if ``decode`` is set.

    ``ranks_path`` is a BPE ranks file on the driver. It defaults to :data:`DEFAULT_RANKS_FILE` in the
    directory set by the ``TOKENIZER_DIR`` environment variable. There are no special tokens.

    Null or empty texts produce no tokens. Runtime is linear in text length, even for text without spaces. Null
    document ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    get_vocabulary = _broadcast_vocabulary(docs, ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(get_vocabulary())
        tokens = pa.array(get_vocabulary().tokens, pa.binary())
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids = encoder.encode_all(PackedTexts.of(batch["text"]))
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                encoded.append_column("decoded", _decode(ids, tokens))
                if decode
                else encoded
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches,
        f"{_TOKEN_IDS_SCHEMA}, decoded binary" if decode else _TOKEN_IDS_SCHEMA,
    )


def reencode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Incrementally encode edited texts, reusing each row's previous ``ids``. See :func:`encode_texts`.

    Only the words from the first change to the last are re-encoded. Null ``ids`` are treated as an empty array.
    """
    get_vocabulary = _broadcast_vocabulary(docs, ranks_path)

    def reencode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(get_vocabulary())
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids_and_texts = zip(batch["ids"], batch["text"].to_pylist(), strict=True)
            ids = [
                encoder.reencode(old_ids.values.to_numpy(), text)
                for old_ids, text in ids_and_texts
            ]
            ids_array = pa.ListArray.from_arrays(
                sizes_to_offsets([len(row) for row in ids]), np.concatenate(ids)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_array})

    old_ids = F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    return select_id_and_text(docs, old_ids).mapInArrow(
        reencode_batches, _TOKEN_IDS_SCHEMA
    )


def decode_ids(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes, which are null if any of its ``ids`` is null or unknown."""
    get_vocabulary = _broadcast_vocabulary(encoded_df, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(get_vocabulary().tokens, pa.binary())
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": _decode(batch["ids"], tokens)}
            )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def _broadcast_vocabulary(
    df: DataFrame, ranks_path: str | None
) -> Callable[[], Vocabulary]:
    """Broadcast the vocabulary and return a getter for use in tasks. ``Vocabulary.read`` validates its size."""
    vocabulary = Vocabulary.read(
        ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )
    vocabulary_broadcast = df.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.halves)
    )
    return lambda: Vocabulary(*vocabulary_broadcast.value)


def _decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.take(valid_ids), mask=ids.is_null()),
        b"",
    )
