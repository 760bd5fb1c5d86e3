"""Vectorized feature hashing of word n-grams, both within lines and across line breaks.

A feature's bucket comes from the CRC-32 of its words joined by spaces. CRCs are linear, so the CRC of an n-gram
can be derived from those of its prefix and its last word. The n-gram strings are never materialized.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from syncline.llm.arrays import (
    PackedTexts,
    between,
    enumerate_segments,
    sizes_to_offsets,
    sum_segments,
)

BUCKET_TYPE = np.uint16

# Longer words fall back to individual zlib calls. Words are hashed in blocks to bound memory use.
_MAX_CRC_TABLE_BYTES = 48
_WORDS_PER_BLOCK = 1 << 15

# Lookup tables: the CRC of n zero bytes, and the contribution of each value of a CRC's high byte after n more bytes.
_ZERO_BYTE_CRCS = np.array(
    [zlib.crc32(bytes(n)) for n in range(_MAX_CRC_TABLE_BYTES + 5)], np.uint32
)
_CRC_SHIFT_TABLE = np.array(
    [
        zlib.crc32(bytes(n), value << 24) ^ int(zero_crc)
        for n, zero_crc in enumerate(_ZERO_BYTE_CRCS)
        for value in range(256)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes all n-grams of 1 to ``max_words`` words into ``n_buckets`` buckets.

    A word is a run of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
    """

    max_words: int = 3
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if (
            self.max_words < 1
            or not 0 < self.n_buckets <= np.iinfo(BUCKET_TYPE).max + 1
        ):
            raise ValueError("max_words must be positive and n_buckets in [1, 65536]")

    def within(self, lines: PackedTexts) -> PackedTexts:
        """Return the packed buckets of all n-grams in each line."""
        data, starts, ends = _tokenize_words(lines)
        offsets = np.searchsorted(starts, lines.offsets)
        return _pack_buckets(
            self._buckets(data, starts, ends),
            self._fit_between(offsets, len(starts)),
            offsets,
        )

    def across(self, texts: PackedTexts) -> tuple[np.ndarray, PackedTexts]:
        """Return each text's word count and the packed buckets of its n-grams that span a newline.

        Only the words in those n-grams are hashed.
        """
        data, starts, ends = _tokenize_words(texts)
        offsets = np.searchsorted(starts, texts.offsets)
        line_starts = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        spans_lines = self._fit_between(offsets, len(starts)) & ~self._fit_between(
            line_starts, len(starts)
        )
        is_used = np.zeros(len(starts), bool)
        for lag in range(self.max_words):
            is_used[np.flatnonzero(spans_lines[lag:].any(axis=0)) - lag] = True
        used = np.flatnonzero(is_used)
        buckets = self._buckets(data, starts[used], ends[used])
        return np.diff(offsets), _pack_buckets(
            buckets, spans_lines[:, used], np.searchsorted(used, offsets)
        )

    def _fit_between(self, boundaries: np.ndarray, n_words: int) -> np.ndarray:
        """Return a mask whose row n is true where a word and the n preceding words cross none of the ``boundaries``."""
        mask = np.ones((self.max_words, n_words + self.max_words), bool)
        for offset in range(self.max_words - 1):
            mask[offset + 1 :, boundaries + offset] = False
        return mask[:, :n_words]

    def _buckets(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return an array whose row n holds the bucket of the (n + 1)-gram ending at each word."""
        buckets = np.empty((self.max_words, len(starts)), BUCKET_TYPE)
        for first in range(0, len(starts), _WORDS_PER_BLOCK):
            block = slice(max(first - self.max_words, 0), first + _WORDS_PER_BLOCK)
            crcs = compute_ngram_crcs(data, starts[block], ends[block], self.max_words)
            buckets[:, first : block.stop] = crcs[:, first - block.start :] % np.uint32(
                self.n_buckets
            )
        return buckets


def unpack_buckets(packed: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened buckets of all rows, and the row offsets into them."""
    return (
        packed.data.view(BUCKET_TYPE),
        packed.offsets // np.dtype(BUCKET_TYPE).itemsize,
    )


def compute_ngram_crcs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_words: int
) -> np.ndarray:
    """Return an array whose row n holds the CRC-32 of the space-joined (n + 1)-gram ending at each word.

    The first n entries of row n are undefined.
    """
    lengths = np.minimum(ends - starts, _MAX_CRC_TABLE_BYTES)
    word_idx, from_end = enumerate_segments(lengths)
    contributions = _CRC_SHIFT_TABLE.take(
        (from_end + 4) * 256 + data.take(ends.take(word_idx) - 1 - from_end)
    )
    word_crcs = np.bitwise_xor.reduceat(
        contributions, sizes_to_offsets(lengths)[:-1]
    ) ^ _ZERO_BYTE_CRCS.take(lengths)
    space_prefixed_crcs = word_crcs ^ _shift_crcs(np.uint32(zlib.crc32(b" ")), lengths)
    long_words = np.flatnonzero(ends - starts > lengths).tolist()

    crcs = np.tile(word_crcs, (max_words, 1))
    for n in range(max_words):
        if n:
            crcs[n, 1:] = space_prefixed_crcs[1:] ^ _shift_crcs(
                crcs[n - 1, :-1], lengths[1:] + 1
            )
        for i in long_words:
            prefix_crc = zlib.crc32(b" ", int(crcs[n - 1, i - 1])) if n else 0
            crcs[n, i] = zlib.crc32(data[starts[i] : ends[i]], prefix_crc)
    return crcs


def _shift_crcs(crcs: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Return the contribution of prefixes with these ``crcs`` to the combined CRC after appending ``n_bytes`` bytes."""
    contributions = [
        _CRC_SHIFT_TABLE.take((n_bytes + 3 - byte) * 256 + ((crcs >> 8 * byte) & 255))
        for byte in range(4)
    ]
    return np.bitwise_xor.reduce(contributions)


def _tokenize_words(texts: PackedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes and the start and end offsets of each word."""
    lowered = texts.lowered()
    data = lowered.data
    return data, *lowered.runs(
        between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    )


def _pack_buckets(
    buckets: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> PackedTexts:
    """Pack the buckets selected by ``mask`` into one row per range of words between consecutive ``offsets``."""
    sizes = sum(sum_segments(row, offsets, np.int64) for row in mask)
    return PackedTexts(
        buckets.T[mask.T].view(np.uint8), sizes_to_offsets(sizes) * buckets.itemsize
    )
