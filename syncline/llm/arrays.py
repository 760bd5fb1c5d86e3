"""Working on many texts at once inside a task, as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# What a row weighs besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 32


@dataclass(frozen=True)
class PackedTexts:
    """Texts laid end to end: the bytes of text ``i`` are ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> PackedTexts:
        """View a string or binary column. Nulls are empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """The texts as a binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes of each text."""
        return np.diff(self.offsets)

    def lowered(self) -> PackedTexts:
        """The texts with A-Z in lower case."""
        return PackedTexts(
            self.data + between(self.data, "A", "Z").view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def runs(
        self, inside: np.ndarray, sticky: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of ``inside`` bytes within one text.

        With ``sticky``, only those bytes form runs, and every other inside byte stands alone.
        """
        sticky = inside if sticky is None else sticky
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = sticky[:-1] & sticky[1:]
        joined[self.offsets] = False
        return (
            np.flatnonzero(inside & ~joined[:-1]),
            np.flatnonzero(inside & ~joined[1:]) + 1,
        )

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hash of every word, and the offsets of each text's words among them."""
        starts, ends = self.runs(~is_space(self.data))
        return hash_spans(self.data, starts, ends), np.searchsorted(
            starts, self.offsets
        )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most ``max_bytes`` of ``text``. A longer text comes alone."""
    for batch in batches:
        ends = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1, np.searchsorted(ends, ends[start] + max_bytes, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive parts of these sizes: its part, and its index in it."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - sizes_to_offsets(sizes)[part]


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each part of ``values``; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours in ``values``."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and each value's index among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the spans of ``data``, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_blocks = (ends - starts + 7) >> 3
    span, block = enumerate_segments(n_blocks)
    position = starts[span] + 8 * block
    remaining = ends[span] - position
    blocks = eight_bytes_at[position] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return sum_segments(
        mix64(mix64(blocks) + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(n_blocks),
        np.uint64,
    )
