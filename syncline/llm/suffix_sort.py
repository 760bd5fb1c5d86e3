"""Sort suffixes using mergesort with prefix-hash comparisons.

Each comparison binary searches the polynomial prefix hashes for the longest common prefix (LCP),
then compares the next symbol, so it takes logarithmic time. The final order is verified symbol
by symbol; if a hash collision made it incorrect, the sort is retried with another base.
"""

from collections.abc import Iterable

import numpy as np

from syncline.llm.arrays import enumerate_segments, mix64

HASH_BASES = tuple(int(base) | 1 for base in mix64(np.arange(1, 9, dtype=np.uint64)))


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    group_sizes: np.ndarray,
    bases: Iterable[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of ``data[starts[i]:ends[i]]``, sorted within consecutive groups.

    ``order[r]`` is the index of the suffix with rank ``r``. ``lcp[r]`` is the length of its common prefix
    with the previous suffix, or -1 for the first suffix in a group.
    """
    lengths = ends - starts
    symbols = _build_symbol_matrix(data, starts, lengths)
    position_in_group = enumerate_segments(group_sizes)[1]
    non_first_ranks = np.flatnonzero(position_in_group)
    for base in bases:
        order = _mergesort(
            symbols, _compute_prefix_hashes(symbols, base), position_in_group
        )
        left = order[non_first_ranks - 1]
        right = order[non_first_ranks]
        is_mismatch = symbols[left] != symbols[right]
        is_mismatch[:, -1] = True
        first_mismatch = is_mismatch.argmax(axis=1)
        if np.all(symbols[left, first_mismatch] <= symbols[right, first_mismatch]):
            lcp = np.full(len(order), -1)
            lcp[non_first_ranks] = np.minimum(first_mismatch, lengths[left])
            return order, lcp
    raise ArithmeticError("prefix hashes collided under every base")


def _build_symbol_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build one row per suffix: each byte plus one, padded with at least one 0 so that prefixes sort first."""
    width = lengths.max() + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts] + np.uint16(
        1
    )
    rows *= np.arange(width) < lengths[:, None]
    return rows


def _compute_prefix_hashes(symbols: np.ndarray, base: int) -> np.ndarray:
    """Return a matrix where ``[i, j]`` is the polynomial hash of ``symbols[i, :j + 1]`` modulo 2**64."""
    terms = symbols * np.cumprod(np.full(symbols.shape[1], base, np.uint64))
    return np.cumsum(terms, axis=1, out=terms)


def _precedes(
    symbols: np.ndarray, hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each ``left`` suffix sorts before its ``right`` suffix by comparing the symbol after their LCP."""
    last_column = symbols.shape[1] - 1
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(last_column.bit_length())):
        candidate_lcp = np.minimum(lcp + (1 << bit), last_column)
        lcp = np.where(
            hashes[left, candidate_lcp - 1] == hashes[right, candidate_lcp - 1],
            candidate_lcp,
            lcp,
        )
    return symbols[left, lcp] < symbols[right, lcp]


def _mergesort(
    symbols: np.ndarray, hashes: np.ndarray, position_in_group: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort, vectorized across all groups.

    Each right-run element is placed by binary search in the left run; left-run elements fill the remaining positions.
    """
    order = np.arange(len(symbols))
    for level in range(int(position_in_group.max()).bit_length()):
        width = 1 << level
        in_right_run = (position_in_group & width) > 0
        right_suffixes = order[in_right_run]
        position_in_run = position_in_group[in_right_run] & (width - 1)
        high = np.flatnonzero(in_right_run) - position_in_run
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = _precedes(symbols, hashes, right_suffixes[active], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        # The running maximum guarantees a permutation even if hash collisions produced wrong insertion points.
        is_occupied = np.zeros(len(order), bool)
        is_occupied[np.maximum.accumulate(low) + position_in_run] = True
        order[~is_occupied], order[is_occupied] = order[~in_right_run], right_suffixes
    return order
