"""Word shingling, prefix-filter signatures for candidate generation, and exact similarity verification.

Uses the partitioned k-wise signatures from Wang et al., "Local Similarity Search for
Unstructured Text" (2016). Shingles are sorted by ascending corpus frequency and partitioned into *cells*.
Rare shingles are signatures on their own; in a cell of frequent shingles, each k-combination is a signature.
A set's prefix is extended until reducing every cell to fewer than k shingles would take more removals
than the similarity threshold allows. This guarantees that similar sets share a signature.

The smaller set of a similar pair can have fewer unmatched shingles, so the shared signature falls in a shorter prefix,
and only that prefix is *indexed* (Xiao et al., 2008). Texts sharing only a template then share no indexed signature.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise
from math import ceil

import numpy as np
import pyarrow as pa

from syncline.llm.arrays import (
    GOLDEN_RATIO_64,
    PackedTexts,
    enumerate_segments,
    find_run_offsets,
    factorize,
    mix64,
    sizes_to_offsets,
    sum_segments,
)

_SIGNATURE_MASK = (1 << 63) - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: texts match if their ``n_words``-word shingle sets meet the Jaccard ``threshold``.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``n_words`` forms a single
    shingle. ``class_limits`` only affects performance: shingles with a document frequency above the first limit
    are indexed in pairs, above the second in triples, and so on.
    """

    n_words: int = 5
    threshold: float = 0.75
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("n_words must be positive and threshold in (0, 1]")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def hashed_sets(self, texts: PackedTexts) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text in ascending order."""
        word_hashes, offsets = texts.lowered().word_hashes()
        pad_width = self.n_words - 1
        padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_width), 0)
        hashes = np.zeros(len(padded) - pad_width, np.uint64)
        for position in range(self.n_words):
            hashes = (
                hashes * GOLDEN_RATIO_64 + padded[position : position + len(hashes)]
            )
        hashes, shingle_sets = mix64(hashes), []
        for index, (word_start, word_end) in enumerate(pairwise(offsets.tolist())):
            start = word_start + index * pad_width
            n_shingles = max(
                word_end - word_start - pad_width, min(word_end - word_start, 1)
            )
            sorted_hashes = np.sort(hashes[start : start + n_shingles])
            shingle_sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
        return shingle_sets

    def signatures(
        self, shingles: np.ndarray, frequencies: np.ndarray, indexed: bool = False
    ) -> list[int]:
        """Return a hashed set's signatures, or only the ``indexed`` ones, skipping shingles unique to this text."""
        min_match_size = len(shingles) if indexed else ceil(self.ratio * len(shingles))
        min_overlap = ceil(
            self.ratio / (1 + self.ratio) * (len(shingles) + min_match_size)
        )
        is_shared = frequencies > 1
        n_needed = int(is_shared.sum()) - min_overlap + 1
        if n_needed <= 0 or not len(shingles):
            return []
        order = np.argsort(frequencies[is_shared], kind="stable")
        sorted_shingles = shingles[is_shared][order].tolist()
        arities = (
            np.searchsorted(self.class_limits, frequencies[is_shared][order]) + 1
        ).tolist()
        # The cell count grows with set size to keep cells small. A pair is matched at the smaller set's scale.
        scales = range(min_match_size.bit_length() - 1, len(shingles).bit_length())
        cell_counts = {self._n_cells(1 << scale) for scale in scales}
        return list(
            {
                signature
                for n_cells in cell_counts
                for signature in _generate_prefix_signatures(
                    sorted_shingles, arities, n_cells, n_needed
                )
            }
        )

    def _n_cells(self, size: int) -> int:
        """Return the cell count per frequency class, capped so the prefix fits in any set of at least ``size``."""
        overhead_per_cell = max(sum(range(len(self.class_limits) + 1)), 1)
        return min(
            int(size * (1 - self.ratio) / 2),
            (ceil(self.ratio * size) - 1) // overhead_per_cell,
        )


def _generate_prefix_signatures(
    shingles: list[int], arities: list[int], n_cells: int, n_needed: int
) -> Iterator[int]:
    """Yield the signatures of the shortest prefix in which ``n_needed`` shingles complete a combination."""
    cells = defaultdict(list)
    for shingle, arity in zip(shingles, arities, strict=True):
        if arity == 1 or not n_cells:
            yield shingle & _SIGNATURE_MASK
            n_needed -= 1
        else:
            cell_shingles = cells[arity, shingle % n_cells]
            yield from (
                sum(combination, shingle) & _SIGNATURE_MASK
                for combination in combinations(cell_shingles, arity - 1)
            )
            n_needed -= len(cell_shingles) >= arity - 1
            cell_shingles.append(shingle)
        if not n_needed:
            return


class _PackedLists:
    """Lists of small integers stored in a flat array with offsets."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values = values
        self.sizes = sizes
        self.offsets = sizes_to_offsets(sizes)
        self._marks = np.zeros(values.max() + 1, bool)

    def overlaps(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Count the values that the list at ``query_index`` shares with each candidate list."""
        query_values = self.values[
            self.offsets[query_index] : self.offsets[query_index + 1]
        ]
        segment_ids, positions = enumerate_segments(self.sizes[candidates])
        self._marks[query_values] = True
        is_shared = self._marks[
            self.values[self.offsets[candidates][segment_ids] + positions]
        ]
        self._marks[query_values] = False
        return sum_segments(
            is_shared, sizes_to_offsets(self.sizes[candidates]), np.int64
        )


class SimilarityVerifier:
    """Verifies candidate pairs within a bounded batch of texts by comparing actual words rather than hashes."""

    def __init__(
        self,
        texts: pa.ChunkedArray,
        signatures: pa.ChunkedArray,
        similarity: SimilarityConfig,
    ):
        shingle_ids, shingle_sets = {}, []
        for text in texts.cast(pa.binary()).to_pylist():
            words = text.lower().split()
            shingles = set(
                zip(*(words[position:] for position in range(similarity.n_words)))
            ) or {tuple(words)}
            shingle_sets.append(
                np.array(
                    [
                        shingle_ids.setdefault(shingle, len(shingle_ids))
                        for shingle in shingles
                    ]
                )
            )
        signatures = signatures.combine_chunks()
        self._shingles = _PackedLists(
            np.concatenate(shingle_sets),
            np.array([len(shingles) for shingles in shingle_sets]),
        )
        self._signatures = _PackedLists(
            factorize(signatures.flatten().to_numpy())[1],
            signatures.value_lengths().to_numpy(),
        )
        self._ratio = similarity.ratio

    def linked(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that share a signature with the query text and meet the similarity threshold."""
        sizes = self._shingles.sizes
        candidates = candidates[
            self._is_similar(
                np.minimum(sizes[candidates], sizes[query_index]),
                sizes[candidates] + sizes[query_index],
            )
        ]
        candidates = candidates[self._signatures.overlaps(query_index, candidates) > 0]
        return candidates[
            self._is_similar(
                self._shingles.overlaps(query_index, candidates),
                sizes[candidates] + sizes[query_index],
            )
        ]

    def reaching(
        self, query_index: int, candidates: np.ndarray, component_ids: np.ndarray
    ) -> np.ndarray:
        """Return a subset of the :meth:`linked` candidates with at least one from each matching component.

        A component's remaining members are checked only if its first member does not match.
        """
        is_first = np.zeros(len(candidates), bool)
        is_first[np.unique(component_ids, return_index=True)[1]] = True
        matches = self.linked(query_index, candidates[is_first])
        remaining = candidates[
            ~is_first
            & ~np.isin(
                component_ids, component_ids[np.searchsorted(candidates, matches)]
            )
        ]
        return (
            np.append(matches, self.linked(query_index, remaining))
            if len(remaining)
            else matches
        )

    def _is_similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * self._ratio.denominator
            >= (size_sum - overlap) * self._ratio.numerator
        )
