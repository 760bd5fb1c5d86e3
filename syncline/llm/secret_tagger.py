"""Tag secret tokens using token shape, context words and file kind as features.

A token is an alphanumeric run or any other single non-whitespace character. A *field* is a run of
characters that can appear in a key, so a key containing dots or dashes is one field with multiple tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from syncline.llm.arrays import PackedTexts, between, hash_spans, is_space, sum_segments
from syncline.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf

# A span's shape combines its set of character classes, binned length and binned number of class transitions.
_BYTES = np.arange(256, dtype=np.uint8)
_CHAR_CLASS_BY_BYTE = np.select(
    [
        between(_BYTES, "a", "z"),
        between(_BYTES, "A", "Z"),
        between(_BYTES, "0", "9"),
        _BYTES >= 128,
    ],
    [1, 2, 4, 8],
).astype(np.uint8)
_IS_FIELD_BYTE = (_CHAR_CLASS_BY_BYTE > 0) | np.isin(_BYTES, list(b"+/_.-"))
_LENGTH_BINS = np.digitize(np.arange(33), [2, 4, 6, 8, 12, 20, 32])
_TRANSITION_BINS = np.digitize(np.arange(11), [1, 2, 4, 7, 10])
_N_RUN_SHAPES = 16 * 8 * 6
_N_SHAPES = 2 * (_N_RUN_SHAPES + 128)

# A file's kind is derived by binning its ratios of assignment characters and digits at these thresholds.
FILE_MARKERS = ("=:", "0123456789")
_MARKER_RATIO_THRESHOLDS = (0.005, 0.03)
_N_FILE_KINDS = (len(_MARKER_RATIO_THRESHOLDS) + 1) ** 2

# Features are computed in chunks of PIECE_BYTES, with _MARGIN_BYTES of context on each side.
PIECE_BYTES = 1 << 18
_MARGIN_BYTES = 1 << 12

_N_WORDS = 512
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_WORD_OFFSETS = (-5, -4, -3, -2, -1, 0, 1)
_TEMPLATE_SIZES = (
    *[_N_SHAPES] * len(_SHAPE_OFFSETS),
    *[_N_WORDS] * len(_WORD_OFFSETS),
    4 * _N_RUN_SHAPES,
    _N_WORDS,
    _N_FILE_KINDS * 16,
)


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF and its lexicon of frequent word hashes."""

    crf: Crf
    lexicon: np.ndarray

    @classmethod
    def train(
        cls,
        examples: Iterable[tuple[str, str, str]],
        extra_marker_counts: np.ndarray | int = 0,
    ) -> SecretTagger:
        """Train on ``(prefix, secret, suffix)`` examples, where ``secret`` is empty for negative examples.

        For file excerpts, ``extra_marker_counts`` holds the :func:`count_file_markers` result for the rest of each file.
        """
        parts = PackedTexts.of(
            pa.array([part for example in examples for part in example], pa.string())
        )
        texts = PackedTexts(parts.data, parts.offsets[::3])
        tokens = _Tokens(
            texts, _file_kinds(count_file_markers(texts) + extra_marker_counts)
        )
        part_indices = np.searchsorted(parts.offsets, tokens.starts, "right") - 1
        tags = np.select(
            [part_indices % 3 != 1, tokens.starts == parts.offsets[part_indices]],
            [OUTSIDE, BEGIN],
            INSIDE,
        )
        word_hashes, counts = np.unique(tokens.words, return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[: _N_WORDS - 1]
        lexicon = word_hashes[top_indices[counts[top_indices] > 4]]
        return cls(
            Crf.train(
                tokens.features(lexicon), tags, tokens.offsets, sum(_TEMPLATE_SIZES)
            ),
            lexicon,
        )

    def find(
        self, texts: PackedTexts, chunk_bytes: int = PIECE_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the tagged secrets in the packed texts.

        Only the few undecided tokens in each chunk are retained, then Viterbi decoding runs over all of them.
        """
        scores, token_indices, starts, ends, is_adjacent = map(
            np.concatenate, zip(*self._undecided(texts, chunk_bytes))
        )
        text_ids = np.searchsorted(texts.offsets, starts, "right")
        is_consecutive = (np.diff(token_indices, prepend=-2) == 1) & (
            np.diff(text_ids, prepend=0) == 0
        )
        tags = self.crf.best_paths(scores, is_consecutive)
        is_tagged = tags != OUTSIDE
        is_continuation = np.zeros(len(tags) + 1, bool)
        is_continuation[1:-1] = (
            is_tagged[:-1] & (tags[1:] == INSIDE) & is_consecutive[1:] & is_adjacent[1:]
        )
        return (
            starts[is_tagged & ~is_continuation[:-1]],
            ends[is_tagged & ~is_continuation[1:]],
        )

    def _undecided(
        self, texts: PackedTexts, chunk_bytes: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield scores, indices, starts, ends and adjacency flags for the undecided tokens ending in each chunk."""
        file_kinds = _file_kinds(count_file_markers(texts))
        token_offset = 0
        pending_token_start = 0
        for chunk_start in range(0, len(texts.data) or 1, chunk_bytes):
            window_start = max(chunk_start - _MARGIN_BYTES, 0)
            chunk_end = chunk_start + chunk_bytes
            tokens = _Tokens(
                _slice_texts(texts, window_start, chunk_end + _MARGIN_BYTES), file_kinds
            )
            scores = self.crf.emissions(tokens.features(self.lexicon))
            ends = tokens.ends + window_start
            starts = np.where(
                tokens.starts + window_start < chunk_start,
                pending_token_start,
                tokens.starts + window_start,
            )
            low, high = np.searchsorted(ends, [chunk_start, chunk_end], "right")
            candidates = low + np.flatnonzero(self.crf.undecided(scores[low:high]))
            yield scores[candidates], candidates - low + token_offset, starts[
                candidates
            ], ends[candidates], tokens.glued[candidates]
            token_offset = token_offset + high - low
            pending_token_start = starts[high] if high < len(starts) else chunk_end


def count_file_markers(texts: PackedTexts) -> np.ndarray:
    """Return each text's byte length, followed by its count for each character group in :data:`FILE_MARKERS`."""
    counts = np.zeros((len(texts.lengths), 1 + len(FILE_MARKERS)), np.int64)
    for chunk_start in range(0, len(texts.data), PIECE_BYTES):
        chunk = _slice_texts(texts, chunk_start, chunk_start + PIECE_BYTES)
        masks = (
            np.isin(_BYTES, list(marker_chars.encode())).take(chunk.data)
            for marker_chars in FILE_MARKERS
        )
        counts += np.column_stack(
            [
                chunk.lengths,
                *(sum_segments(mask, chunk.offsets, np.int64) for mask in masks),
            ]
        )
    return counts


def _file_kinds(counts: np.ndarray) -> np.ndarray:
    assignment_bins, digit_bins = np.digitize(
        counts[:, 1:] / np.maximum(counts[:, :1], 1), _MARKER_RATIO_THRESHOLDS
    ).T
    return assignment_bins * (len(_MARKER_RATIO_THRESHOLDS) + 1) + digit_bins


def _slice_texts(texts: PackedTexts, start: int, end: int) -> PackedTexts:
    """Clip each text to the byte range ``[start, end)`` of the packed buffer."""
    return PackedTexts(
        texts.data[start:end], np.clip(texts.offsets, start, end) - start
    )


class _Tokens:
    """A tokenized batch of texts, where ``offsets`` delimits each text's tokens."""

    def __init__(self, texts: PackedTexts, file_kinds: np.ndarray):
        self._texts = texts
        self._file_kinds = file_kinds
        self._classes = _CHAR_CLASS_BY_BYTE.take(texts.data)
        self.starts, self.ends = texts.runs(
            ~is_space(texts.data), sticky=self._classes > 0
        )
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self._text = np.repeat(
            np.arange(len(texts.lengths), dtype=np.int32), np.diff(self.offsets)
        )
        self.words = hash_spans(texts.lowered().data, self.starts, self.ends)
        self.glued = self._shifted(self.ends + 1, -1) == self.starts + 1

    def features(self, lexicon: np.ndarray) -> np.ndarray:
        """Return each token's weight index for every feature template."""
        char_classes, run_shapes = self._shapes(self.starts, self.ends)
        shapes = np.where(
            char_classes > 0,
            run_shapes,
            _N_RUN_SHAPES + self._texts.data[self.starts].astype(int),
        )
        shapes = 2 * shapes + self.glued
        word_ids = (
            pc.index_in(self.words, pa.array(lexicon)).fill_null(-1).to_numpy() + 1
        )
        templates = [
            *(self._shifted(shapes, offset) for offset in _SHAPE_OFFSETS),
            *(self._shifted(word_ids, offset) for offset in _WORD_OFFSETS),
            *self._fields(word_ids, char_classes > 0),
            self._file_kinds[self._text] * 16 + char_classes,
        ]
        return np.stack(templates) + np.cumsum([0, *_TEMPLATE_SIZES[:-1]])[:, None]

    def _shapes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's character class bitmask and shape. Assumes no letters or digits occur between spans."""
        left = self._classes[:-1]
        right = self._classes[1:]
        is_transition = np.append((left != right) & (left > 0) & (right > 0), False)
        char_classes = np.bitwise_or.reduceat(self._classes, starts)
        n_transitions = np.add.reduceat(is_transition, starts, dtype=int)
        bins = _TRANSITION_BINS.take(
            n_transitions, mode="clip"
        ) * 8 + _LENGTH_BINS.take(ends - starts, mode="clip")
        return char_classes, bins * 16 + char_classes

    def _fields(
        self, word_ids: np.ndarray, is_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's field shape (with first/last token flags) and the word preceding its field."""
        starts, ends = self._texts.runs(
            ~is_space(self._texts.data), sticky=_IS_FIELD_BYTE.take(self._texts.data)
        )
        is_field_start = np.zeros(len(self._classes), bool)
        is_field_start[starts] = True
        is_first_token = is_field_start[self.starts]
        field_indices = np.cumsum(is_first_token) - 1
        last_word_indices = np.maximum.accumulate(
            np.where(is_word, np.arange(len(word_ids)), 0)
        )
        prev_word_ids = self._shifted(
            np.where(
                self._text[last_word_indices] == self._text,
                word_ids[last_word_indices],
                0,
            ),
            -1,
        )
        shapes = self._shapes(starts, ends)[1][field_indices]
        return (
            4 * shapes + 2 * is_first_token + (ends[field_indices] == self.ends),
            prev_word_ids[is_first_token][field_indices],
        )

    def _shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token, or 0 if that falls outside its text."""
        shifted = np.zeros_like(values)
        n_pairs = max(len(values) - abs(offset), 0)
        dst, src = (
            slice(start, start + n_pairs) for start in (max(-offset, 0), max(offset, 0))
        )
        shifted[dst] = values[src] * (self._text[src] == self._text[dst])
        return shifted
