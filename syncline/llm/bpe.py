"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, i.e.
is the encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Of the tokens that match the end of a prefix, exactly one is therefore compatible with the last token of
the preceding bytes. A table of these last tokens determines the encoding of every prefix, and remains
valid up to the first changed byte.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from syncline.llm.arrays import PackedTexts, is_space

# Pre-tokenization pattern published with the GPT-2 vocabulary. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 1 << 20

# SPLIT_PATTERN always splits at the start of a whitespace run, regardless of the surrounding context.
_SAFE_SPLIT_PATTERN = r"(?<=\S)(?=\s)"
_WHITESPACE_END_BYTES = [
    space.encode()[-1]
    for space in regex.findall(r"\s", "".join(map(chr, range(0x3001))))
]
_IS_WHITESPACE_END_BYTE = np.isin(np.arange(256), _WHITESPACE_END_BYTES)
_MAX_CACHE_ENTRIES = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary holding each token id's bytes and, if it has one, the id pair of its final merge."""

    tokens: list[bytes | None]
    halves: list[tuple[int, int] | None]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file with one base64 token and its rank per line. Ranks are used as token ids."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= MAX_TOKENS
        ):
            raise ValueError(
                f"{path} must rank every single byte, and all tokens below {MAX_TOKENS}"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        return cls(tokens, [_find_last_merge(token or b"", ranks) for token in tokens])


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == inf:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    if any(len(part) > 1 and ranks[part] > ranks[token] for part in parts):
        raise ValueError(
            f"token {ranks[token]} ranks before a token that it is merged from"
        )
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class _BoundedCache(dict):
    """A memoization cache that evicts all entries when it is full."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


class Encoder:
    """A BPE encoder that matches tiktoken's output without special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._halves = vocabulary.halves
        self._lengths = [len(token or b"") for token in self._tokens]
        self._longest = max(self._lengths)
        self._ids = {token: rank for rank, token in enumerate(self._tokens)}
        self._merged = {pair: rank for rank, pair in enumerate(self._halves) if pair}
        self._made_at = [rank if pair else -1 for rank, pair in enumerate(self._halves)]
        self._endings = ahocorasick.Automaton()
        for rank, length in enumerate(self._lengths):
            if length == 1 or self._halves[rank]:
                self._endings.add_word(
                    self._tokens[rank].decode("latin-1"), (rank, length)
                )
        self._endings.make_automaton()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._stay_apart, self._packed_ids = _BoundedCache(
            self._check_pair
        ), _BoundedCache(self._encode_piece)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        return np.frombuffer(self._pack(text), np.int32)

    def encode_all(self, texts: PackedTexts) -> pa.ListArray:
        """Encode a batch of texts as token ids.

        Texts are split at the start of whitespace runs, and each distinct word is encoded once. Words are
        sorted for CPU cache locality, since adjacent words then look up the same token pairs.
        """
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = (
            is_space(texts.data[1:]) & ~_IS_WHITESPACE_END_BYTE[texts.data[:-1]]
        )
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = PackedTexts(texts.data, bounds).to_arrow().dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        packed = [
            self._pack(word.decode())
            for word in words.dictionary.take(order).to_numpy(zero_copy_only=False)
        ]
        ids = PackedTexts.of(
            pa.array(packed, pa.binary()).take(np.argsort(order)).take(words.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets[np.searchsorted(bounds, texts.offsets)] // 4,
            ids.data.view(np.int32),
        )

    def reencode(self, old_ids: np.ndarray, text: str) -> np.ndarray:
        """Encode ``text`` incrementally from a previous version's ids, re-encoding only the words around the edit."""
        old_tokens = [self._tokens[token_id] for token_id in old_ids]
        old_text = b"".join(old_tokens).decode()
        common_prefix = commonprefix([old_text, text])
        common_suffix = commonprefix(
            [version[len(common_prefix) :][::-1] for version in (old_text, text)]
        )[::-1]
        prev_split = regex.search(_SAFE_SPLIT_PATTERN, common_prefix, regex.REVERSE)
        next_split = regex.search(_SAFE_SPLIT_PATTERN, common_suffix)
        prefix = common_prefix[: prev_split.start()] if prev_split else ""
        suffix = common_suffix[next_split.start() :] if next_split else ""
        offsets = np.cumsum([0, *map(len, old_tokens)])
        start, end = np.searchsorted(
            offsets, [len(prefix.encode()), offsets[-1] - len(suffix.encode())]
        )
        return np.concatenate(
            [
                old_ids[:start],
                self.encode(text[len(prefix) : len(text) - len(suffix)]),
                old_ids[end:],
            ]
        )

    def extend(self, last_tokens: list[int], piece: bytes) -> list[int]:
        """Extend ``last_tokens`` in place to hold the last token of every prefix of ``piece``.

        Pass an empty table, the table from before an append, or the table truncated at the first edited byte.
        """
        is_compatible = self._stay_apart
        n_filled = len(last_tokens)
        for end, (token_id, length) in self._endings.iter(
            piece.decode("latin-1"), max(n_filled - self._longest, 0)
        ):
            if end == n_filled and (
                length > end
                or is_compatible[last_tokens[end - length] * MAX_TOKENS + token_id]
            ):
                last_tokens.append(token_id)
                n_filled += 1
        return last_tokens

    def ids_of_prefix(self, last_tokens: Sequence[int], n_bytes: int) -> list[int]:
        """Return the token ids of a piece's first ``n_bytes`` by backtracking through ``last_tokens``."""
        ids = []
        while n_bytes:
            ids.append(token_id := last_tokens[n_bytes - 1])
            n_bytes -= self._lengths[token_id]
        return ids[::-1]

    def _pack(self, text: str) -> bytes:
        return b"".join(map(self._packed_ids.__getitem__, self._split(text)))

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode()
        ids = (
            [self._ids[piece]]
            if piece in self._ids
            else self.ids_of_prefix(self.extend([], piece), len(piece))
        )
        return array("i", ids).tobytes()

    def _check_pair(self, pair_key: int) -> bool:
        """Return whether BPE encodes the pair's concatenated bytes as the same two tokens.

        Merges at the token boundary are undone in reverse order. The pair is incompatible if, at any step,
        the two subtokens at the boundary would have merged first. Ties go to the leftmost merge.
        """
        left, right = divmod(pair_key, MAX_TOKENS)
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit, left = left, self._halves[left][1]
            elif self._made_at[right] >= 0:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False
