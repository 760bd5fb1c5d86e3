"""A linear-chain conditional random field (Lafferty et al., 2001) with begin/inside/outside (BIO) tags.

Sequences are concatenated and processed as a batch, one time step at a time. Each is implicitly padded
with an outside tag at both ends. ``features`` is a matrix of weight indices, with one row per feature
template and one column per token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_N_STEPS = 80
_LEARNING_RATE = 0.5
# Gaussian prior (L2) strengths. Keeping transition weights small lets most tokens skip the Viterbi search.
_WEIGHT_PRIOR, _TRANSITION_PRIOR = 0.1, 20.0


@dataclass(frozen=True)
class Crf:
    """A CRF with one emission weight per feature and tag, and one transition weight per pair of tags."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        n_features: int,
    ) -> Crf:
        """Maximise the conditional likelihood of ``tags`` using AdaGrad with forward-backward gradients."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        ends = offsets[1:][np.diff(offsets) > 0]
        prev_tags = np.roll(tags, 1)
        prev_tags[starts] = OUTSIDE
        observed_counts = np.zeros((len(TAGS), len(TAGS)))
        np.add.at(observed_counts, (prev_tags, tags), 1)
        np.add.at(observed_counts, (tags[ends - 1], OUTSIDE), 1)

        model = cls(
            np.zeros((n_features, len(TAGS)), np.float32),
            np.zeros((len(TAGS), len(TAGS)), np.float32),
        )
        params = model.weights, model.transitions
        grad_sq_sums = [np.ones(param.shape) for param in params]
        for _ in range(_N_STEPS):
            marginals, expected_counts = model.expectations(features, starts, ends)
            residuals = (
                np.tile((tags == tag) - marginals[:, tag], len(features))
                for tag in TAGS
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(features.ravel(), resid, n_features)
                    for resid in residuals
                ]
            )
            gradients = (
                weight_grad - _WEIGHT_PRIOR * model.weights,
                observed_counts
                - expected_counts
                - _TRANSITION_PRIOR * model.transitions,
            )
            for param, grad_sq_sum, gradient in zip(
                params, grad_sq_sums, gradients, strict=True
            ):
                grad_sq_sum += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        scores = np.zeros((features.shape[1], len(TAGS)), np.float32)
        for template in features:
            scores += self.weights.take(template, axis=0)
        return scores

    def expectations(
        self, features: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        scores = np.exp(self.emissions(features), dtype=np.float64)
        transitions = np.exp(self.transitions, dtype=np.float64)
        steps = _group_positions_by_step(starts, ends)
        prev_alpha, beta = np.zeros((2, *scores.shape))
        prev_alpha[starts, OUTSIDE], beta[ends - 1] = 1, transitions[:, OUTSIDE]
        for positions in steps:
            prev_alpha[positions] = _normalize_rows(
                prev_alpha[positions - 1] @ transitions * scores[positions - 1]
            )
        for positions in reversed(steps):
            beta[positions - 1] = _normalize_rows(
                (beta[positions] * scores[positions]) @ transitions.T
            )
        weighted_beta = scores * beta
        weighted_beta /= (prev_alpha @ transitions * weighted_beta).sum(
            axis=1, keepdims=True
        )
        marginals = prev_alpha @ transitions * weighted_beta
        expected_counts = prev_alpha.T @ weighted_beta * transitions
        expected_counts[:, OUTSIDE] += marginals[ends - 1].sum(axis=0)
        return marginals, expected_counts

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags using the Viterbi algorithm.

        A token is always tagged outside if its outside score leads by more than the maximum transition
        gain. Searching only the spans between such tokens finds the same path faster.
        """
        scores = self.emissions(features)
        candidates = np.flatnonzero(self.undecided(scores))
        tags = np.full(len(scores), OUTSIDE, np.int8)
        is_continuation = (np.diff(candidates, prepend=-2) == 1) & ~np.isin(
            candidates, offsets
        )
        tags[candidates] = self.best_paths(scores[candidates], is_continuation)
        return tags

    def undecided(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of tokens that could be tagged begin or inside on the best path, given :meth:`emissions`."""
        two_step_scores = self.transitions[:, :, None] + self.transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max()
        return (
            scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE])
            <= max_gain
        )

    def best_paths(self, scores: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Run the Viterbi search. ``is_continuation`` is false for tokens that start a new sequence."""
        scores = scores.copy()
        transitions = self.transitions
        starts = np.flatnonzero(~is_continuation)
        last_positions = np.flatnonzero(~np.append(is_continuation, False)[1:])
        steps = _group_positions_by_step(starts, last_positions + 1)
        backpointers = np.zeros(scores.shape, np.int8)
        scores[starts] += transitions[OUTSIDE]
        for positions in steps:
            path_scores = scores[positions - 1][:, :, None] + transitions
            backpointers[positions] = path_scores.argmax(axis=1)
            scores[positions] += path_scores.max(axis=1)
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[last_positions] = (
            scores[last_positions] + transitions[:, OUTSIDE]
        ).argmax(axis=1)
        for positions in reversed(steps):
            tags[positions - 1] = backpointers[positions, tags[positions]]
        return tags


def _group_positions_by_step(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Group token positions across sequences by time step, starting from each sequence's second token."""
    longest_first = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    batch_sizes = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    return [
        starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes, 1)
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
