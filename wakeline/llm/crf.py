"""A linear-chain conditional random field over categorical token features (Lafferty, McCallum and Pereira 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakeline.llm.optimize import minimize
from wakeline.llm.texts import offsets

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Forbid transitions from OUTSIDE to INSIDE. OUTSIDE is also the start state of every sequence.
_TRANSITION_MASK = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]])


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``emissions`` weights indexed by [feature, tag] and ``transitions`` by [previous tag, tag].

    Features are passed as an array with a row per feature template and a column per token. Sequences
    are concatenated along the token axis and must be non-empty.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(self.emissions.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most probable tags for every sequence.

        In most sequences no token can score higher with a tag other than OUTSIDE, even with the best
        incoming and outgoing transitions. Viterbi decoding is skipped for those sequences.
        """
        scores = self.scores(features)
        bounds = offsets(lengths)
        gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_gain = gains.max(axis=0) + np.maximum(gains[:, OUTSIDE], 0)
        upper_bound = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        for index in np.unique(
            np.searchsorted(
                bounds, np.flatnonzero(upper_bound >= scores[:, OUTSIDE]), "right"
            )
        ):
            sequence = slice(bounds[index - 1], bounds[index])
            tags[sequence] = viterbi(
                scores[sequence].tolist(), self.transitions.T.tolist()
            )
        return tags


def viterbi(
    scores: list[list[float]], incoming_weights: list[list[float]]
) -> list[int]:
    """Return the best tag path, given ``scores`` indexed by [token, tag] and ``incoming_weights`` by [tag, previous tag]."""
    outside, begin, inside = 0.0, -np.inf, -np.inf
    backpointers = []
    for token_scores in scores:
        best_incoming = [
            max((outside + o, OUTSIDE), (begin + b, BEGIN), (inside + i, INSIDE))
            for o, b, i in incoming_weights
        ]
        backpointers.append(bytes(prev_tag for _, prev_tag in best_incoming))
        outside, begin, inside = (
            total + score for (total, _), score in zip(best_incoming, token_scores)
        )
    path = [max((outside, OUTSIDE), (begin, BEGIN), (inside, INSIDE))[1]]
    for prev_tags in backpointers[:0:-1]:
        path.append(prev_tags[path[-1]])
    return path[::-1]


def train(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    size: int,
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF to ``tags`` by maximum conditional likelihood with an L2 ``penalty``. Feature IDs must be below ``size``."""
    feature_ids, features = np.unique(features, return_inverse=True)
    starts = offsets(lengths)[:-1]
    timesteps = [
        starts[lengths > position] + position for position in range(lengths.max())
    ]
    prev_tags = np.roll(tags, 1)
    prev_tags[starts] = OUTSIDE
    observed = np.bincount(
        prev_tags * len(TAGS) + tags, minlength=_TRANSITION_MASK.size
    ).reshape(_TRANSITION_MASK.shape)

    def unpack(weights: np.ndarray) -> LinearChainCRF:
        rows = weights.reshape(-1, len(TAGS))
        return LinearChainCRF(rows[len(TAGS) :], rows[: len(TAGS)] + _TRANSITION_MASK)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(weights)
        scores = model.scores(features)
        gold_indices = (np.arange(len(tags)), tags)
        log_partition, score_grad, expected = _forward_backward(
            scores, model.transitions, timesteps
        )
        score_grad[gold_indices] -= 1
        emission_grad = [
            sum(np.bincount(row, grad, len(feature_ids)) for row in features)
            for grad in score_grad.T.copy()
        ]
        neg_log_likelihood = (
            log_partition
            - scores[gold_indices].sum()
            - (observed * model.transitions).sum()
        )
        gradient = np.concatenate(
            [expected - observed, np.transpose(emission_grad)]
        ).ravel()
        return (
            neg_log_likelihood + penalty / 2 * weights @ weights,
            gradient + penalty * weights,
        )

    model = unpack(
        minimize(
            loss,
            np.zeros((len(TAGS) + len(feature_ids)) * len(TAGS)),
            max_steps=80,
            tolerance=1e-4,
        )
    )
    emissions = np.zeros((size, len(TAGS)), np.float32)
    emissions[feature_ids] = model.emissions
    return LinearChainCRF(emissions, model.transitions)


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, each token's tag marginals, and the expected transition counts.

    ``timesteps[t]`` holds the indices of the tokens at position ``t`` across all sequences.
    """
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_scores)
    scale = np.empty_like(max_scores)
    for position, tokens in enumerate(timesteps):
        unscaled = (
            forward[tokens - 1] @ exp_transitions
            if position
            else exp_transitions[OUTSIDE]
        ) * exp_scores[tokens]
        scale[tokens] = total = unscaled.sum(axis=1, keepdims=True)
        forward[tokens] = unscaled / total

    backward = np.ones_like(exp_scores)
    expected = np.zeros_like(exp_transitions)
    for tokens in timesteps[:0:-1]:
        weighted_backward = exp_scores[tokens] * backward[tokens] / scale[tokens]
        backward[tokens - 1] = weighted_backward @ exp_transitions.T
        expected += forward[tokens - 1].T @ weighted_backward * exp_transitions
    marginals = forward * backward
    expected[OUTSIDE] += marginals[timesteps[0]].sum(axis=0)
    return np.log(scale).sum() + max_scores.sum(), marginals, expected
