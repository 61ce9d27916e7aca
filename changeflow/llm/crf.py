"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of the positive tokens' scores, plus ``coupling`` for each
pair of adjacent positive tokens. With two labels, the other transition weights only shift the bias.
"""

from dataclasses import dataclass

import numpy as np

from changeflow.llm.batches import Strings, sliding_uint64, ranges, sum_segments

# A word's features are its identity, prefixes, suffix and length.
PREFIX_BYTES = (4, 5, 6, 7)
SUFFIX_BYTES = 3

_LANE = 128
_MAX_SCORE = 30.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenSequences:
    """Texts encoded as vocabulary indices. ``bounds`` holds each text's offset into ``tokens``."""

    vocabulary: Strings
    tokens: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger holding the sorted feature keys seen on positive tokens and their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        texts: TokenSequences,
        labels: np.ndarray,
        iterations: int = 40,
        variance: float = 10.0,
    ) -> "Tagger":
        """Maximise the likelihood of the token labels under a Gaussian prior, using Rprop."""
        keys = extract_word_features(texts.vocabulary)
        vocab_size = len(texts.vocabulary)
        features = np.unique(keys[texts.tokens[labels]])
        indices = _lookup_feature_indices(features, keys)
        has_prev = _has_previous_token(texts.bounds)
        positive_pairs = np.sum(labels[1:] & labels[:-1] & has_prev[1:])

        # Parameter vector layout: feature weights, bias, coupling.
        params = np.zeros(len(features) + 2)
        params[-2] = np.log((labels.sum() + 1) / (len(labels) + 1))
        step_sizes = np.full(len(params), 0.2)
        prev_direction = np.zeros(len(params))
        for _ in range(iterations):
            scores = np.append(params[:-2], 0)[indices].sum(axis=1) + params[-2]
            p_token, p_pair = forward_backward(
                scores[texts.tokens], params[-1] * has_prev
            )
            residuals = np.bincount(texts.tokens, labels - p_token, vocab_size)
            weight_grad = np.bincount(
                indices.ravel(), residuals.repeat(indices.shape[1]), len(features) + 1
            )
            gradient = np.r_[
                weight_grad[:-1],
                residuals.sum(),
                positive_pairs - p_pair[has_prev[1:]].sum(),
            ]
            direction = np.sign(gradient - params / variance)
            sign_changed = direction * prev_direction < 0
            step_sizes = np.where(
                sign_changed, step_sizes / 2, np.minimum(step_sizes * 1.2, 1.0)
            )
            prev_direction = np.where(sign_changed, 0, direction)
            params += step_sizes * prev_direction
        return cls(features, params[:-2], *params[-2:])

    def word_scores(self, words: Strings) -> np.ndarray:
        indices = _lookup_feature_indices(self.features, extract_word_features(words))
        return np.append(self.weights, 0)[indices].sum(axis=1) + self.bias

    def marginals(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability that each token is positive, given its whole text's scores."""
        return forward_backward(scores, self.coupling * _has_previous_token(bounds))[0]


def extract_word_features(words: Strings) -> np.ndarray:
    """Return one row of feature keys per word.

    The top byte of each key holds its column index, so different feature types cannot collide.
    """
    lengths = words.lengths
    windows = sliding_uint64(words.data)

    def read_bytes(starts: np.ndarray, count: np.ndarray) -> np.ndarray:
        return windows[starts] & (1 << 8 * count.astype(np.uint64)) - 1

    byte_hashes = (ranges(np.ones_like(lengths), lengths) << 8 | words.data).view(
        np.uint64
    )
    for _ in range(2):
        byte_hashes *= _HASH_MULTIPLIER
        byte_hashes ^= byte_hashes >> 32
    suffix_lengths = np.minimum(lengths, SUFFIX_BYTES)
    keys = np.column_stack(
        [
            sum_segments(byte_hashes, words.offsets) >> 8,
            *(
                read_bytes(words.offsets[:-1], np.minimum(lengths, count))
                for count in PREFIX_BYTES
            ),
            read_bytes(words.offsets[1:] - suffix_lengths, suffix_lengths),
            lengths.astype(np.uint64),
        ]
    )
    return keys | np.arange(keys.shape[1], dtype=np.uint64) << 56


def forward_backward(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability that each token, and each adjacent pair, is positive.

    ``couplings[t]`` is the transition weight from token ``t - 1`` to ``t``, or 0 at a text's start.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.exp(couplings)
    forward = _compute_forward_odds(odds, transitions)
    backward = _compute_forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    unary = forward * backward / odds
    pairwise = forward[:-1] * transitions[1:] * backward[1:]
    return unary / (1 + unary), pairwise / (1 + forward[:-1] + backward[1:] + pairwise)


def _compute_forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds that each token is positive, given the tokens up to and including it.

    The chain is split into lanes that are processed in parallel. The first pass computes each
    lane's 2x2 transfer matrix. Chaining these gives each lane's initial odds for the second pass.
    """
    num_tokens = len(odds)
    odds, transitions = (
        np.append(values, np.ones(-num_tokens % _LANE)).reshape(-1, _LANE).T.copy()
        for values in (odds, transitions)
    )
    negative, positive = np.eye(2)[:, :, None].repeat(odds.shape[1], axis=2)
    for token_odds, transition in zip(odds, transitions):
        negative, positive = negative + positive, token_odds * (
            negative + transition * positive
        )
        scale = 1 / (negative[0] + positive[0])
        negative = negative * scale
        positive = positive * scale

    initial_odds, prev_odds = [], 0.0
    for lane in np.vstack([negative, positive]).T.tolist():
        neg_to_neg, pos_to_neg, neg_to_pos, pos_to_pos = lane
        initial_odds.append(prev_odds)
        prev_odds = (neg_to_pos + pos_to_pos * prev_odds) / (
            neg_to_neg + pos_to_neg * prev_odds
        )

    prev_odds = np.array(initial_odds)
    for token_odds, transition in zip(odds, transitions):
        token_odds *= (1 + transition * prev_odds) / (1 + prev_odds)
        prev_odds = token_odds
    return odds.T.ravel()[:num_tokens]


def _lookup_feature_indices(features: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``features``, or ``len(features)`` for unknown keys."""
    indices = np.searchsorted(features, keys)
    return np.where(
        np.append(features, np.uint64(0))[indices] == keys, indices, len(features)
    )


def _has_previous_token(bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are not the first in their text."""
    has_prev = np.ones(bounds[-1] + 1, bool)
    has_prev[bounds] = False
    return has_prev[:-1]
