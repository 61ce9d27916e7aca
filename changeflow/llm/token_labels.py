"""Infer token-level labels from document-level annotations (weak supervision)."""

import numpy as np

from changeflow.llm.crf import PREFIX_BYTES, TokenSequences, extract_word_features

# Minimum ratio of a cue's frequency in flagged text to its frequency in unflagged text.
MIN_LIFT = 20.0


def label_tokens(texts: TokenSequences, flagged: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that match a cue and belong to a flagged text.

    A *cue* is a word or word prefix that is significantly overrepresented in flagged texts. No
    tokens are labelled unless both flagged and unflagged texts are present.
    """
    text_indices = np.repeat(np.arange(len(flagged)), np.diff(texts.bounds))
    in_flagged = flagged[text_indices]
    if in_flagged.all() or not in_flagged.any():
        return np.zeros(len(texts.tokens), bool)

    features = extract_word_features(texts.vocabulary)[:, : 1 + len(PREFIX_BYTES)]
    _, feature_ids = np.unique(features, return_inverse=True)

    def count_features(mask: np.ndarray) -> np.ndarray:
        word_counts = _count_distinct_contexts(
            texts.tokens[mask], text_indices[mask], len(features)
        )
        return np.bincount(feature_ids.ravel(), word_counts.repeat(features.shape[1]))

    is_cue = _is_significant(count_features(in_flagged), count_features(~in_flagged))
    return is_cue[feature_ids].any(axis=1)[texts.tokens] & in_flagged


def _count_distinct_contexts(
    tokens: np.ndarray, text_indices: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Count each word's occurrences whose text, previous token and next token are all new for it.

    Words in a heavily duplicated text therefore count once, even if the copies are near-duplicates.
    """
    new_context_counts = np.zeros(len(tokens), np.int8)
    contexts = (text_indices, np.roll(tokens, 1), np.roll(tokens, -1))
    for context in contexts:
        _, first_indices = np.unique(
            context.astype(np.int64) * vocab_size + tokens, return_index=True
        )
        new_context_counts[first_indices] += 1
    return np.bincount(
        tokens[new_context_counts == len(contexts)], minlength=vocab_size
    )


def _is_significant(n_flagged: np.ndarray, n_unflagged: np.ndarray) -> np.ndarray:
    """Return a mask of the features that reach ``MIN_LIFT`` and are statistically significant.

    Significance requires a likelihood ratio above the number of features seen more than once.
    """
    base_rate = n_flagged.sum() / (n_flagged.sum() + n_unflagged.sum())
    rate = n_flagged / (n_flagged + n_unflagged)
    log_likelihood_ratio = n_flagged * np.log(np.maximum(rate, 1e-12) / base_rate)
    log_likelihood_ratio += n_unflagged * np.log(
        np.maximum(1 - rate, 1e-12) / (1 - base_rate)
    )
    is_significant = log_likelihood_ratio > np.log(
        2 + np.sum(n_flagged + n_unflagged > 1)
    )
    return is_significant & (
        n_flagged / base_rate >= MIN_LIFT * n_unflagged / (1 - base_rate)
    )
