"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

There are three backoff levels: class bigrams, class unigrams and shared unigrams. A level retains an n-gram only
if it is discriminative, meaning its frequency clearly differs between the classes. A retained n-gram contributes a
continuation count of one to the next level; any other contributes its full count. Rare or neutral n-grams
therefore get their probability from the shared counts, which avoids overstating their evidence for either class.
"""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.hashing import KeyIndex, combine_hashes
from tillbook.llm.ragged import RaggedArray

DISCOUNT = 0.75


@dataclass(frozen=True)
class NgramCounts:
    """Unigram and bigram counts, with one column per class. Only discriminative bigrams are included."""

    tokens: np.ndarray
    token_counts: np.ndarray
    is_telling: np.ndarray
    contexts: np.ndarray
    followers: np.ndarray
    pair_counts: np.ndarray


class ClassModels:
    """Per-class bigram models. All texts must end with the same token, which is also their first token's context."""

    def __init__(self, counts: NgramCounts) -> None:
        self._tokens = KeyIndex(counts.tokens)
        contexts = self._tokens.find(counts.contexts)
        next_tokens = self._tokens.find(counts.followers)
        in_vocab = (contexts >= 0) & (next_tokens >= 0)
        contexts = contexts[in_vocab]
        next_tokens = next_tokens[in_vocab]
        bigram_counts = counts.pair_counts[in_vocab]
        self._pairs = KeyIndex(
            combine_hashes(counts.contexts[in_vocab], counts.followers[in_vocab])
        )

        # The last row of every table is the default for unknown n-grams.
        unigrams = np.vstack([counts.token_counts, [0, 0]]).astype(float)
        is_discriminative = np.append(counts.is_telling, False)[:, None]
        self._pair_shares = np.vstack(
            [
                _discount_counts(bigram_counts) / np.maximum(unigrams[contexts], 1),
                [0, 0],
            ]
        )
        self._backoffs = np.ones_like(unigrams)
        np.subtract.at(self._backoffs, contexts, self._pair_shares[:-1])
        self._has_pairs = (self._backoffs < 1).any(axis=1)

        np.subtract.at(unigrams, next_tokens, bigram_counts - (bigram_counts > 0))
        shared_counts = np.where(is_discriminative, unigrams > 0, unigrams).sum(
            axis=1, keepdims=True
        )
        shared_probs = _interpolate_probabilities(
            shared_counts, True, 1 / len(shared_counts)
        )
        self._unigrams = _interpolate_probabilities(
            unigrams, is_discriminative, shared_probs
        )

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log of each text's probability, with one column per class."""
        tokens = self._tokens.find(texts.values)
        bigram_positions = np.flatnonzero(np.roll(self._has_pairs[tokens], 1))
        bigrams = self._pairs.find(
            combine_hashes(
                texts.values[bigram_positions - 1], texts.values[bigram_positions]
            )
        )
        class_scores = []
        for unigram_probs, backoffs, bigram_probs in zip(
            self._unigrams.T, self._backoffs.T, self._pair_shares.T
        ):
            probs = unigram_probs[tokens]
            probs[bigram_positions] = (
                bigram_probs[bigrams]
                + backoffs[tokens[bigram_positions - 1]] * probs[bigram_positions]
            )
            class_scores.append(texts.sums(np.log(probs)))
        return np.column_stack(class_scores)


def _discount_counts(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0)


def _interpolate_probabilities(
    counts: np.ndarray, keep_mask: np.ndarray | bool, backoff_probs: np.ndarray | float
) -> np.ndarray:
    """Discount and normalise each column's masked counts, distributing the remaining mass by ``backoff_probs``."""
    discounted_probs = (
        _discount_counts(counts) * keep_mask / np.maximum(counts.sum(axis=0), 1)
    )
    return discounted_probs + (1 - discounted_probs.sum(axis=0)) * backoff_probs
