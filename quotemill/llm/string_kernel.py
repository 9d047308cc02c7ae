"""Gap-weighted subsequence kernel for words, and a support vector machine trained on its Nyström features.

See Lodhi et al., "Text Classification using String Kernels" (2002), and Williams and Seeger, "Using the Nyström Method
to Speed Up Kernel Machines" (2001).
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import iter_slices

ORDER = 3
MAX_GAPS = 2
GAP_DECAY = 0.7
FEATURE_BITS = 44
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_BYTES = 2 << 10


def subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words' L2-normalized sparse feature vectors as (word index, feature id, weight) arrays.

    A feature is a subsequence of ``ORDER`` characters, including the word boundary markers. Each occurrence is weighted
    by a factor of ``GAP_DECAY`` per skipped character, so an inserted character weakens a match without breaking it.
    """
    padded_words = [f" {word} " for word in words.to_pylist()]
    code_points = np.frombuffer(
        "".join(padded_words).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    char_to_word = np.repeat(
        np.arange(len(padded_words), dtype=np.uint64), list(map(len, padded_words))
    )
    keys = []
    for offsets in combinations(range(1, ORDER + MAX_GAPS), ORDER - 1):
        starts = np.flatnonzero(
            char_to_word[: -offsets[-1]] == char_to_word[offsets[-1] :]
        )
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (0, *offsets):
            hashes = (hashes + code_points[starts + offset]) * HASH_MULTIPLIER
        keys.append(
            (char_to_word[starts] << FEATURE_BITS | hashes >> 64 - FEATURE_BITS) << 3
            | offsets[-1] + 1 - ORDER
        )
    sorted_keys = np.sort(np.concatenate(keys)).astype(np.int64)
    group_starts = np.flatnonzero(np.diff(sorted_keys >> 3, prepend=-1))
    weights = np.add.reduceat(
        (GAP_DECAY ** np.arange(MAX_GAPS + 1))[sorted_keys & 7], group_starts
    )
    word_indices, feature_ids = np.divmod(
        sorted_keys[group_starts] >> 3, 1 << FEATURE_BITS
    )
    return (
        word_indices,
        feature_ids,
        weights / np.sqrt(np.bincount(word_indices, weights * weights))[word_indices],
    )


class Landmarks:
    """A small set of landmark words. Any word is represented by its kernel similarity to each of them."""

    def __init__(self, words: pa.Array):
        self.words = words
        word_indices, feature_ids, weights = subsequence_features(words)
        order = np.argsort(feature_ids, kind="stable")
        self._owners = word_indices[order]
        self._weights = weights[order]
        self._features, self._firsts, self._sizes = np.unique(
            feature_ids[order], return_index=True, return_counts=True
        )

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of consecutive words.

        The kernel is the squared dot product of the feature vectors, so shared subsequences count for more in
        combination than individually.
        """
        for batch in iter_slices(words, WORD_BYTES):
            word_indices, feature_ids, weights = subsequence_features(batch)
            positions = np.minimum(
                np.searchsorted(self._features, feature_ids), len(self._features) - 1
            )
            match_counts = np.where(
                self._features[positions] == feature_ids, self._sizes[positions], 0
            )
            match_indices = np.repeat(
                self._firsts[positions] - np.cumsum(match_counts) + match_counts,
                match_counts,
            ) + np.arange(match_counts.sum())
            flat_indices = (
                np.repeat(word_indices * len(self.words), match_counts)
                + self._owners[match_indices]
            )
            dot_products = np.bincount(
                flat_indices,
                np.repeat(weights, match_counts) * self._weights[match_indices],
                len(batch) * len(self.words),
            )
            yield np.square(dot_products, out=dot_products).reshape(len(batch), -1)

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps kernel values to Nyström features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.kernel(self.words)))
        )
        is_significant = eigenvalues > 1e-4
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def fit_svm(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    max_steps: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss using damped Newton steps, and return its weights and bias.

    Minimizes |w|^2 / 2 + sum(sample_weight * max(0, 1 - label * (w @ x + b))^2), where each label is -1 or +1.
    """
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    )
    l2_penalties = np.append(np.ones(features.shape[1]), 1e-6)

    def compute_loss(params: np.ndarray) -> float:
        return (
            l2_penalties @ params**2 / 2
            + sample_weights @ np.maximum(0, 1 - signed_features @ params) ** 2
        )

    solution = np.zeros(signed_features.shape[1])
    for _ in range(max_steps):
        is_active = signed_features @ solution < 1
        weighted_features = signed_features[is_active].T * sample_weights[is_active]
        step = (
            np.linalg.solve(
                np.diag(l2_penalties / 2)
                + weighted_features @ signed_features[is_active],
                weighted_features.sum(axis=1),
            )
            - solution
        )
        while (
            compute_loss(solution + step) > compute_loss(solution)
            and abs(step).max() > 1e-9
        ):
            step /= 2
        solution += step
        if abs(step).max() < 1e-6:
            break
    return solution[:-1], solution[-1]
