"""Exchange clustering of words into classes to maximise the likelihood of a class bigram model.

See Kneser and Ney, "Improved Clustering Techniques for Class-Based Statistical Language Modelling" (1993).
"""

import numpy as np


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(class_count)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood from class bigram counts."""
    return (
        _n_log_n(class_bigrams).sum()
        - _n_log_n(class_bigrams.sum(axis=0)).sum()
        - _n_log_n(class_bigrams.sum(axis=1)).sum()
    )


def run_exchange_clustering(
    bigrams: np.ndarray, class_count: int, reserved: int, max_sweeps: int = 10
) -> np.ndarray:
    """Assign a class to each word of a square bigram count matrix. The first ``reserved`` words get singleton classes.

    Each sweep moves every other word to the class with the highest likelihood gain. Stops when no assignment changes,
    or after ``max_sweeps`` sweeps.
    """
    words = np.arange(len(bigrams))
    classes = np.where(
        words < reserved,
        words,
        reserved + (words - reserved) % (class_count - reserved),
    )
    class_bigrams = count_class_bigrams(bigrams, classes, class_count)
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in words[reserved:]:
            current_class = classes[word]
            self_count = bigrams[word, word]
            following = np.bincount(classes, bigrams[word], class_count)
            preceding = np.bincount(classes, bigrams[:, word], class_count)
            following[current_class] -= self_count
            preceding[current_class] -= self_count
            _add_word_to_class(
                class_bigrams, current_class, -following, -preceding, -self_count
            )
            gains = _compute_class_gains(
                class_bigrams, following, preceding, self_count
            )
            best_class = reserved + gains[reserved:].argmax()
            classes[word] = (
                best_class
                if gains[best_class] > gains[current_class]
                else current_class
            )
            _add_word_to_class(
                class_bigrams, classes[word], following, preceding, self_count
            )
        if (classes == previous_classes).all():
            break
    return classes


def compute_neighbour_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Compute one neighbour's contribution to a word's likelihood gain in each class.

    Assumes the word is too rare to change the class counts. The result has one row per left-neighbour class, followed
    by one row per right-neighbour class.
    """
    smoothed = class_bigrams + 1 / len(class_bigrams)
    log_ratios = np.log(
        smoothed / smoothed.sum(axis=0) / smoothed.sum(axis=1, keepdims=True)
    )
    return np.vstack([log_ratios, log_ratios.T])


def _add_word_to_class(
    class_bigrams: np.ndarray,
    target: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[target] += following
    class_bigrams[:, target] += preceding
    class_bigrams[target, target] += self_count


def _compute_class_gains(
    class_bigrams: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Compute the exact change in log likelihood from adding a word to each class."""
    baseline = _n_log_n(class_bigrams)
    cell_gains = (
        _n_log_n(class_bigrams + following)
        - baseline
        + (_n_log_n(class_bigrams + preceding[:, None]) - baseline).T
    )
    np.fill_diagonal(
        cell_gains,
        _n_log_n(class_bigrams.diagonal() + following + preceding + self_count)
        - baseline.diagonal(),
    )
    gains = cell_gains.sum(axis=1)
    for totals, added in (
        (class_bigrams.sum(axis=1), following.sum()),
        (class_bigrams.sum(axis=0), preceding.sum()),
    ):
        gains -= _n_log_n(totals + added + self_count) - _n_log_n(totals)
    return gains


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
