"""A class-based n-gram model: P(word | history) = P(class | previous classes) P(word | class).

See Brown et al., "Class-Based n-gram Models of Natural Language" (1992). Counts use the full training corpus.
Each text is tokenized into words, with A-Z lowercased, followed by one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.llm.arrays import (
    to_binary_array,
    map_texts,
    to_byte_buffer,
    iter_slices,
    split_words,
    segment_sum,
)
from quotemill.llm.count_matrix import build_count_matrix
from quotemill.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    compute_neighbour_gains,
)
from quotemill.session import materialize

# Reserved token ids, which double as class ids: out-of-lexicon word and end of text.
RARE, END, RESERVED = 0, 1, 2
# Words never contain whitespace, so this sentinel cannot collide with a real word.
END_TOKEN = " "
PSEUDO_COUNT = 0.1
# The number of occurrences at which a history's own counts get the same weight as the lower-order estimate.
BACKOFF_WEIGHT = 200.0


@dataclass(frozen=True)
class ClassNgramModel:
    """A fitted class-based n-gram model.

    ``vocabulary`` holds every training ``word`` and its ``count``, and is never collected to the driver. ``lexicon``
    holds the most frequent words. ``counts`` and ``classes`` are indexed by token id, which is a word's lexicon index
    offset by the reserved ids. ``masses`` are the smoothed token counts per class, and ``transitions`` has one axis per
    history position and one for the next class.
    """

    vocabulary: DataFrame
    train_tokens: int
    train_words: int
    lexicon: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    masses: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs`` (doc_id, text) under the model.

        ``n_tokens`` is the token count and ``n_known`` the number of tokens seen in training. ``score`` is the log10
        probability of the full text and ``perplexity`` is the inverse geometric mean probability per token.
        ``base_score`` is the log10 probability under the smoothed unigram model. All unknown words share one
        pseudo-count. Counts for out-of-lexicon words come from a join, where no word is frequent enough to cause skew.

        A null or blank text is scored as just the end token. Rows with null or duplicate ids are scored independently,
        and empty input returns no rows.
        """
        lexicon = self.lexicon
        counts = self.counts
        classes = self.classes
        order = self.transitions.ndim
        log_class_weights = np.log10(self.transitions / self.masses).ravel()
        class_count = len(self.masses)
        log_count_ratios = np.log10(1 + counts / PSEUDO_COUNT)

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens, offsets, rare_words = _encode(texts, lexicon)
            histories, current = _class_ngrams(tokens, classes, class_count, order)
            rare_offsets = np.append(
                0, np.cumsum(segment_sum(tokens == RARE, offsets))
            ).astype(np.int32)
            columns = {
                "n_tokens": np.diff(offsets),
                "n_known": segment_sum((counts > 0)[tokens], offsets),
                "lift": segment_sum(log_count_ratios[tokens], offsets),
                "per_count": segment_sum(
                    log_class_weights[histories * class_count + current], offsets
                ),
                "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
            }
            return pa.record_batch(columns).to_struct_array()

        schema = "n_tokens long, n_known long, lift double, per_count double, rare_words array<string>"
        partial_scores = docs.select(
            "doc_id", map_texts("text", lambda: score_batch, schema).alias("sums")
        )
        scored = materialize(
            partial_scores.selectExpr(
                "doc_id", "sums.*", "monotonically_increasing_id() AS serial"
            ),
            "scores",
        )
        rare_word_scores = (
            scored.selectExpr("serial", "explode(rare_words) AS word")
            .join(self.vocabulary, "word")
            .groupBy("serial")
            .agg(
                *aliased_columns(
                    rare_known="count(*)",
                    rare_lift=f"sum(log10(1 + count / {PSEUDO_COUNT}D))",
                )
            )
        )
        smoothed_total = self.train_tokens + PSEUDO_COUNT * (self.train_words + 1)
        log_counts_expr = (
            f"lift + coalesce(rare_lift, 0) + n_tokens * log10({PSEUDO_COUNT}D)"
        )
        return (
            scored.join(rare_word_scores, "serial", "left")
            .selectExpr(
                "doc_id",
                "n_tokens",
                "n_known + coalesce(rare_known, 0) AS n_known",
                f"{log_counts_expr} - n_tokens * log10({smoothed_total!r}D) AS base_score",
                f"{log_counts_expr} + per_count AS score",
            )
            .selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")
        )


def fit_class_model(
    docs: DataFrame,
    class_count: int = 64,
    order: int = 3,
    core_words: int = 2048,
    lexicon_words: int = 500_000,
    min_count: int = 3,
) -> ClassNgramModel:
    """Fit a model on the ``text`` column of ``docs``. Nulls are treated as empty, and rows are not deduplicated.

    The ``core_words`` most frequent words are clustered by running the exchange algorithm on their bigram counts. One
    distributed exchange step then assigns every other lexicon word to the class that best fits its neighbours.
    The lexicon holds the ``lexicon_words`` most frequent words seen at least ``min_count`` times, which bounds the data
    collected to the driver and sent to tasks. The remaining words keep their exact counts and share one class.
    Empty input returns a model with an empty vocabulary.
    """
    texts = docs.select("text")
    grouped_counts = texts.mapInArrow(_count_words, "word string, count long").groupBy(
        "word"
    )
    vocabulary = materialize(
        grouped_counts.agg(*aliased_columns(count="sum(count)")), "vocabulary"
    )
    train_tokens, train_words, end_token_count = vocabulary.selectExpr(
        "coalesce(sum(count), 0)",
        "count(*)",
        f"coalesce(max(count) FILTER (WHERE word = '{END_TOKEN}'), 0)",
    ).first()
    lexicon, word_counts = _get_most_frequent_words(
        vocabulary, lexicon_words, min_count
    )
    counts = np.concatenate([[0, end_token_count], word_counts])

    def encode_batch(text_batch: pa.Array) -> pa.Array:
        return to_binary_array(*_encode(text_batch, lexicon)[:2])

    corpus = materialize(
        texts.select(map_texts("text", lambda: encode_batch, "binary").alias("ids")),
        "token-ids",
    )
    classes = _cluster_words(
        corpus, len(counts), min(len(counts), RESERVED + core_words), class_count
    )

    # Give empty classes a tiny mass to avoid division by zero.
    masses = np.maximum(np.bincount(classes, counts + PSEUDO_COUNT, class_count), 1e-30)
    masses[RARE] += (
        train_tokens
        - counts.sum()
        + PSEUDO_COUNT * (train_words - np.count_nonzero(counts))
    )
    ngrams = build_count_matrix(
        corpus,
        lambda ids: _class_ngrams(_to_token_array(ids), classes, class_count, order),
        (class_count ** (order - 1), class_count),
    )
    transitions = _interpolate_probabilities(
        ngrams.reshape([class_count] * order), masses / masses.sum()
    )
    return ClassNgramModel(
        vocabulary,
        train_tokens,
        train_words,
        lexicon,
        counts,
        classes,
        masses,
        transitions,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch[0].cast(pa.string())):
            word_counts = split_words(pc.ascii_lower(texts)).values.value_counts()
            yield pa.record_batch(word_counts.flatten(), names=["word", "count"])
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(texts)]})


def _get_most_frequent_words(
    vocabulary: DataFrame, limit: int, min_count: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``limit`` words and their counts, most frequent first. Ties are included or excluded together."""
    words = vocabulary.filter(f"count >= {min_count:d} AND word <> '{END_TOKEN}'")
    count_histogram = words.groupBy("count").agg(*aliased_columns(words="count(*)"))
    ranked = count_histogram.selectExpr(
        "count", "sum(words) OVER (ORDER BY count DESC) AS rank"
    )
    cutoff_count = (
        ranked.filter(f"rank > {limit:d}")
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    table = (
        words.filter(f"count > {cutoff_count}")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return table["word"].combine_chunks().cast(pa.string()), table["count"].to_numpy()


def _encode(
    texts: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the concatenated token ids of all texts, the per-text offsets, and the out-of-lexicon words."""
    words = split_words(pc.ascii_lower(texts))
    indices = pc.index_in(words.values, lexicon)
    offsets = words.offsets.to_numpy()
    tokens = np.insert(
        indices.fill_null(RARE - RESERVED).to_numpy() + RESERVED, offsets[1:], END
    ).astype("<i4")
    return (
        tokens,
        offsets + np.arange(len(offsets)),
        words.values.filter(indices.is_null()),
    )


def _to_token_array(ids: pa.Array) -> np.ndarray:
    return to_byte_buffer(ids)[0].view("<i4")


def _class_ngrams(
    tokens: np.ndarray, classes: np.ndarray, class_count: int, order: int
) -> tuple[np.ndarray, ...]:
    """Return each token's class history, encoded as one integer, and its class. Histories are left-padded with END."""
    current = previous = classes[tokens]
    histories = np.zeros(len(tokens), np.int32)
    for lag in range(1, order):
        # The last token is always END, so rolling it to the front pads the first text like any other.
        previous = np.where((previous == END) & (lag > 1), END, np.roll(current, lag))
        histories += previous * class_count ** (lag - 1)
    return histories, current


def _cluster_words(
    corpus: DataFrame, vocab_size: int, core_size: int, class_count: int
) -> np.ndarray:
    """Return the class assignment for each token id."""

    def extract_core_bigrams(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = _to_token_array(ids)
        tokens = np.where(tokens < core_size, tokens, RARE)
        return np.roll(tokens, 1), tokens

    bigrams = build_count_matrix(
        corpus, extract_core_bigrams, (core_size, core_size)
    ).astype(np.float64)
    core_classes = run_exchange_clustering(bigrams, class_count, RESERVED)
    class_bigrams = count_class_bigrams(bigrams, core_classes, class_count)
    gains = compute_neighbour_gains(class_bigrams)
    class_mask = np.where(
        (class_bigrams.sum(axis=0) == 0) | (np.arange(class_count) == END), -np.inf, 0
    )
    classes = np.pad(
        core_classes, (0, vocab_size - core_size), constant_values=RARE
    ).astype(np.int32)

    def extract_neighbour_classes(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = _to_token_array(ids)
        positions = np.flatnonzero(tokens >= core_size)
        neighbour_columns = [
            classes[tokens[positions - 1]],
            class_count + classes[tokens[positions + 1]],
        ]
        return np.tile(tokens[positions], 2), np.concatenate(neighbour_columns)

    best_classes = build_count_matrix(
        corpus,
        extract_neighbour_classes,
        (vocab_size, 2 * class_count),
        lambda counts: (counts @ gains + class_mask).argmax(1),
    )
    return np.concatenate([core_classes, best_classes[core_size:]]).astype(np.int32)


def _interpolate_probabilities(ngrams: np.ndarray, unigrams: np.ndarray) -> np.ndarray:
    """Estimate P(class | history), recursively using the lower-order estimate as the prior."""
    if ngrams.ndim == 1:
        return unigrams
    lower_order = _interpolate_probabilities(ngrams.sum(axis=0), unigrams)
    return (ngrams + BACKOFF_WEIGHT * lower_order) / (
        ngrams.sum(axis=-1, keepdims=True) + BACKOFF_WEIGHT
    )
