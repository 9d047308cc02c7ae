"""Toxicity scoring with an SVM and a subsequence string kernel, approximated with Nyström landmarks.

The SVM is trained on labelled sentences, each represented by its most toxic word, which is re-selected on every
iteration; see Andrews et al., "Support Vector Machines for Multiple-Instance Learning" (2002). Sentences inherit their
document's label, but in a toxic document only the top-scoring sentence and those reaching a threshold count as toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import aliased_columns
from quotemill.llm.arrays import (
    ArrayFunction,
    WordCache,
    to_binary_array,
    map_texts,
    to_byte_buffer,
    split_words,
    segment_sum,
)
from quotemill.llm.sampling import sample_per_label
from quotemill.llm.string_kernel import Landmarks, fit_svm
from quotemill.operators.ordering import latest_per_key
from quotemill.session import materialize

# A sentence ends at a line break, at terminal punctuation followed by whitespace, or after 400 characters.
SENTENCE_PATTERN = r"(?:[^.!?\n]|[.!?](?=\S)){1,400}"
MAX_WORD_CHARACTERS = 48
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
IS_DIGIT_OR_PUNCTUATION = (
    np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])
    & ~IS_SPACE
)
# Normalized words contain no ASCII punctuation, so this can represent any inserted character.
OBFUSCATION_CHARACTER = "*"
STEM_CHARACTERS = 5
# At or above this margin, a word in a toxic document counts as toxic even if another word there scores higher.
SUSPECT_MARGIN = -0.5
CLEAN_WORDS_PER_FIT = 2000
# One abusive passage makes a document toxic regardless of its length. The passage score is capped, because
# additional toxic words beyond the cap add no signal.
PASSAGE_WORDS = 200
OVERSAMPLING_FACTOR = 4
NUM_FEATURES = 3


@dataclass(frozen=True)
class ToxicWordClassifier:
    """Word-level SVM. A margin is the weighted sum of a word's kernel values against ``landmarks``, plus ``bias``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's SVM margin, which is positive for words classified as toxic."""
        return (
            np.concatenate(
                [[], *(block @ self.weights for block in self.landmarks.kernel(words))]
            )
            + self.bias
        )

    def measurer(self) -> ArrayFunction:
        """Return a feature extractor for each text's maximum margin, log total score and maximum passage score."""
        cache = WordCache(lambda words: pa.array(self.margins(words)))

        def extract_features(texts: pa.Array) -> pa.Array:
            words = normalize_words(texts)
            indices, cached_margins = cache.look_up(words.values)
            margins = cached_margins.to_numpy().clip(-1, 1)[indices]
            offsets = words.offsets.to_numpy()
            word_scores = (margins - SUSPECT_MARGIN).clip(0, 1)
            hits = np.flatnonzero(word_scores)
            text_indices = np.searchsorted(offsets, hits, side="right") - 1
            prefix_sums = np.append(0, np.cumsum(word_scores[hits]))
            passage_ends = np.searchsorted(
                hits, np.minimum(hits + PASSAGE_WORDS, offsets[text_indices + 1])
            )
            max_passage_scores = np.zeros(len(texts))
            np.maximum.at(
                max_passage_scores,
                text_indices,
                prefix_sums[passage_ends] - prefix_sums[:-1],
            )
            max_margins = np.where(
                np.diff(offsets) > 0,
                np.maximum.reduceat(np.append(margins, -1), offsets[:-1]),
                -1,
            )
            features = np.column_stack(
                [
                    max_margins,
                    np.log1p(segment_sum(word_scores, offsets)),
                    max_passage_scores.clip(0, OVERSAMPLING_FACTOR),
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, features.size + 1, NUM_FEATURES), features.ravel()
            )

        return extract_features


@dataclass(frozen=True)
class ToxicityModel:
    """A word classifier and the logistic regression that maps its text features to a probability."""

    machine: ToxicWordClassifier | None
    slopes: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text is scored as having no toxic words."""
        if self.machine is None:
            return F.lit(float(_sigmoid(self.intercept)))

        def make_scorer() -> ArrayFunction:
            extract_features = self.machine.measurer()
            return lambda texts: pa.array(
                _sigmoid(
                    _as_matrix(extract_features(texts)) @ self.slopes + self.intercept
                )
            )

        return map_texts(text, make_scorer, "double")


def normalize_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words, removing ASCII digits and punctuation and joining spaced-out letters."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    data, offsets = _delete_positions(
        data, offsets, np.flatnonzero(IS_DIGIT_OR_PUNCTUATION[data])
    )
    is_space = IS_SPACE[data]
    is_single_char = is_space[:-2] & ~is_space[1:-1] & is_space[2:]
    joined = to_binary_array(
        *_delete_positions(
            data, offsets, np.flatnonzero(is_single_char[:-2] & is_single_char[2:]) + 2
        )
    ).view(pa.string())
    words = split_words(joined)
    if pc.any(pc.greater(pc.binary_length(words.values), MAX_WORD_CHARACTERS)).as_py():
        return split_words(
            pc.replace_substring_regex(
                joined, rf"[^ \t-\r]{{{MAX_WORD_CHARACTERS}}}", r"\0 "
            )
        )
    return words


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 1500,
    sentences_per_doc: int = 32,
    num_landmarks: int = 384,
) -> ToxicityModel:
    """Train a model on the ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic). Texts may be of any length.

    The SVM is fitted on a bounded sample: at most ``sample_size`` ids per label and ``sentences_per_doc`` sentences
    per document, both selected by hash. Its scores are then calibrated on the full text of the sampled documents and
    adjusted to the toxic rate across all labels.

    Null ids and labels are dropped, an id with conflicting labels is toxic, and duplicate ids are resolved by keeping
    the greatest text. If either class has no words, no classifier is trained and every text scores the fraction of
    toxic labels, or 0 if there are none.
    """
    doc_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(int(toxic) <> 0)"))
    )
    sampled_labels, label_counts = sample_per_label(doc_labels, sample_size)
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        latest_per_key(sampled_docs, ["doc_id"], ["text"]), "toxic-sample"
    )
    hash_sort_expr = "sort_array(transform(array_distinct(sentences), one -> struct(xxhash64(one), one AS one))).one"
    sentences = (
        sample.selectExpr(
            "doc_id",
            "label",
            f"regexp_extract_all(text, r'{SENTENCE_PATTERN}', 0) AS sentences",
        )
        .selectExpr(
            "doc_id",
            "label",
            f"explode(slice({hash_sort_expr}, 1, {sentences_per_doc:d})) AS sentence",
        )
        .toArrow()
    )
    classifier = fit_word_classifier(
        sentences.sort_by([("doc_id", "ascending"), ("sentence", "ascending")]),
        num_landmarks,
    )
    if classifier is None:
        prior_odds = max(label_counts.get(True, 0), 1e-300) / max(
            label_counts.get(False, 0), 1e-100
        )
        return ToxicityModel(None, np.zeros(NUM_FEATURES), np.log(prior_odds))
    features_df = sample.select(
        "doc_id",
        "label",
        map_texts("text", classifier.measurer, "array<double>").alias("measures"),
    )
    _, is_toxic, features = (
        column.combine_chunks()
        for column in features_df.toArrow().sort_by("doc_id").columns
    )
    is_toxic = is_toxic.to_numpy(zero_copy_only=False)
    *coefficients, intercept = _fit_logistic(_as_matrix(features), is_toxic)
    oversampling_ratio = (
        is_toxic.sum() / (~is_toxic).sum() * label_counts[False] / label_counts[True]
    )
    return ToxicityModel(
        classifier, np.array(coefficients), intercept - np.log(oversampling_ratio)
    )


def fit_word_classifier(
    sentences: pa.Table,
    num_landmarks: int = 384,
    iterations: int = 3,
    cost: float = 3.0,
) -> ToxicWordClassifier | None:
    """Train the word classifier on rows of ``sentence``, ``doc_id`` and the document's boolean ``label``.

    Each iteration selects the top-scoring word of every toxic sentence under the previous fit, adds the top-scoring
    clean words as hard negatives, and refits. The first ranks words by their association with toxic documents.
    """
    sentences = _drop_near_duplicates(sentences)
    word_lists = normalize_words(
        sentences["sentence"].combine_chunks().cast(pa.string())
    )
    lengths = np.diff(word_lists.offsets.to_numpy())
    is_toxic = sentences["label"].to_numpy()[lengths > 0]
    if is_toxic.all() or not is_toxic.any():
        return None
    sentence_docs = np.unique(
        sentences["doc_id"].to_numpy()[lengths > 0], return_inverse=True
    )[1]
    starts = word_lists.offsets.to_numpy()[:-1][lengths > 0]
    lengths = lengths[lengths > 0]
    encoded = word_lists.values.dictionary_encode()
    vocab = encoded.dictionary
    tokens = encoded.indices.to_numpy()

    def count_docs_per_word(
        doc_indices: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            np.unique_counts(doc_indices * len(vocab) + word_ids).values % len(vocab),
            minlength=len(vocab),
        )

    token_docs = np.repeat(sentence_docs, lengths)
    in_toxic_doc = np.repeat(is_toxic, lengths)
    toxic_counts, clean_counts = (
        count_docs_per_word(token_docs[mask], tokens[mask])
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    margins = SUSPECT_MARGIN + _toxic_association_scores(
        vocab, toxic_counts, clean_counts
    )
    classifier = None
    negatives = np.argsort(-clean_counts, kind="stable")[:CLEAN_WORDS_PER_FIT]
    for _ in range(iterations):
        margins = margins if classifier is None else classifier.margins(vocab)
        margin_order = np.argsort(margins, kind="stable")
        top_words = margin_order[
            np.maximum.reduceat(np.argsort(margin_order)[tokens], starts)
        ]
        doc_max_margins = np.full(len(sentence_docs), -np.inf)
        np.maximum.at(doc_max_margins, sentence_docs, margins[top_words])
        is_positive = is_toxic & (
            margins[top_words]
            >= np.minimum(doc_max_margins[sentence_docs], SUSPECT_MARGIN)
        )
        votes = count_docs_per_word(sentence_docs[is_positive], top_words[is_positive])
        positives = np.argsort(-votes, kind="stable")[: np.count_nonzero(votes)]
        landmark_ids = positives[: num_landmarks * 2 // 3]
        if classifier is None:
            margins = np.concatenate(
                [
                    block.max(axis=1)
                    for block in Landmarks(vocab.take(landmark_ids)).kernel(vocab)
                ]
            )
        hard_negatives = np.flatnonzero(clean_counts)[
            np.argsort(-margins[clean_counts > 0], kind="stable")[:CLEAN_WORDS_PER_FIT]
        ]
        negatives = np.unique(
            np.concatenate(
                [negatives, hard_negatives, positives[clean_counts[positives] > 0]]
            )
        )
        landmark_ids = np.union1d(
            landmark_ids, hard_negatives[: num_landmarks - len(landmark_ids)]
        )
        toxic_costs = dict(
            zip(vocab.take(positives).to_pylist(), cost * votes[positives])
        )
        classifier = _fit_word_svm(
            Landmarks(vocab.take(landmark_ids)),
            toxic_costs,
            vocab.take(negatives),
            cost * clean_counts[negatives],
        )
    return classifier


def _drop_near_duplicates(sentences: pa.Table) -> pa.Table:
    """Drop documents that mostly repeat earlier ones, or every word of a widely copied toxic one would look toxic."""
    pdf = sentences.to_pandas()
    duplicate_ratio = (
        pdf.duplicated(["label", "sentence"]).groupby(pdf["doc_id"]).transform("mean")
    )
    return sentences.filter(pa.array(duplicate_ratio <= 0.5, pa.bool_()))


def _toxic_association_scores(
    words: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score words above 0 if they or their stems occur in toxic documents at a rate confidently far above baseline."""

    def wilson_lower_bound(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return the lower bound of the Wilson score interval for the toxic rate, with z = 2."""
        return (toxic + 2 - 2 * np.sqrt(toxic * clean / (toxic + clean) + 1)) / (
            toxic + clean + 4
        )

    stems = (
        pc.utf8_slice_codeunits(words, 0, STEM_CHARACTERS)
        .dictionary_encode()
        .indices.to_numpy()
    )
    stem_bounds = wilson_lower_bound(
        np.bincount(stems, toxic_counts), np.bincount(stems, clean_counts)
    )[stems]
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    return (
        np.maximum(wilson_lower_bound(toxic_counts, clean_counts), stem_bounds)
        - (1 + base_rate) / 2
    )


def _fit_word_svm(
    landmarks: Landmarks,
    toxic_costs: dict[str, float],
    clean_words: pa.Array,
    clean_costs: np.ndarray,
) -> ToxicWordClassifier:
    """Fit a cost-weighted SVM on toxic and clean words, augmenting toxic words with single-character insertions."""
    obfuscated_costs = {
        word[:i] + OBFUSCATION_CHARACTER + word[i:]: cost / (2 * len(word))
        for word, cost in toxic_costs.items()
        for i in range(1, len(word))
    }
    augmented_costs = toxic_costs | obfuscated_costs
    whitening = landmarks.whitening()
    blocks = landmarks.kernel(
        pa.concat_arrays([pa.array(list(augmented_costs)), clean_words])
    )
    labels = np.repeat([1, -1], [len(augmented_costs), len(clean_words)])
    weights, bias = fit_svm(
        np.vstack([block @ whitening for block in blocks]),
        labels,
        np.r_[[*augmented_costs.values()], clean_costs],
    )
    return ToxicWordClassifier(landmarks, whitening @ weights, bias)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, iterations: int = 60
) -> np.ndarray:
    """Return the coefficients and intercept of a logistic regression (unit L2 penalty, damped Newton's method)."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([*[1.0] * NUM_FEATURES, 1e-3])
    params = np.zeros(NUM_FEATURES + 1)
    for _ in range(iterations):
        predicted = _sigmoid(design_matrix @ params)
        hessian = (
            design_matrix.T * (predicted * (1 - predicted)) @ design_matrix + ridge
        )
        params -= (
            np.linalg.solve(
                hessian, design_matrix.T @ (predicted - labels) + ridge @ params
            )
            / 2
        )
    return params


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, NUM_FEATURES)


def _delete_positions(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(data, positions), offsets - np.searchsorted(positions, offsets)
