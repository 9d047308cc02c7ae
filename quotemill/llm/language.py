"""Language identification using unigram models over the subword pieces of a fixed, published vocabulary.

Each language has its own piece probabilities. A text's likelihood is marginalised over all segmentations, which avoids
bias towards any one language's segmentation. See Kudo, "Subword Regularization" (2018) for the model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quotemill.llm.arrays import (
    ArrayFunction,
    WordCache,
    to_binary_array,
    map_texts,
    to_byte_buffer,
    iter_slices,
    split_words,
    segment_sum,
)
from quotemill.llm.lattice import WORD_START, Lattice, PieceTrie
from quotemill.llm.sampling import sample_per_label
from quotemill.session import materialize

UNDETERMINED = "und"
# ASCII digits and punctuation carry little language signal, so they are mapped to spaces.
LETTERS_ONLY_LOOKUP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Probability mass spread uniformly over all pieces, so that a piece unseen in training favours no language.
UNIFORM_SMOOTHING_WEIGHT = 1e-3
# Unknown languages are modelled as one class, with uniform piece probabilities scaled by this weight. It lies halfway
# between 1 and UNIFORM_SMOOTHING_WEIGHT on a log scale, so the class wins when most of a text is in an unknown
# language, but not for a new topic or a few names.
UNKNOWN_LANGUAGE_WEIGHT = UNIFORM_SMOOTHING_WEIGHT**0.5
LATTICE_BYTES = 64 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a matrix of log probabilities with one row per piece and one column per language.

    ``log_foreign_prior`` is the log prior of an unknown language, on the same scale as ``log_priors``.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    pieces: Sequence[bytes]
    log_probabilities: np.ndarray
    log_foreign_prior: float = -np.inf

    def predict(self, text: Column | str) -> Column:
        """Return the full text's most likely language and its posterior probability as a (lang, score) struct.

        Ties are broken by language name. Gibberish and texts in unknown languages get the closest trained language with
        a score near 0. Null texts and texts without letters get ``und`` with score 0, as does every text if the model
        has no languages.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return map_texts(text, self._predictor, "lang string, score double")

    def _predictor(self) -> ArrayFunction:
        trie = PieceTrie(self.pieces)
        num_languages = len(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        unknown_log_probabilities = np.full(
            len(self.pieces), np.log(UNKNOWN_LANGUAGE_WEIGHT / len(self.pieces))
        )
        log_probabilities = np.column_stack(
            [self.log_probabilities, unknown_log_probabilities]
        )
        log_priors = np.append(self.log_priors, self.log_foreign_prior)

        def score_words(words: pa.Array) -> pa.Array:
            lattices = (
                Lattice(trie, chunk) for chunk in iter_slices(words, LATTICE_BYTES)
            )
            scores = [
                lattice.log_likelihoods(log_probabilities).ravel()
                for lattice in lattices
            ]
            return pa.FixedSizeListArray.from_arrays(
                np.concatenate([[], *scores]), num_languages + 1
            )

        # Pieces never cross word boundaries, so a text's likelihood is exactly the product of its word likelihoods.
        cache = WordCache(score_words)

        def predict_batch(texts: pa.Array) -> pa.Array:
            words = plain_words(texts)
            indices, cached_scores = cache.look_up(words.values)
            scores_by_language = (
                cached_scores.flatten().to_numpy().reshape(-1, num_languages + 1).T
            )
            log_likelihoods = [
                segment_sum(scores[indices], words.offsets.to_numpy())
                for scores in scores_by_language
            ]
            log_joint = np.stack(log_likelihoods, axis=1) + log_priors
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            posterior = odds[:, :num_languages].max(axis=1) / odds.sum(axis=1)
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            predictions = labels.take(
                np.where(
                    has_letters,
                    log_joint[:, :num_languages].argmax(axis=1),
                    num_languages,
                )
            )
            return pa.StructArray.from_arrays(
                [predictions, pa.array(posterior * has_letters)], ["lang", "score"]
            )

        return predict_batch


def plain_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, treating ASCII digits and punctuation as separators."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    return split_words(
        to_binary_array(LETTERS_ONLY_LOOKUP[data], offsets).view(pa.string())
    )


def read_pieces(vocabulary_path: str) -> list[bytes]:
    """Load the pieces of a SentencePiece model that can occur in ``plain_words`` output, plus all single bytes."""
    vocabulary = SentencePieceProcessor(model_file=vocabulary_path)
    pieces = [
        vocabulary.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(vocabulary.get_piece_size())
    ]
    tokenized_pieces = plain_words(pa.array(pieces)).to_pylist()
    usable_pieces = {
        piece.encode()
        for piece, words in zip(pieces, tokenized_pieces)
        if words == [piece.removeprefix(" ")]
    }
    return sorted({WORD_START, *usable_pieces, *(bytes([byte]) for byte in range(256))})


def fit_language_model(
    docs: DataFrame, vocabulary_path: str, sample_size: int = 1000, iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities on ``docs`` (doc_id, text, lang) with ``iterations`` rounds of expectation maximisation.

    Trains on the full texts of at most ``sample_size`` ids per language, sampled by hash. Priors are based on all rows,
    plus a pseudo-count of one for unknown languages. Rows with a null language are dropped, null texts contribute no
    words, and rows are not deduplicated. Expected counts are aggregated in Spark, so only one value per language and
    piece is collected to the driver.
    """
    pieces = read_pieces(vocabulary_path)
    sample, label_counts = sample_per_label(
        docs.selectExpr("doc_id", "text", "lang AS label"), sample_size
    )
    languages = sorted(label_counts)
    word_col = F.explode(map_texts("text", lambda: plain_words, "array<string>")).alias(
        "word"
    )
    word_counts = materialize(
        sample.select("label", word_col).groupBy("label", "word").count(),
        "language-words",
    )
    piece_counts = np.zeros((len(pieces), len(languages)))
    for _ in range(iterations):
        piece_counts = _compute_expected_counts(
            word_counts, pieces, languages, _smoothed_log_probabilities(piece_counts)
        )
    log_priors = np.log([label_counts[language] for language in languages])
    return LanguageModel(
        languages,
        log_priors,
        pieces,
        _smoothed_log_probabilities(piece_counts),
        log_foreign_prior=0.0,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows of ``docs`` predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

    All columns and duplicate rows are preserved. Null texts, texts without letters, gibberish and texts in unknown
    languages are dropped.
    """
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    prediction = model.predict("text")
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=0)
    frequencies = np.divide(
        counts, totals, out=np.full(counts.shape, 1 / len(counts)), where=totals > 0
    )
    return np.log(
        (1 - UNIFORM_SMOOTHING_WEIGHT) * frequencies
        + UNIFORM_SMOOTHING_WEIGHT / len(counts)
    )


def _compute_expected_counts(
    word_counts: DataFrame,
    pieces: Sequence[bytes],
    languages: Sequence[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(pieces)
        expected = np.zeros(log_probabilities.shape)
        for batch in batches:
            for column, language in enumerate(languages):
                language_rows = batch.filter(pc.equal(batch["label"], language))
                weights = language_rows["count"].to_numpy()
                for chunk in iter_slices(language_rows["word"], LATTICE_BYTES):
                    chunk_weights, weights = np.split(weights, [len(chunk)])
                    expected[:, column] += Lattice(trie, chunk).expected_counts(
                        log_probabilities[:, column], chunk_weights
                    )
        cells = np.flatnonzero(expected)
        yield pa.record_batch({"cell": cells, "expected": expected.flat[cells]})

    cell_totals = (
        word_counts.mapInArrow(run_e_step, "cell long, expected double")
        .groupBy("cell")
        .sum("expected")
        .toArrow()
    )
    counts = np.zeros(log_probabilities.shape)
    counts.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return counts
