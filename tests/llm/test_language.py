"""Test the lattice against brute-force segmentation, and language identification by held-out accuracy."""

import random
from math import exp, log, prod

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import recipe, sampling
from quotemill.llm.language import LanguageModel, fit_language_model, filter_by_language
from quotemill.llm.lattice import Lattice, PieceTrie
from quotemill.llm.queries import predicted_languages
from quotemill.llm.tokens import get_tokenizer_path
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support import make_df, collect_sorted_rows

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b" ab",
    b"ab",
    b"ba",
    b"aba",
    b"aa",
    "é".encode(),
    b"abcd",
]
WORDS = ["a", "abab", "ababaa", "xyz", "éab", "abcab", "abcd"]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id in prefix_ids
            for rest in enumerate_segmentations(data[len(PIECES[piece_id]) :])
        ]
        if data
        else [[]]
    )


def test_forward_backward_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    expected = np.zeros(len(PIECES))
    for count, (word, actual) in enumerate(
        zip(WORDS, lattice.log_likelihoods(np.log(probabilities)))
    ):
        paths = enumerate_segmentations(f" {word}".encode())
        assert np.allclose(
            actual, np.log(sum(prod(probabilities[path]) for path in paths))
        )
        for path in paths:
            np.add.at(
                expected, path, count * prod(probabilities[path, 0]) / exp(actual[0])
            )
    assert np.allclose(
        lattice.expected_counts(np.log(probabilities[:, 0]), np.arange(len(WORDS))),
        expected,
    )


def test_very_long_word_does_not_underflow():
    lattice = Lattice(PieceTrie(PIECES), pa.array(["a" * 5000]))
    assert (
        5001 * log(1e-3)
        < lattice.log_likelihoods(np.full(len(PIECES), log(1e-3)))[0]
        < 2000 * log(1e-3)
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, tokenizer_dir
):
    rng = random.Random(1)
    training_rows = [
        (doc_id, generate_text(rng, 50, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    training_rows += [
        training_rows[0],
        (None, None, "north"),
        (99, generate_text(rng, 9), None),
    ]
    model = fit_language_model(
        documents(spark, training_rows),
        get_tokenizer_path(recipe.PIECE_VOCABULARY_FILE),
        sample_size=10,
    )
    assert model.languages == sorted(SYLLABLES) and np.allclose(
        np.exp(model.log_probabilities).sum(axis=0), 1
    )

    cases = [(generate_text(rng, 8, lang).upper(), lang) for lang in [*SYLLABLES] * 10]
    cases += [
        (f"{generate_text(rng, 3000)} {generate_text(rng, 30_000, 'south')}", "south")
    ]
    cases += [(generate_text(rng, 5000, "east").replace(" ", ""), "east")]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 = 15 😀")]
    docs = documents(spark, enumerate(text for text, _ in cases))
    predictions_df = docs.select("doc_id", model.predict("text").alias("guess"))
    actual = collect_sorted_rows(
        predictions_df, "doc_id", "guess.lang", "round(guess.score)"
    )
    assert [row[1:] for row in actual] == [(lang, lang != "und") for _, lang in cases]


def test_filter_drops_unknown_languages_and_gibberish_but_tolerates_a_few_unknown_words(
    spark, tokenizer_dir
):
    rng = random.Random(2)
    training_rows = [
        (doc_id, generate_text(rng, 50, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 20)
    ]
    model = fit_language_model(
        documents(spark, training_rows),
        get_tokenizer_path(recipe.PIECE_VOCABULARY_FILE),
    )
    # Simulate random keystrokes.
    gibberish = " ".join("".join(rng.choices("qwxzjkvbpf", k=7)) for _ in range(40))
    valid_texts = [
        generate_text(rng, 2),
        f"{generate_text(rng, 60, 'south')} {generate_text(rng, 3, 'east')} {gibberish[:23]}",
    ]
    docs = documents(
        spark,
        enumerate(
            [*valid_texts, generate_text(rng, 5000, "east"), gibberish, "今天天气很好"]
        ),
    )
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (0,),
        (1,),
    ]
    predictions = collect_sorted_rows(
        docs.filter("doc_id > 1").select(model.predict("text").alias("guess")),
        "guess.*",
    )
    assert all(
        lang in model.languages and 0 <= score < 0.01 for lang, score in predictions
    )


def test_tie_resolves_to_first_language(spark):
    model = LanguageModel(
        ["aa", "bb"], np.zeros(2), PIECES, np.full((len(PIECES), 2), -5.0)
    )
    assert tuple(
        documents(spark, [(1, "abba")]).select(model.predict("text")).first()[0]
    ) == ("aa", 0.5)


def test_sampling_limits_rows_per_label_and_number_of_labels(spark, monkeypatch):
    labels = ["hot"] * 900 + ["cold"] * 3 + [None] * 7
    df = make_df(spark, enumerate(labels), doc_id="bigint", label="string")
    sample, label_counts = sampling.sample_per_label(df, 5)
    ranked = collect_sorted_rows(
        df.filter("label IS NOT NULL"), "label", "xxhash64(doc_id)"
    )
    assert (collect_sorted_rows(sample, "label", "xxhash64(doc_id)"), label_counts) == (
        ranked[:8],
        {"hot": 900, "cold": 3},
    )
    monkeypatch.setattr(sampling, "MAX_LABELS", 1)
    with pytest.raises(ValueError, match="at most 1"):
        sampling.sample_per_label(df, 5)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, tokenizer_dir):
    predictions_df = predicted_languages(spark, sample_dir).join(
        recipe.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )
    high_quality_df = predictions_df.join(
        recipe.read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert high_quality_df.selectExpr("avg(int(score >= 0.65))").first()[0] > 0.99
