"""Test the string kernel against a reference, and the toxicity model on held-out data. All insults are made up."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import recipe
from quotemill.llm.queries import toxicity_scores
from quotemill.llm.string_kernel import GAP_DECAY, MAX_GAPS, ORDER, Landmarks, fit_svm
from quotemill.llm.toxicity import fit_word_classifier, fit_toxicity, normalize_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ["muckwit", "gubbyface", "vomzip"]


def reference_kernel(word_a: str, word_b: str) -> float:
    def extract_features(word: str) -> Counter:
        weights = Counter()
        for indices in combinations(range(len(word) + 2), ORDER):
            if (gaps := indices[-1] - indices[0] + 1 - ORDER) <= MAX_GAPS:
                weights["".join(f" {word} "[index] for index in indices)] += (
                    GAP_DECAY**gaps
                )
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[feature]
            for feature, weight in extract_features(left).items()
        )

    return (
        dot_product(word_a, word_b) ** 2
        / dot_product(word_a, word_a)
        / dot_product(word_b, word_b)
    )


def make_labels_df(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, doc_id="bigint", toxic="int"))


def test_kernel_matches_reference_and_nystrom_features_reproduce_it():
    landmark_words = ["banana", "a", "né😀né", "muckwit"]
    words = ["bandana", "aaaaaa", "b", "nén", "muxckwit", "muckwit"]
    landmarks = Landmarks(pa.array(landmark_words))
    kernel, landmark_kernel = (
        np.vstack(list(landmarks.kernel(pa.array(batch))))
        for batch in (words, landmark_words)
    )
    assert np.allclose(
        kernel,
        [
            [reference_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ],
    )
    assert np.allclose(
        kernel @ landmarks.whitening() @ (landmark_kernel @ landmarks.whitening()).T,
        kernel,
    )


def test_svm_finds_maximum_margin():
    points = np.array([[1.0, 0], [0, 5], [3, 0], [4, -7]])
    weights, bias = fit_svm(points, np.array([-1, -1, 1, 1]), np.full(4, 1e6))
    assert np.allclose([*weights, bias], [1, 0, -2], atol=1e-4)


def test_normalization_removes_obfuscation_and_splits_long_words():
    texts = pa.array(
        ["You M.u.c.k-wit!", "so m u c k w i t here", None, "a", "b", "é" * 100]
    )
    expected = [
        ["you", "muckwit"],
        ["so", "muckwit", "here"],
        [],
        ["a"],
        ["b"],
        ["é" * 48, "é" * 48, "é" * 4],
    ]
    assert normalize_words(texts).to_pylist() == expected


def test_model_trained_on_sentences_detects_obfuscated_insults_at_any_position(spark):
    rng = random.Random(1)

    def make_sentence(insult: str = "") -> str:
        return f"{generate_text(rng, 5)} {insult} {generate_text(rng, 5)}"

    rows = [
        (doc_id, make_sentence(rng.choice(INSULTS) if doc_id % 3 == 0 else ""))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)]
    labels += [(0, 0), (1, 0), (300, 1), (None, 1), (301, None)]
    model = fit_toxicity(
        documents(spark, [*rows, rows[0], (300, None), (None, "no id")]),
        make_labels_df(spark, labels),
    )

    toxic_texts = [
        make_sentence(insult)
        for insult in (
            "muckwit",
            "mucxkwit",
            "gubbbyface",
            "V.O.M.Z.I.P",
            "m u c k w i t",
        )
    ]
    toxic_texts.append(f"{generate_text(rng, 50_000)} vomzip")
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        generate_text(rng, 20_000).replace(" ", ""),
    ]
    clean_texts += [make_sentence() for _ in range(30)]
    scores = collect_sorted_rows(
        documents(spark, enumerate([*toxic_texts, *clean_texts])).select(
            "doc_id", model.score("text")
        )
    )
    assert [score >= recipe.TOXICITY_THRESHOLD for _, score in scores] == [True] * len(
        toxic_texts
    ) + [False] * len(clean_texts)
    assert all(0 <= score <= 1 for _, score in scores)


def test_duplicated_toxic_text_does_not_flag_its_benign_words():
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            doc_id % 2 == 0,
            f"{generate_text(rng, 8)} {'muckwit' * (doc_id % 2 == 0)}",
        )
        for doc_id in range(60)
    ]
    rows += [
        (doc_id, True, sentence)
        for doc_id in range(100, 200)
        for sentence in ("a muckwit", "a bypassed jewel")
    ]
    classifier = fit_word_classifier(
        pa.table(dict(zip(["doc_id", "label", "sentence"], zip(*rows))))
    )
    assert list(classifier.margins(pa.array(["muckwit", "bypassed", "jewel"])) > 0) == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("labels", "share"),
    [([(1, 0)], 0), ([(1, 1)], 1), ([(1, 0), (2, 1), (3, 0), (4, 0)], 0.25)],
)
def test_score_falls_back_to_base_rate_without_discriminative_features(
    spark, labels, share
):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    scores = collect_sorted_rows(
        docs_df.select(
            fit_toxicity(docs_df, make_labels_df(spark, labels)).score("text")
        )
    )
    assert scores == [(pytest.approx(share),)] * 2


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions_df = toxicity_scores(spark, sample_dir).join(
        recipe.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.75 and positive_rate_by_label[0] < 0.05
