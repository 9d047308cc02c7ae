"""Test phrase signatures against the exact Jaccard similarity of the phrase sets."""

import random

from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.phrases import (
    lempel_ziv_phrases,
    phrase_similarity,
    phrase_signature,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def reference_phrases(data: bytes) -> set[bytes]:
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def jaccard_similarity(*texts: str | None) -> float:
    left, right = (reference_phrases((text or "").encode()) for text in texts)
    return len(left & right) / len(left | right) if left | right else 1


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = make_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        id="int",
        a="string",
        b="string",
    )
    similarity_df = add_conflicting_columns(pairs_df).select(
        "id", phrase_similarity(phrase_signature("a"), phrase_signature("b"))
    )
    return [
        similarity for _, similarity in collect_sorted_rows(similarity_df.coalesce(1))
    ]


def test_reference_phrases_match_hand_computed_example():
    assert reference_phrases(b"aababcaa\0\0\0a") == {
        b"a",
        b"ab",
        b"abc",
        b"aa",
        b"\0",
        b"\0\0",
    }


@given(st.lists(st.sampled_from([0, 1, 97, 255]), max_size=200).map(bytes))
def test_integer_encoded_phrases_match_reference(data):
    assert lempel_ziv_phrases(data) == {
        int.from_bytes(b"\1" + phrase) for phrase in reference_phrases(data)
    }


def test_similarity_is_exact_for_short_and_edge_case_texts(spark):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    assert compute_similarities(spark, pairs) == [
        jaccard_similarity(*pair) for pair in pairs
    ]
    assert compute_similarities(spark, []) == []


def test_similarity_of_long_texts_is_within_tolerance_and_uses_full_text(spark):
    rng = random.Random(1)
    text = generate_text(rng, 30_000)
    foreign_text = generate_text(rng, 30_000, "east")
    pairs = [
        (text, text),
        (text, text + foreign_text),
        (text, foreign_text),
        ("a" * 200_000, "a" * 50_000),
    ]
    similarities = compute_similarities(spark, pairs)
    assert similarities[0] == 1 > similarities[1] > similarities[2]
    assert all(
        abs(similarity - jaccard_similarity(*pair)) < 0.13
        for similarity, pair in zip(similarities, pairs)
    )
