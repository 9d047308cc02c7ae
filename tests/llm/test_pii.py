"""Test PII rules against reference regexes, and bootstrapping on chained patterns. All personal data is synthetic."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm.identifiers import (
    Span,
    find_candidate_spans,
    extract_context_patterns,
    mask_spans,
    find_rule_spans,
)
from quotemill.llm.pii import find_personal_data, redact_spans
from quotemill.llm.queries import personal_data_spans
from quotemill.llm.recipe import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, write_corpus
from tests.support import make_df, collect_sorted_rows

CARD_NUMBER = "4111 1111-1111 1111"


@given(
    st.lists(
        st.sampled_from(
            ["a", "@", ".", "b.c", "@d.e", "_", " ", "1", "1.2", ".30", "256", "é"]
        )
    ).map("".join)
)
def test_linear_scans_match_reference_regexes(text):
    email_matches = re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text
    )
    ip_matches = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    assert [span for span in find_rule_spans(text) if span.kind in ("email", "ip")] == [
        *(("email", *match.span()) for match in email_matches),
        *(
            ("ip", *match.span())
            for match in ip_matches
            if max(map(int, match[0].split("."))) <= 255
        ),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"😀 {CARD_NUMBER}.", [("card", 2, 21)]),
        ("4111 1111 1111 1112", []),
        (f"{CARD_NUMBER} {CARD_NUMBER}", []),
        ("+1 (555) 010-0199, +1 555 01", [("phone", 0, 17)]),
        ("999.1.2.3.4 and 0010.0.0.255", [("ip", 16, 28)]),
        pytest.param(
            f"{'a' * 500_000} {'7' * 500_000} {'9' * 5000}.1.1.1", [], id="long runs"
        ),
    ],
)
def test_matches_that_fail_validation_are_dropped_entirely(text, expected):
    assert find_rule_spans(text) == expected


def test_candidates_look_like_identifiers_and_exclude_known_spans():
    text = "Try (555) 010 0199, kim[at]example[dot]org (or AB-12345). Not a@example.org, plain words or 42."
    candidates = [
        text[span.start : span.end]
        for span in find_candidate_spans(text, find_rule_spans(text))
    ]
    assert candidates == ["(555) 010 0199", "kim[at]example[dot]org", "AB-12345"]


def test_context_patterns_extend_past_punctuation_and_numbers_to_words():
    text = 'Home Phone 12 = "5550199" !'
    patterns = extract_context_patterns(text, *find_candidate_spans(text, []))
    assert patterns == ['phone 0 = " _', 'home phone 0 = " _', 'phone 0 = " _ " ! $']


def test_overlapping_spans_are_merged_when_masked():
    assert (
        mask_spans(
            "0123456789", [Span("ip", 3, 7), Span("card", 1, 5), Span("phone", 7, 8)]
        )
        == "0[CARD][PHONE]89"
    )


def test_confidence_propagates_from_seeds_only_through_reliable_patterns(spark):
    seeds = [f"ring me on +1 555 010 {i:04d} w{'o' * (i % 7)}" for i in range(200)]
    first_hop = [f"ring me on 555-{i:04d}" for i in range(20)]
    second_hop = [f"our hotline: 555-{i:04d}" for i in range(21)]
    # Duplicates of one occurrence add no evidence, and a pattern that mostly matches other values is not trusted.
    distractors = [
        *["order +1 555 010 0001"] * 100,
        *(f"order 777-{i:04d}" for i in range(3)),
    ]
    texts = [*seeds, *first_hop, *second_hop, *distractors, "elsewhere 555-0020 too"]
    docs_df = documents(spark, enumerate(texts))

    def get_learned_confidences(iterations: int) -> dict[str, float]:
        spans_df = (
            find_personal_data(docs_df, iterations)
            .selectExpr("row.text", "inline(spans)")
            .filter("NOT by_rule")
        )
        return dict(
            collect_sorted_rows(
                spans_df, "text", "if(kind = 'phone', confidence, NULL)"
            )
        )

    assert get_learned_confidences(iterations=1).keys() == {
        *first_hop,
        *second_hop[:20],
    }
    confidences = get_learned_confidences(iterations=3)
    assert confidences.keys() == {*first_hop, *second_hop, texts[-1]}
    assert 0.5 <= confidences[texts[-1]] < confidences[first_hop[0]] < 1


def test_custom_seeds_bootstrap_pii_type_not_covered_by_rules(spark):
    texts = [
        *(f"customer number KD-{i:05d}" for i in range(30)),
        "KD-00029 is a@example.org",
        "part X-77777",
    ]
    seed_rows = [
        *((f"kD-{i:05d}", "account") for i in range(25)),
        (None, "account"),
        ("X-77777", None),
    ]
    seeds_df = make_df(spark, seed_rows, value="string", kind="string")
    pii_df = find_personal_data(documents(spark, enumerate(texts)), seeds=seeds_df)
    redacted_rows = collect_sorted_rows(
        pii_df.select(
            "row.doc_id", redact_spans(F.col("row.text"), F.col("spans")), "spans.kind"
        )
    )
    assert [row[1:] for row in redacted_rows] == [
        *[("customer number [ACCOUNT]", ["account"])] * 30,
        ("[ACCOUNT] is [EMAIL]", ["email", "account"]),
        ("part X-77777", []),
    ]


def test_detects_held_out_access_tokens_in_sample_corpus(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    corpus_text = "\n".join(
        text or "" for (text,) in collect_sorted_rows(docs_df, "text")
    )
    tokens = sorted(set(re.findall(r'token = "([0-9a-f]{40})"', corpus_text)))
    seeds_df = make_df(
        spark, [(token, "token") for token in tokens[2:]], value="string", kind="string"
    )
    spans_df = (
        find_personal_data(docs_df, seeds=seeds_df)
        .selectExpr("row.text", "inline(spans)")
        .filter("NOT by_rule")
    )
    assert {
        value
        for (value,) in collect_sorted_rows(
            spans_df, "lower(substring(text, start + 1, end - start))"
        )
    } == set(tokens)


def test_redaction_masks_all_pii_and_preserves_other_text(spark):
    padding = "word " * 100_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{padding}a@example.org"),
        (20, f"10.0.0.1 {CARD_NUMBER}"),
    ]
    pii_df = find_personal_data(documents(spark, rows + [(None, "b@example.org")] * 2))
    redacted_df = pii_df.select(
        "row.doc_id", redact_spans(F.col("row.text"), F.col("spans"))
    )
    assert collect_sorted_rows(redacted_df) == [
        *[(None, "[EMAIL]")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
        (20, "[IP] [CARD]"),
        (20, f"{padding}[EMAIL]"),
    ]


def test_job_sorts_spans_by_kind_then_start(spark, tmp_path):
    rows = [(1, "😀 1.2.3.4 x b@example.org a@example.org"), (2, None)]
    expected_spans = "email:12:25,email:26:39,ip:2:9"
    assert collect_sorted_rows(
        personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    ) == [
        (
            1,
            2,
            1,
            0,
            0,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
            0,
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    ]
