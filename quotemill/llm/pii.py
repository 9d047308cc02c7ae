"""PII detection by bootstrapped contextual extraction.

Rule-based matches provide the seeds, and callers can add more of any kind. A context pattern such as "call me on _"
becomes trusted when it mostly surrounds known identifiers of one kind. The other values it matches are then added to
the known identifiers, which can in turn make more patterns trusted.
See Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections" (2000).
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import aliased_columns, quoted
from quotemill.llm.arrays import map_texts
from quotemill.llm.identifiers import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    find_candidate_spans,
    extract_context_patterns,
    mask_spans,
    find_rule_spans,
)
from quotemill.operators.skew import skew_safe_join
from quotemill.session import materialize

MENTION_TYPE = pa.struct(
    {
        "seed_kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
MENTIONS_DDL = "array<struct<seed_kind: string, start: int, end: int, value: string, patterns: array<string>>>"
# Composite join key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS digest) AS document"
# Wilson score lower bound (z = 2) on the fraction of a pattern's values that are of one kind.
WILSON_LOWER_BOUND = (
    "(support + 2 - 2 * sqrt(support * (1 - support / seen) + 1)) / (seen + 4)"
)


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.5,
    carry: Sequence[str] = ("*",),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Find the PII ``spans`` in each row of ``docs`` (doc_id, text, ...), with the ``carry`` columns as a ``row`` struct.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``confidence``, and a ``by_rule`` flag
    for rule-based matches, which are always included. Spans are sorted by kind (email, ip, card, phone, then others by
    name) and then by start. Texts are scanned in full, and are shuffled only if included in ``carry``.

    ``seeds`` (value, kind) supplies additional known identifiers, such as a list of customer numbers. They are matched
    case-insensitively against the candidates from ``find_candidate_spans``. Seeds containing a null are dropped, and a
    value with several kinds gets the first kind by name.

    Null or empty text has no spans. Rows with null or duplicate ids are preserved, and empty input returns no rows.
    """
    mentions = find_mentions(docs)
    known_values = bootstrap_pii_values(mentions, iterations, min_confidence, seeds)
    rule_matches = mentions.filter("seed_kind IS NOT NULL").selectExpr(
        "*", "seed_kind AS kind", "1D AS confidence"
    )
    learned_matches = mentions.filter("seed_kind IS NULL").join(known_values, "value")
    span_expr = "struct(kind, start, end, confidence, seed_kind IS NOT NULL AS by_rule)"
    kind_order_expr = f"array_position(array({quoted(PII_KINDS)}, kind), kind)"
    sorted_spans_expr = (
        f"sort_array(collect_set(struct({kind_order_expr}, {span_expr} AS span))).span"
    )
    spans = (
        rule_matches.unionByName(learned_matches)
        .groupBy("document")
        .agg(*aliased_columns(spans=sorted_spans_expr))
    )
    joined = docs.select(F.struct(*carry).alias("row"), F.expr(DOCUMENT_KEY)).join(
        spans, "document", "left"
    )
    return joined.selectExpr("row", "coalesce(spans, array()) AS spans")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract every seed and candidate mention with its ``document``, offsets, ``value`` and context ``patterns``.

    ``seed_kind`` is set only for seeds.
    """

    def extract_mentions(text: str) -> list[tuple]:
        seeds = find_rule_spans(text)
        spans = [*seeds, *find_candidate_spans(text, seeds)]
        return [
            (
                *span,
                text[span.start : span.end].lower(),
                extract_context_patterns(text, span),
            )
            for span in spans
        ]

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_mentions, texts.fill_null("").to_pylist()),
            pa.list_(MENTION_TYPE),
        )

    prefiltered = docs.filter(F.col("text").rlike(PREFILTER_PATTERN))
    mentions = prefiltered.select(
        F.expr(DOCUMENT_KEY),
        F.inline(map_texts("text", lambda: process_batch, MENTIONS_DDL)),
    )
    return materialize(mentions, "mentions")


def bootstrap_pii_values(
    mentions: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.5,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each ``value`` that is a seed or is discovered within ``iterations``.

    Pattern-value edges are deduplicated, so duplicate texts add no evidence. A value gets the confidence of its best
    pattern and is never rescored. Confidence therefore decays with each hop from the seeds, preventing semantic drift.
    """
    edges = materialize(
        mentions.selectExpr("explode(patterns) AS pattern", "value").distinct(),
        "pattern-edges",
    )
    seed_values = mentions.selectExpr("value", "seed_kind AS kind")
    if seeds is not None:
        seed_values = seed_values.unionByName(
            seeds.selectExpr("lower(value) AS value", "kind")
        )
    known_values = materialize(
        seed_values.dropna()
        .groupBy("value")
        .agg(*aliased_columns(kind="min(kind)", confidence="1D")),
        "identifiers",
    )
    for _ in range(iterations):
        labeled_edges = edges.join(known_values, "value", "left")
        trusted_patterns = materialize(
            score_patterns(labeled_edges).filter(F.col("confidence") >= min_confidence),
            "patterns",
        )
        if trusted_patterns.isEmpty():
            break
        candidates = skew_safe_join(
            labeled_edges.filter("kind IS NULL").select("pattern", "value"),
            trusted_patterns,
            ["pattern"],
        )
        best_matches = candidates.groupBy("value").agg(
            *aliased_columns(best="max(struct(confidence, kind))")
        )
        new_values = materialize(best_matches.select("value", "best.*"), "identifiers")
        if new_values.isEmpty():
            break
        known_values = known_values.unionByName(new_values)
    return known_values


def score_patterns(labeled_edges: DataFrame) -> DataFrame:
    """Return each ``pattern``'s best-supported ``kind`` and its ``confidence``, from edges joined to known values."""
    kind_stats = labeled_edges.groupBy("pattern", "kind").agg(
        *aliased_columns(seen="count(*)", support="coalesce(sum(confidence), 0)")
    )
    pattern_stats = kind_stats.groupBy("pattern").agg(
        *aliased_columns(seen="sum(seen)", best="max(struct(support, kind))")
    )
    supported_patterns = pattern_stats.select("pattern", "seen", "best.*").filter(
        "kind IS NOT NULL"
    )
    return supported_patterns.selectExpr(
        "pattern", "kind", f"{WILSON_LOWER_BOUND} AS confidence"
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Null text and text without spans are returned unchanged.

    Masking one number can expose an adjacent one, so the rules are reapplied until no matches remain.
    """

    def redact_text(content: str | None, doc_spans: list[dict]) -> str | None:
        remaining = [
            Span(span["kind"], span["start"], span["end"]) for span in doc_spans or ()
        ]
        while remaining:
            content = mask_spans(content, remaining)
            remaining = find_rule_spans(content)
        return content

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return F.coalesce(redact_udf(F.when(F.size(spans) > 0, text), spans), text)
