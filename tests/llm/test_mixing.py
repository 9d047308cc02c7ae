"""Test source targets against iterative redistribution, and sampling thresholds against a full sort."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from quotemill.llm.mixing import (
    RANK,
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
    with_copies,
)
from quotemill.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, documents, write_corpus
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, remaining = dict.fromkeys(sizes, 0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        targets, remaining, uncapped = (
            targets | capped,
            remaining - sum(capped.values()),
            capped and uncapped - capped.keys(),
        )
    return targets


def test_document_size_counts_words_split_on_ascii_whitespace(spark):
    sizes = collect_sorted_rows(
        compute_document_sizes(
            documents(spark, enumerate([*EDGE_CASE_TEXTS, "word " * 200_000]))
        ),
        "doc_id",
        "size",
    )
    assert [size for _, size in sizes] == [0, 0, 0, 1, 2, 3, 5, 4, 200_000]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 60, "c": 900, "empty": 0, "unweighted": 30, None: 200}
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}
    sizes_df = make_df(spark, sizes.items(), source="string", size="bigint")
    weights_df = make_df(spark, weights.items(), source="string", weight="int")
    actual = compute_source_targets(sizes_df, weights_df, [0.05, 1, 9], 3).collect()
    for budget in (0.05, 1, 9):
        targets = {row.source: row.target for row in actual if row.budget == budget}
        assert targets == pytest.approx(reference_targets(sizes, weights, budget))


def test_many_sources_are_weighted_without_a_global_window(spark):
    rng = random.Random(2)
    sizes = {f"host{i:05d}": int(rng.paretovariate(0.8)) for i in range(5000)}
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)}
    sizes_df = make_df(spark, sizes.items(), source="string", size="bigint")
    targets_df = compute_source_targets(
        sizes_df, assign_round_robin_weights(sizes_df, (5, 2, 1)), [1], 3
    )
    assert "Window" not in get_physical_plan(targets_df)
    assert dict(collect_sorted_rows(targets_df, "source", "target")) == pytest.approx(
        reference_targets(sizes, weights, 1)
    )


def test_thresholds_match_full_sort_and_samples_nest_across_budgets(spark):
    rng = random.Random(1)
    weights = {"hot": 1.0, "small": 5.0, None: 2.0}
    rows = [
        (doc_id, rng.choices([*weights], [30, 1, 9])[0], rng.randint(0, 50))
        for doc_id in range(30_000)
    ]
    sizes_df = make_df(spark, rows, doc_id="bigint", source="string", size="bigint")
    plan = plan_mix(
        sizes_df,
        make_df(spark, weights.items(), source="string", weight="double"),
        budgets=[0.02, 0.4, 1],
    )
    mixed_df = with_copies(sizes_df, plan).selectExpr(
        "row.*", "budget", "target", "copies"
    )
    actual = (
        mixed_df.selectExpr("*", f"{RANK} AS rank")
        .toArrow()
        .to_pandas()
        .sort_values("rank")
    )
    assert len(actual) == 3 * len(rows)
    for _, group in actual.groupby(["budget", "source"], dropna=False):
        cumulative_sizes = accumulate(group["size"].tolist() * 3, initial=0)
        target = group.target.iloc[0]
        assert abs((group["size"] * group.copies).sum() - target) == min(
            abs(word_count - target) for word_count in cumulative_sizes
        )
        assert group.copies.is_monotonic_decreasing and group.copies.max() <= min(
            3, group.copies.min() + 1
        )
    assert (
        actual.pivot(index="doc_id", columns="budget", values="copies")
        .diff(axis=1)
        .fillna(0)
        >= 0
    ).all(axis=None)


def test_job_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sources = ["Z", "a", "é", "😀", None]
    rows = [(doc_id, "w " * 10, None, sources[doc_id % 5]) for doc_id in range(150)]
    rows += [rows[0], (None, None, None, "Z"), (200, "", None, "a")]
    actual = source_mix(spark, write_corpus(tmp_path, documents=rows)).collect()
    sampled_words = Counter()
    for row in actual:
        sampled_words[row.source] += row.taken
    expected = {
        source: 1510 * weight / 15 for source, weight in zip(sources, [5, 2, 1, 5, 2])
    }
    assert len(actual) == len(rows) and {
        row.source: row.target for row in actual
    } == pytest.approx(expected)
    assert sampled_words == pytest.approx(expected, abs=10)
