"""Check connected components, frequent item pairs and correlated peers against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from quotemill.analytics import relatives
from quotemill.operators import correlation
from quotemill.operators.components import connected_components
from quotemill.operators.cooccurrence import frequent_partners, item_totals
from tests.support import (
    assert_rows_equal,
    make_closes_df,
    make_df,
    collect_sorted_rows,
)


def test_connected_components_merges_chains_and_stars_across_arrow_batches(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 1000)
    chain = nodes[:500]
    star = nodes[500:900]
    ring = nodes[900:910]
    edges = [
        *pairwise(chain),
        *((star[0], spoke) for spoke in star),
        *pairwise([*ring, *ring]),
        (nodes[-1], nodes[-1]),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    components_df = connected_components(
        make_df(session, rng.sample(edges, len(edges)), a="int", b="int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in set(component) - {min(component)}
    )


@pytest.mark.parametrize(("min_shared", "one_in"), [(3, 50), (2, 5)])
def test_frequent_partners_match_brute_force(spark, min_shared, one_in):
    rng = random.Random(one_in)
    popularity = [1 / (rank + 1) for rank in range(200)]
    item_lists = [
        sorted(
            set(rng.choices(range(200), popularity, k=rng.choice([0, 1, 2, 3, 9, 40])))
        )
        for _ in range(300)
    ]
    baskets = [
        (basket_id, items, rng.choice([1, 1, 1, 4]))
        for basket_id, items in enumerate(
            [*item_lists, [*range(150)], [*range(50, 220)]]
        )
    ]
    item_counts = Counter()
    pair_counts = Counter()
    for _, items, weight in baskets:
        item_counts.update(dict.fromkeys(items, weight))
        pair_counts.update(dict.fromkeys(combinations(items, 2), weight))
    expected = [
        (a, b)
        for (a, b), pair_count in pair_counts.items()
        if pair_count >= min_shared
        and pair_count * one_in >= item_counts[a] + item_counts[b] - pair_count
    ]

    baskets_df = make_df(
        spark, baskets, basket="int", items="array<int>", weight="bigint"
    )
    pairs_df = frequent_partners(
        baskets_df, item_totals(baskets_df, min_shared, one_in), min_shared, one_in
    )
    assert collect_sorted_rows(pairs_df, "least(a, b)", "greatest(a, b)") == sorted(
        expected
    )


def test_oversized_basket_counts_toward_support_without_pair_expansion(spark):
    baskets = [(0, [*range(100_000)], 1), (1, [7, 8], 2), (2, [8, 9], 1)]
    baskets_df = make_df(
        spark, baskets, basket="int", items="array<int>", weight="bigint"
    )
    assert collect_sorted_rows(
        frequent_partners(baskets_df, item_totals(baskets_df, 3, 50), 3, 50)
    ) == [(7, 8)]


def test_large_near_duplicate_ticker_lists_are_grouped_without_pair_expansion(
    spark, monkeypatch
):
    def frequent_partners_spy(baskets_df, *args):
        assert baskets_df.selectExpr("max(size(items))").first()[0] == 2
        return frequent_partners(baskets_df, *args)

    monkeypatch.setattr(relatives, "frequent_partners", frequent_partners_spy)
    ticker_lists = [range(20_000), range(1, 20_001), range(2, 20_002), range(5, 9)]
    rows = [
        (f"u{i}", [{"ticker": f"T{ticker_id:05d}"} for ticker_id in ticker_ids])
        for i, ticker_ids in enumerate(ticker_lists)
    ]
    groups_df = relatives.find_co_mention_groups(
        make_df(spark, rows, url="string", mentions="array<struct<ticker: string>>")
    )
    singletons = [(f"T{ticker_id:05d}", 1, 1) for ticker_id in (0, 1, 20_000, 20_001)]
    assert collect_sorted_rows(
        groups_df.groupBy("group_id", "group_size").count()
    ) == sorted([("T00002", 19_998, 19_998), *singletons])


@pytest.mark.parametrize("tile_series", [3, 512])
def test_top_correlated_peers_are_independent_of_tile_size(
    spark, monkeypatch, tile_series
):
    monkeypatch.setattr(correlation, "DAYS_PER_PRODUCT", 32)
    rng = np.random.default_rng(4)
    values = rng.normal(size=(20, 90)) + rng.normal(size=90)
    values[rng.random(values.shape) < 0.25] = np.nan
    series = {f"S{i:02d}": row for i, row in enumerate(values)}
    series |= {
        "twin": series["S00"],
        "Scaled": series["S00"] * 3 + 1e4,
        "flat": np.full(90, 0.1),
        "flat_at_first": np.r_[np.full(44, 0.1), values[1, 44:]],
        "shifted_at_first": np.r_[rng.normal(1e6, 1, 44), rng.normal(size=46)],
        "short": np.r_[rng.normal(size=44), np.full(46, np.nan)],
    }
    candidates_by_symbol = {symbol: [] for symbol in series}
    for symbol, peer in permutations(series, 2):
        overlap_mask = ~np.isnan(series[symbol] + series[peer])
        x = series[symbol][overlap_mask]
        y = series[peer][overlap_mask]
        if len(x) >= 40 and np.ptp(x) and np.ptp(y):
            candidates_by_symbol[symbol].append((peer, len(x), np.corrcoef(x, y)[0, 1]))
    expected = [
        (symbol, rank, *candidate)
        for symbol, candidates in sorted(candidates_by_symbol.items())
        for rank, candidate in enumerate(
            sorted(
                candidates,
                key=lambda candidate: (-round(candidate[2], 9), candidate[0]),
            )[:3],
            1,
        )
    ]

    series_with_nulls = {
        symbol: [None if np.isnan(value) else value for value in row]
        for symbol, row in series.items()
    }
    series_df = make_closes_df(
        spark, **series_with_nulls, loner=series_with_nulls["S00"]
    ).withColumnRenamed("close", "value")
    groups_df = series_df.selectExpr(
        "symbol", "string(symbol = 'loner') AS peer_group"
    ).distinct()
    peers_df = correlation.top_correlated_peers(
        series_df, groups_df, partners=3, min_days=40, tile_series=tile_series
    )
    assert_rows_equal(
        collect_sorted_rows(
            peers_df, "symbol", "position", "peer", "common_days", "correlation"
        ),
        expected,
    )
