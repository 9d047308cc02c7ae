"""Find related securities by return correlation and by news co-mentions."""

from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.operators.components import connected_components
from quotemill.operators.cooccurrence import (
    frequent_partners,
    item_totals,
    filter_basket_items,
    group_equivalent_items,
)
from quotemill.operators.correlation import top_correlated_peers
from quotemill.operators.series import DAY_KEY
from quotemill.operators.skew import skew_safe_join
from quotemill.session import materialize


def compute_peer_correlations(
    fact: DataFrame, securities: DataFrame, top_n: int = 3, min_days: int = 60
) -> DataFrame:
    """Return each active security's most correlated industry peers, using daily returns on overlapping dates."""
    returns = fact.selectExpr(*DAY_KEY, "daily_return AS value")
    industries = securities.filter("is_active AND industry IS NOT NULL").selectExpr(
        "symbol", "industry AS peer_group"
    )
    return top_correlated_peers(returns, industries, top_n, min_days).selectExpr(
        "symbol",
        "peer",
        "peer_group AS industry",
        "position",
        "common_days",
        "correlation",
    )


def find_co_mention_groups(
    stories: DataFrame, min_stories: int = 3, max_union_ratio: int = 50
) -> DataFrame:
    """Assign every mentioned ticker to its connected component in the co-mention graph.

    Two tickers share an edge if at least ``min_stories`` stories mention both and their Jaccard similarity is at least
    ``1 / max_union_ratio``, which stops a very common ticker from connecting everything. Tickers mentioned in exactly
    the same stories are collapsed to one representative before pairing, so long repeated lists do not explode into
    one row per pair.
    """
    ticker_lists = (
        stories.selectExpr(
            "url", "sort_array(array_distinct(array_compact(mentions.ticker))) AS items"
        )
        .groupBy("items")
        .agg(*aliased_columns(basket="min(url)", weight="count(*)"))
    )
    baskets = materialize(ticker_lists, "ticker-lists")
    tickers = materialize(group_equivalent_items(baskets), "ticker-twins")
    frequent_tickers = tickers.filter(f"total >= {min_stories:d}")
    reduced_baskets = materialize(
        filter_basket_items(baskets, frequent_tickers.filter("item = leader")),
        "leader-lists",
    )
    totals = materialize(
        item_totals(reduced_baskets, min_stories, max_union_ratio), "ticker-totals"
    )
    edges = frequent_partners(
        reduced_baskets, totals, min_stories, max_union_ratio
    ).union(frequent_tickers.select("item", "leader"))
    components = connected_components(edges).toDF("ticker", "root")
    non_root_counts = components.groupBy(*aliased_columns(group_id="root")).agg(
        *aliased_columns(others="count(*)")
    )
    ticker_groups = (
        tickers.selectExpr("item AS ticker", "total AS stories")
        .join(components, "ticker", "left")
        .selectExpr("ticker", "stories", "coalesce(root, ticker) AS group_id")
    )
    with_counts = skew_safe_join(ticker_groups, non_root_counts, ["group_id"], "left")
    return with_counts.selectExpr(
        "ticker", "stories", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )
