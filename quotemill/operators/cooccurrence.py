"""Exact set-similarity join that finds item pairs whose baskets meet a Jaccard similarity threshold.

Uses prefix filtering; see Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007).
"""

from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.operators.skew import skew_safe_join
from quotemill.session import materialize

# Approximate number of items per slice when salting a basket's self-join to spread it across tasks.
SLICE_ITEMS = 64


def group_equivalent_items(baskets_df: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``total`` basket weight and ``leader``, the minimum item with the same basket set.

    Equivalent items co-occur with the same items. Basket sets are compared by total weight and a 128-bit digest.
    """
    digest_expr = (
        "struct(bit_xor(xxhash64(basket)), bit_xor(xxhash64('again', basket)))"
    )
    items_df = (
        _explode_baskets(baskets_df)
        .groupBy("item")
        .agg(*aliased_columns(total="sum(weight)", digest=digest_expr))
    )
    leaders_df = items_df.groupBy("total", "digest").agg(
        *aliased_columns(leader="min(item)")
    )
    return skew_safe_join(items_df, leaders_df, ["total", "digest"]).select(
        "item", "total", "leader"
    )


def filter_basket_items(baskets_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Filter each basket to the items in ``items_df``, dropping baskets that become empty."""
    basket_items_df = _explode_baskets(baskets_df).join(items_df, "item", "semi")
    return basket_items_df.groupBy("basket", "weight").agg(
        *aliased_columns(items="collect_list(item)")
    )


def item_totals(
    baskets_df: DataFrame, min_shared: int, inverse_min_jaccard: int
) -> DataFrame:
    """Compute the ``total`` basket weight and prefix-filter cutoff for each ``item``.

    A qualifying pair needs an overlap of at least ``max(min_shared, total / inverse_min_jaccard)``. An item can
    therefore skip its largest baskets as long as their combined weight is below that bound, because every qualifying
    pair still co-occurs in another basket. ``longest`` is the size of the largest basket retained, and ``skipped``
    is the total weight of the skipped baskets.
    """
    return (
        _explode_baskets(baskets_df)
        .groupBy("item", "size")
        .agg(*aliased_columns(weight="sum(weight)"))
        .selectExpr(
            "*",
            "sum(weight) OVER (PARTITION BY item ORDER BY size DESC) AS at_least_as_long",
            "sum(weight) OVER (PARTITION BY item) AS total",
        )
        .selectExpr(
            "*",
            f"at_least_as_long < {min_shared:d} OR at_least_as_long * {inverse_min_jaccard:d} < total AS skip",
        )
        .groupBy("item", "total")
        .agg(
            *aliased_columns(
                longest="max(if(skip, 0, size))", skipped="sum(if(skip, weight, 0))"
            )
        )
    )


def frequent_partners(
    baskets_df: DataFrame,
    totals_df: DataFrame,
    min_shared: int,
    inverse_min_jaccard: int,
) -> DataFrame:
    """Return item pairs ``(a, b)`` with overlap >= ``min_shared`` and Jaccard similarity >= ``1 / inverse_min_jaccard``.

    ``baskets_df`` has a unique ``basket``, its distinct ``items`` and its occurrence count as ``weight``;
    ``totals_df`` is the output of :func:`item_totals`. Candidates are generated only from baskets that neither item
    skips, so rare items and outlier baskets produce no pairs. Skipped baskets are then checked only for borderline
    candidates that could still reach the threshold.
    """

    def meets_threshold(overlap: str) -> str:
        return f"({overlap} >= {min_shared:d} AND ({overlap}) * {inverse_min_jaccard:d} >= both_totals - ({overlap}))"

    basket_items_df = _explode_baskets(baskets_df)
    prefix_df = materialize(
        basket_items_df.join(totals_df, "item").filter("size BETWEEN 2 AND longest"),
        "pairable",
    )
    num_slices = f"ceil(size / {SLICE_ITEMS})"
    item_struct = "struct(longest, item, total, skipped)"
    left_df = prefix_df.selectExpr(
        "basket",
        "weight",
        f"{item_struct} AS a",
        f"explode(sequence(0, {num_slices} - 1)) AS slice",
    )
    right_df = prefix_df.selectExpr(
        "basket", f"{item_struct} AS b", f"pmod(xxhash64(item), {num_slices}) AS slice"
    )
    # Ordering by ``longest`` guarantees that any shared basket skipped by ``b`` is also skipped by ``a``.
    candidates_df = (
        left_df.join(right_df.hint("merge"), ["basket", "slice"])
        .filter(
            f"a < b AND least(a.total, b.total) * {inverse_min_jaccard:d} >= greatest(a.total, b.total)"
        )
        .selectExpr(
            "a.item AS a",
            "b.item AS b",
            "a.total + b.total AS both_totals",
            "a.skipped",
            "weight",
        )
        .groupBy("a", "b", "both_totals", "skipped")
        .agg(*aliased_columns(seen="sum(weight)"))
        .filter(meets_threshold("seen + skipped"))
    )
    skipped_baskets_df = (
        basket_items_df.join(totals_df, "item")
        .filter("size > longest")
        .selectExpr("item AS a", "basket")
    )
    verified_df = (
        candidates_df.filter(f"NOT {meets_threshold('seen')}")
        .join(skipped_baskets_df, "a")
        .join(
            basket_items_df.selectExpr("item AS b", "basket", "weight"), ["b", "basket"]
        )
        .groupBy("a", "b", "both_totals", "seen")
        .agg(*aliased_columns(unseen="sum(weight)"))
        .filter(meets_threshold("seen + unseen"))
    )
    return (
        candidates_df.filter(meets_threshold("seen"))
        .select("a", "b")
        .union(verified_df.select("a", "b"))
    )


def _explode_baskets(baskets_df: DataFrame) -> DataFrame:
    return baskets_df.selectExpr(
        "basket", "weight", "size(items) AS size", "items"
    ).selectExpr("basket", "weight", "size", "explode(items) AS item")
