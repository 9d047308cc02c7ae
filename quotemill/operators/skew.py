"""Joins and key filters that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import comma_separated, aliased_columns

PREFILTER_SLOTS = 1 << 22
KEY_FILTER_WORDS = 1 << 21
# Blocked Bloom filter: each key's hash selects one 64-bit word and three bits to set in it.
_WORD = f"_hash & {KEY_FILTER_WORDS - 1}"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def skew_safe_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``per_key``, an aggregate or other DataFrame with one row per join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from the join's own shuffles.
    An aggregate is already partitioned by its key, which would prevent the split, so it is rebalanced first.
    """
    return rows.join(per_key.hint("rebalance"), list(keys), how)


def prefilter_by_key_hash(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``rows``.

    Only the distinct hash buckets of the keys are broadcast, so the broadcast is bounded by ``PREFILTER_SLOTS``.
    """
    bucket_expr = f"pmod(hash({key}), {PREFILTER_SLOTS})"
    return rows.join(
        F.broadcast(keys_df.selectExpr(f"{bucket_expr} AS _slot").distinct()),
        F.expr(f"{bucket_expr} = _slot"),
        "semi",
    )


def key_hashes(rows: DataFrame, keys: Sequence[str], *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the hash of each row's key as ``_hash``."""
    return rows.selectExpr(
        *extra_columns, f"xxhash64({comma_separated(keys)}) AS _hash"
    )


def duplicate_key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the :func:`key_hashes` that occur more than once. Only hashes are shuffled, not full rows."""
    return (
        key_hashes(rows, keys)
        .groupBy("_hash")
        .count()
        .filter("count > 1")
        .select("_hash")
    )


def split_by_key_hashes(
    rows: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the given :func:`key_hashes`.

    Rows with equal keys stay together. A Bloom filter of at most ``KEY_FILTER_WORDS`` words is broadcast to avoid
    shuffling ``rows``; the more keys it holds, the more false positives end up in the first DataFrame.
    """
    bloom_filter_df = hashes_df.groupBy(*aliased_columns(_word=_WORD)).agg(
        *aliased_columns(_set=f"bit_or({_BITS})")
    )
    joined_df = (
        key_hashes(rows, keys, "*")
        .select("*", *aliased_columns(_word=_WORD))
        .join(F.broadcast(bloom_filter_df), "_word", "left")
    )
    might_contain = f"(({_BITS}) & ~coalesce(_set, 0L)) = 0"
    return joined_df.filter(might_contain).selectExpr(*rows.columns), joined_df.filter(
        f"NOT {might_contain}"
    ).selectExpr(*rows.columns)
