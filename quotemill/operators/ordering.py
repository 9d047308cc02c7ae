"""Ranking and window operators that stay distributed when keys are skewed."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import comma_separated, aliased_columns
from quotemill.operators.skew import skew_safe_join
from quotemill.session import materialize, create_small_df

SALTS = 256
# Time bucket sizes, in seconds, used to sub-partition each key: first by minute, then by day.
BUCKET_SECONDS = (60, 86_400)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark's window group limit optimization applies ``limit`` map-side, before the shuffle, so a hot key never lands
    entirely in one task. It only applies to small limits, so larger ones use a salted first pass instead.
    """

    def rank_and_limit(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {comma_separated(partition_cols)} ORDER BY {order_by}) AS {rank_col}"
        return df.selectExpr("*", row_number_expr).filter(f"{rank_col} <= {limit:d}")

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = rows.selectExpr("*", f"pmod(xxhash64(*), {SALTS}) AS _salt")
        rows = rank_and_limit(salted_df, [*keys, "_salt"]).drop("_salt", rank_col)
    return rank_and_limit(rows, keys)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key, ordered by the ``recency`` columns. Nulls are treated as oldest."""
    order_by = comma_separated(f"{column} DESC NULLS LAST" for column in recency)
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add ``value`` from the previous row per key. ``order_by`` must start with a timestamp; ``value`` must be non-null."""
    return _with_adjacent_value(rows, keys, order_by, f"lag({value})", output_col)


def with_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add ``value`` from the next row per key. ``order_by`` must start with a timestamp; ``value`` must be non-null."""
    return _with_adjacent_value(rows, keys, order_by, f"lead({value})", output_col)


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
    bucket_sizes: Sequence[int] = BUCKET_SECONDS,
) -> DataFrame:
    """Add the running maximum of ``value`` per key, excluding the current row. ``order_by`` must start with a timestamp.

    Each time bucket is scanned independently and combined with the maximum of all earlier buckets, which is computed
    recursively from one row per bucket.
    """
    preceding_frame = f"ORDER BY {comma_separated(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    if not bucket_sizes:
        return rows.selectExpr(
            "*",
            f"max({value}) OVER (PARTITION BY {comma_separated(keys)} {preceding_frame}) AS {output_col}",
        )
    bucketed_df = rows.selectExpr(
        "*",
        f"timestamp_seconds({_span(order_by[0], bucket_sizes[0])} * {bucket_sizes[0]}) AS _span",
    )
    bucket_max_df = bucketed_df.groupBy(*keys, *aliased_columns(_start="_span")).agg(
        *aliased_columns(_greatest=f"max({value})")
    )
    prefix_max_df = with_preceding_max(
        bucket_max_df, keys, ["_start"], "_greatest", "_before", bucket_sizes[1:]
    )
    joined_df = skew_safe_join(
        bucketed_df,
        prefix_max_df.selectExpr(*keys, "_start AS _span", "_before AS _carry"),
        [*keys, "_span"],
    )
    local_max_expr = f"max({value}) OVER (PARTITION BY {comma_separated(keys)}, _span {preceding_frame})"
    return joined_df.selectExpr(
        *rows.columns, f"greatest(_carry, {local_max_expr}) AS {output_col}"
    )


def _span(timestamp_col: str, seconds: int) -> str:
    return f"floor(unix_seconds({timestamp_col}) / {seconds})"


def _with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offset_expr: str,
    output_col: str,
) -> DataFrame:
    """Compute a one-row lag or lead without sorting all rows of a key in a single task.

    The first window runs within each minute. Only the first and last row of each minute share the per-day window,
    and only the first and last row of each day share the final window, so its size is bounded by the number of days.
    """
    adjacent_value = "NULL"
    interior_bucket = "bigint(NULL)"
    for seconds in BUCKET_SECONDS:
        bucket_window = f"OVER (PARTITION BY {comma_separated(keys)}, {_span(order_by[0], seconds)}, {interior_bucket} ORDER BY {comma_separated(order_by)})"
        interior_expr = f"if(lag(true) {bucket_window} AND lead(true) {bucket_window}, {_span(order_by[0], BUCKET_SECONDS[0])}, NULL)"
        column_exprs = {
            "_near": f"coalesce({adjacent_value}, {offset_expr} {bucket_window})",
            "_inside": f"coalesce({interior_bucket}, {interior_expr})",
        }
        rows = rows.withColumns(
            {column: F.expr(expression) for column, expression in column_exprs.items()}
        )
        adjacent_value, interior_bucket = column_exprs
    final_window = f"OVER (PARTITION BY {comma_separated(keys)}, _inside ORDER BY {comma_separated(order_by)})"
    return rows.selectExpr(
        "*", f"coalesce(_near, {offset_expr} {final_window}) AS {output_col}"
    ).drop("_near", "_inside")


def sort_without_recompute(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort an expensive DataFrame without computing it twice.

    A global sort evaluates its input twice, the first time to sample range partition bounds. Inserting a shuffle
    before the sort means only the shuffle read is repeated.
    """
    return rows.hint("rebalance", rows.columns[0]).orderBy(*order_by)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number by ``order_by`` without shuffling all rows to a single partition.

    The rows are sorted and materialized so that partition assignment is stable across retries. Each partition is
    then offset by the row count of the preceding partitions. Only one row per partition is collected and broadcast.
    """
    sorted_df = sort_without_recompute(rows, *order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    materialized_df = materialize(sorted_df, "positions")
    partition_stats = sorted(
        materialized_df.groupBy("_range")
        .agg(*aliased_columns(first="min(_serial)", size="count(*)"))
        .collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets_df = create_small_df(
        rows.sparkSession,
        [
            (partition_id, start - first_id)
            for (partition_id, first_id, _), start in zip(
                partition_stats, start_positions
            )
        ],
        {"_range": "int", "_shift": "bigint"},
    )
    return materialized_df.join(F.broadcast(offsets_df), "_range").selectExpr(
        *rows.columns, f"_serial + _shift AS {output_col}"
    )
