"""As-of and interval joins that scale with input and output size and avoid a Cartesian product."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quotemill.functions.text import comma_separated, aliased_columns
from quotemill.operators.ordering import with_preceding_max, with_lead
from quotemill.operators.reshape import union_all

# Any interval within the years 1 to 9999 is shorter than 2 ** 22 days, or 2 ** 59 microseconds.
DAY_BITS = 22
MICROSECOND_BITS = 59
_BLOCK_KEY = ["_level", "_block"]


def as_of_join(
    df: DataFrame, timelines: Mapping[str, DataFrame], keys: Sequence[str], on: str
) -> DataFrame:
    """Join each row to the latest value for its key in each timeline, on or before the row's date.

    A timeline has the columns ``keys``, ``on`` and a value column named after the timeline, usually a struct. Ties
    on a date resolve to the greatest value. Nulls are forward-filled like any other value, with no staleness limit.

    All timelines share one shuffle and one sort with ``df``. The output is partitioned by ``keys`` and ordered by
    ``on``, which later windows can reuse. Both sides should have daily grain to bound the number of rows per key.
    """
    event_dfs = [
        timeline.selectExpr(*keys, on, f"struct({on}, {name}) AS _{name}")
        for name, timeline in timelines.items()
    ]
    cumulative_window = f"OVER (PARTITION BY {comma_separated(keys)} ORDER BY {on} RANGE UNBOUNDED PRECEDING)"
    latest_exprs = [
        f"(max(_{name}) {cumulative_window}).{name} AS {name}" for name in timelines
    ]
    combined_df = union_all([df.selectExpr("*", "true AS _is_row"), *event_dfs])
    return (
        combined_df.selectExpr(*df.columns, *latest_exprs, "_is_row")
        .filter("_is_row")
        .drop("_is_row")
    )


def interval_timeline(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    value_col: str,
    on: str,
) -> DataFrame:
    """Convert date intervals to a timeline, so that :func:`as_of_join` can perform an interval join.

    Intervals are half-open, ``[start_col, end_col)``, and a null end is open-ended. Overlaps resolve to the greatest
    ``value_col``, so values must increase with ``start_col``. The active value can change only at a boundary. At a
    start, it comes from an interval starting there. Only ends that do not coincide with a start require a lookup of
    an earlier interval that is still active; if there is none, the timeline value becomes null.
    """
    intervals_df = intervals_df.selectExpr(
        *keys,
        value_col,
        f"unix_date({start_col}) AS _start",
        f"coalesce(unix_date({end_col}), unix_date(DATE '9999-12-31') + 1) AS _end",
    ).filter(" AND ".join(["_start < _end", *(f"{key} IS NOT NULL" for key in keys)]))
    boundaries_df = (
        intervals_df.selectExpr(
            *keys, f"stack(2, _start, {value_col}, _end, NULL) AS (_day, {value_col})"
        )
        .filter("_day <= unix_date(DATE '9999-12-31')")
        .groupBy(*keys, "_day")
        .agg(*aliased_columns(**{value_col: f"max({value_col})"}))
    )
    block_max_df = (
        _covering_blocks(intervals_df, "_start", "_end")
        .groupBy(*keys, *_BLOCK_KEY)
        .agg(*aliased_columns(**{value_col: f"max({value_col})"}))
    )
    unmatched_ends_df = _enclosing_blocks(
        boundaries_df.filter(f"{value_col} IS NULL").drop(value_col), "_day", DAY_BITS
    )
    still_active_df = _join_blocks(unmatched_ends_df, block_max_df, keys)
    return boundaries_df.unionByName(still_active_df).selectExpr(
        *keys, f"date_from_unix_date(_day) AS {on}", value_col
    )


def overlapping_pairs(
    periods_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return each pair of overlapping periods per key once, with their start times as ``earlier`` and ``later``.

    Periods are half-open timestamp intervals with distinct start times within a key. The join is limited to periods
    that end after the next one starts and periods that start before an earlier one ends. Both sets are empty for
    a valid history.
    """
    periods_df = periods_df.select(*keys, start_col, end_col)
    overlaps_next_df = (
        with_lead(periods_df, keys, [start_col], start_col, "_next")
        .filter(f"_next < {end_col}")
        .selectExpr(
            *keys,
            f"{start_col} AS earlier",
            "unix_micros(_next) AS _from",
            f"unix_micros({end_col}) AS _until",
        )
    )
    overlaps_earlier_df = (
        with_preceding_max(periods_df, keys, [start_col], end_col, "_reach")
        .filter(f"{start_col} < _reach")
        .selectExpr(
            *keys, f"{start_col} AS later", f"unix_micros({start_col}) AS _at", end_col
        )
    )
    pairs_df = _join_blocks(
        _enclosing_blocks(overlaps_earlier_df, "_at", MICROSECOND_BITS),
        _covering_blocks(overlaps_next_df, "_from", "_until"),
        keys,
    )
    return pairs_df.filter(f"earlier < {end_col}").select(*keys, "earlier", "later")


def _join_blocks(
    points_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on key and block, forcing a sort-merge join: Spark underestimates exploded data and could broadcast it."""
    return points_df.join(ranges_df.hint("merge"), [*keys, *_BLOCK_KEY]).drop(
        *_BLOCK_KEY
    )


def _covering_blocks(ranges_df: DataFrame, low_col: str, high_col: str) -> DataFrame:
    """Decompose each integer range ``[low_col, high_col)`` into the fewest aligned power-of-two blocks.

    A point is in a range if and only if one of these blocks is among its :func:`_enclosing_blocks`, which turns a
    range join into an equi-join with no false positives.
    """
    start_block = f"-shiftright(-{low_col}, _level)"
    end_block = f"shiftright({high_col}, _level)"
    boundary_blocks = f"array(if(({start_block} & 1) = 1, {start_block}, NULL), if(({end_block} & 1) = 1, {end_block} - 1, NULL))"
    return (
        ranges_df.selectExpr(
            "*",
            f"explode(sequence(0, int(log2({high_col} - {low_col})) + 1)) AS _level",
        )
        .filter(f"{start_block} < {end_block}")
        .selectExpr("*", f"explode({boundary_blocks}) AS _block")
        .filter("_block IS NOT NULL")
    )


def _enclosing_blocks(points_df: DataFrame, point_col: str, num_bits: int) -> DataFrame:
    """Explode each row into the aligned power-of-two blocks that contain the integer ``point_col``, one per level."""
    levels_df = points_df.selectExpr(
        "*", f"explode(sequence(0, {num_bits - 1})) AS _level"
    )
    return levels_df.selectExpr("*", f"shiftright({point_col}, _level) AS _block")
