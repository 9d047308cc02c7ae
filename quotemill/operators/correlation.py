"""Exact top-k correlated peers within groups, using tiled matrix multiplication.

All pairs of series in a group are compared without materializing a row per pair. Each group is split into tiles of
bounded size. A task multiplies two tiles and emits only the top-k peers of each series, so a skewed group is
distributed across many tasks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.operators.ordering import top_n_per_key
from quotemill.operators.skew import skew_safe_join

TILE_SERIES = 512
DAYS_PER_PRODUCT = 2048
RANKING_DECIMALS = 9
# A variance below this fraction of the sum of squares indicates catastrophic cancellation and is recomputed directly.
CANCELLATION_LIMIT = 1e-4

_MATCHES = "symbol string, peer string, peer_group string, common_days bigint, correlation double, rounded double"


class Series(NamedTuple):
    """The time series of one symbol, as parallel arrays of days and values."""

    days: np.ndarray
    values: np.ndarray


def top_correlated_peers(
    values: DataFrame,
    groups_df: DataFrame,
    partners: int,
    min_days: int,
    tile_series: int = TILE_SERIES,
) -> DataFrame:
    """Return each symbol's top ``partners`` peers by Pearson correlation over common days, ranked in ``position``.

    ``values`` has ``symbol``, ``date`` and ``value``; ``groups_df`` has ``symbol`` and ``peer_group``. A pair needs
    at least ``min_days`` common days, and neither series may be constant over them. Correlations are ranked at nine
    decimal places, with ties broken by ascending peer symbol.
    """
    series_df = (
        values.filter("value IS NOT NULL")
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                points="collect_list(struct(unix_date(date) AS day, value))",
                varies="min(value) < max(value)",
            )
        )
        .filter(f"varies AND size(points) >= {min_days:d}")
    )
    tile_counts_df = groups_df.groupBy("peer_group").agg(
        *aliased_columns(tiles=f"ceil(count(*) / {tile_series:d})")
    )
    candidates_df = (
        series_df.join(
            skew_safe_join(groups_df, tile_counts_df, ["peer_group"]), "symbol"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(symbol), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr("*", "least(tile, other) AS low", "greatest(tile, other) AS high")
        .groupBy("peer_group", "low", "high")
        .applyInArrow(
            lambda tiles: _correlate_tiles(tiles, partners, min_days), _MATCHES
        )
    )
    return top_n_per_key(
        candidates_df, ["symbol"], "rounded DESC, peer", partners
    ).drop("rounded")


def _correlate_tiles(tiles: pa.Table, partners: int, min_days: int) -> pa.Table:
    """Return the top peers of each series between two tiles (in both directions) or within a single tile."""
    tiles = tiles.sort_by("symbol")
    tile_ids = tiles["tile"].to_numpy()
    left_idx, right_idx = (
        np.flatnonzero(tile_ids == tiles[side][0].as_py()) for side in ("low", "high")
    )
    series = [
        Series(*(field.to_numpy() for field in points.values.flatten()))
        for points in tiles["points"]
    ]

    common_days = np.zeros((len(series),) * 2, np.int64)
    correlation = np.full((len(series),) * 2, np.nan)
    if len(left_idx) and len(right_idx):
        block = np.ix_(left_idx, right_idx)
        common_days[block], correlation[block] = _correlate(
            [series[i] for i in left_idx], [series[i] for i in right_idx], min_days
        )
    common_days = np.maximum(common_days, common_days.T)
    correlation = np.fmax(correlation, correlation.T)
    np.fill_diagonal(correlation, np.nan)

    rounded = np.round(correlation, RANKING_DECIMALS)
    top_peers = np.argsort(-rounded, axis=1, kind="stable")[:, :partners]
    symbol_idx, rank_idx = np.nonzero(
        ~np.isnan(np.take_along_axis(rounded, top_peers, axis=1))
    )
    peer_idx = top_peers[symbol_idx, rank_idx]
    return pa.table(
        {
            "symbol": tiles["symbol"].take(symbol_idx),
            "peer": tiles["symbol"].take(peer_idx),
            "peer_group": tiles["peer_group"].take(symbol_idx),
            "common_days": common_days[symbol_idx, peer_idx],
            "correlation": correlation[symbol_idx, peer_idx],
            "rounded": rounded[symbol_idx, peer_idx],
        }
    )


def _correlate(
    left: list[Series], right: list[Series], min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return common-day counts and correlations for all left-right pairs. Ineligible pairs have a NaN correlation."""
    calendar = np.intersect1d(
        *(np.concatenate([days for days, _ in side]) for side in (left, right))
    )
    sums = np.zeros((6, len(left), len(right)))
    for start in range(0, len(calendar), DAYS_PER_PRODUCT):
        chunk_days = calendar[start : start + DAYS_PER_PRODUCT]
        mask_x, x = _as_matrix(left, chunk_days)
        mask_y, y = _as_matrix(right, chunk_days)
        sums += [
            mask_x @ mask_y.T,
            x @ mask_y.T,
            mask_x @ y.T,
            (x * x) @ mask_y.T,
            mask_x @ (y * y).T,
            x @ y.T,
        ]
    count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums

    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / count
        sq_dev_y = sum_yy - sum_y**2 / count
        is_eligible = (count >= min_days) & (sum_xx > 0) & (sum_yy > 0)
        correlation = np.where(
            is_eligible,
            (sum_xy - sum_x * sum_y / count) / np.sqrt(sq_dev_x * sq_dev_y),
            np.nan,
        )
    is_imprecise = (sq_dev_x < CANCELLATION_LIMIT * sum_xx) | (
        sq_dev_y < CANCELLATION_LIMIT * sum_yy
    )
    for row, column in zip(*np.nonzero(is_eligible & is_imprecise)):
        correlation[row, column] = _correlate_directly(left[row], right[column])
    return count, np.clip(correlation, -1, 1)


def _as_matrix(
    side: list[Series], calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a presence mask and median-centred values, both series by day. Missing days are zero-filled."""
    mask, centred = np.zeros((2, len(side), len(calendar)))
    for row, (days, values) in enumerate(side):
        columns = np.searchsorted(calendar, days).clip(max=len(calendar) - 1)
        in_calendar = calendar[columns] == days
        mask[row, columns[in_calendar]] = 1
        centred[row, columns[in_calendar]] = values[in_calendar] - np.median(values)
    return mask, centred


def _correlate_directly(left: Series, right: Series) -> float:
    _, left_idx, right_idx = np.intersect1d(
        left.days, right.days, assume_unique=True, return_indices=True
    )
    x = left.values[left_idx]
    y = right.values[right_idx]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
