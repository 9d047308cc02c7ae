"""Recursive smoothing of daily series.

Each smoothed value depends on the previous one, which a window frame cannot express. Spark parses, filters and
shuffles the bars, and only this final step runs on Arrow arrays, one symbol at a time.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.text import to_ddl, double_fields


def exponential_smoothing(values: np.ndarray, period: int, alpha: float) -> np.ndarray:
    """Apply exponential smoothing with factor ``alpha``, seeded with the mean of the first ``period`` values.

    The result is aligned to the end of the input and is ``period - 1`` elements shorter.
    """
    if len(values) < period:
        return np.empty(0)
    seed_values = values[:period].tolist()
    remaining_values = values[period:].tolist()
    smoothed = accumulate(
        remaining_values,
        lambda acc, x: acc + alpha * (x - acc),
        initial=sum(seed_values) / period,
    )
    return np.fromiter(smoothed, float, len(remaining_values) + 1)


def exponential_average(values: np.ndarray, period: int) -> np.ndarray:
    """Compute the standard exponential moving average (EMA)."""
    return exponential_smoothing(values, period, 2 / (period + 1))


def wilder_average(values: np.ndarray, period: int) -> np.ndarray:
    """Compute Wilder's moving average, which reacts more slowly than the standard EMA."""
    return exponential_smoothing(values, period, 1 / period)


def apply_per_series(
    df: DataFrame,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    func: Callable[..., Sequence[np.ndarray]],
) -> DataFrame:
    """Apply ``func`` to each symbol's ``input_cols`` in date order. Group size is bounded by the number of dates.

    ``func`` returns one array per output column, each aligned to the last date. The result has as many rows as
    the longest array, and shorter arrays are left-padded with nulls.
    """

    def process_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        results = func(*(group[name].to_numpy() for name in input_cols))
        max_length = max(map(len, results))
        padded = [
            pa.concat_arrays(
                [pa.nulls(max_length - len(result), pa.float64()), pa.array(result)]
            )
            for result in results
        ]
        keys = group.slice(len(group) - max_length)
        return pa.table(
            [keys["symbol"], keys["date"], *padded], ["symbol", "date", *output_cols]
        )

    schema = {"symbol": "string", "date": "date", **double_fields(*output_cols)}
    return (
        df.selectExpr("symbol", "date", *input_cols)
        .groupBy("symbol")
        .applyInArrow(process_group, to_ddl(schema))
    )
