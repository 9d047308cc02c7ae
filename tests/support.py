"""Test helpers for building input rows and comparing results."""

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from inspect import getmembers, isfunction
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quotemill.session import create_small_df
from quotemill.sources.inputs import SCHEMAS, Inputs

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
LOADED_AT = datetime(2025, 1, 10, 6, tzinfo=UTC)
day = date.fromisoformat


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def weekdays(first: str, count: int) -> list[date]:
    dates = (day(first) + timedelta(offset) for offset in range(count * 2 + 7))
    return [calendar_date for calendar_date in dates if calendar_date.weekday() < 5][
        :count
    ]


def to_json(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def landed(record, loaded_at: datetime = LOADED_AT, **keys) -> dict:
    return {
        **keys,
        "record": to_json(record),
        "source_s3_key": None,
        "loaded_at": loaded_at,
    }


def bar(
    symbol: str, trade_date, close, loaded_at: datetime = LOADED_AT, **fields
) -> dict:
    return landed(
        {"4. close": str(close), **fields},
        loaded_at,
        symbol=symbol,
        trade_date=str(trade_date),
    )


def article(
    delivery_id: int,
    symbol: str,
    url: str,
    published_at: str | None,
    score=None,
    loaded_at: datetime = LOADED_AT,
) -> dict:
    record = {
        "time_published": published_at,
        "ticker_sentiment": [{"ticker": symbol, "ticker_sentiment_score": score}],
    }
    return landed(record, loaded_at, delivery_id=delivery_id, symbol=symbol, url=url)


def response(
    response_id: int,
    endpoint: str,
    symbol: str | None,
    payload,
    fetched_at: str = "2025-03-03 06:00",
) -> dict:
    keys = {"response_id": response_id, "endpoint": endpoint, "symbol": symbol}
    return {
        **keys,
        "run_date": at(fetched_at).date(),
        "fetched_at": at(fetched_at),
        "payload": to_json(payload),
    }


def price_payload(closes: dict) -> dict:
    return {
        "Meta Data": {},
        "Time Series (Daily)": {
            str(trade_date): {"4. close": str(close)}
            for trade_date, close in closes.items()
        },
    }


def overview_payload(market_cap="1", **fields) -> dict:
    return {"Symbol": "ANY", "MarketCapitalization": market_cap, **fields}


def version(
    symbol: str, valid_from: str, valid_to: str | None = None, **values
) -> dict:
    return {
        "symbol": symbol,
        "valid_from": at(valid_from),
        "valid_to": valid_to and at(valid_to),
        **values,
    }


def make_watchlist_rows(*symbols: str, active: bool = True) -> list[dict]:
    return [
        {"symbol": symbol, "company_name": f"{symbol} Works", "is_active": active}
        for symbol in symbols
    ]


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        ),
    )


def write_tables(folder, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_inputs(spark: SparkSession, **tables: Sequence[dict]) -> Inputs:
    """Build ``Inputs`` from the given rows. Omitted tables are empty."""
    return Inputs(
        spark,
        given={
            name: spark.createDataFrame(make_arrow_table(name, rows))
            for name, rows in tables.items()
        },
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], **schema: str) -> DataFrame:
    return create_small_df(spark, list(rows), schema)


def make_closes_df(
    spark: SparkSession, first: str = "2024-01-01", **series: Sequence[float | None]
) -> DataFrame:
    """Build a DataFrame of closing prices on consecutive weekdays, with one symbol per keyword argument."""
    rows = [
        (symbol, trade_date, None if close is None else float(close))
        for symbol, closes in series.items()
        for trade_date, close in zip(weekdays(first, len(closes)), closes)
    ]
    return make_df(spark, rows, symbol="string", date="date", close="double")


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with floating-point columns last in the sort key."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).toArrow()

    def sort_key(row: tuple) -> list:
        cells = sorted(
            zip(map(pa.types.is_floating, result.schema.types), row),
            key=lambda cell: cell[0],
        )
        return [(value is not None, value) for _, value in cells]

    return sorted(zip(*(column.to_pylist() for column in result.columns)), key=sort_key)


def assert_rows_equal(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in order, comparing floats within ``tolerance``."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement on the input tables in ``folder`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def discover_jobs(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    members = getmembers(module, isfunction)
    return {
        name: job
        for name, job in members
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def run_cases_concurrently(
    request, spark: SparkSession, jobs: Mapping[str, Callable]
) -> Iterator[dict[tuple, Future]]:
    """Run the requesting module's selected test cases concurrently, since one small job leaves most cores idle.

    Intended as a fixture body. Yields a dict of futures keyed by each case's ``name`` and ``folder``.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]

    def run_job(name: str, folder: str) -> pa.Table:
        return jobs[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
        if case["folder"] != "sample_dir" or os.environ.get("TEST_DATA_DIR")
    }
    pool.shutdown(cancel_futures=True)


def capture_write_plans(monkeypatch) -> dict[str, str]:
    """Return a dict that records the physical plan of each subsequent Parquet write, keyed by output path."""
    plans = {}

    def spy(writer, path, *args, original_write=DataFrameWriter.parquet, **kwargs):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return plans


def count_calendar_and_fund_computations(plans: Mapping[str, str]) -> tuple[int, ...]:
    """Return how many plans derive the trading calendar from price bars and how many compute ETF returns."""
    return tuple(
        sum(marker in plan for plan in plans.values())
        for marker in ("keys=[trade_date#", "AS etf_symbol#")
    )


def count_downstream_shuffles(plan: str, pattern: str) -> list[int]:
    """Return the number of downstream shuffles for each plan line that matches the regex ``pattern``."""
    counts, shuffle_depths = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        shuffle_depths = [
            shuffle_depth for shuffle_depth in shuffle_depths if shuffle_depth < depth
        ]
        if re.search(pattern, line):
            counts.append(len(shuffle_depths))
        if line[depth:].startswith("Exchange"):
            shuffle_depths.append(depth)
    return counts


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
