"""Tests for live tables with late, duplicate and revised records. Each job is restarted between input batches."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from quotemill.session import materialize
from quotemill.sources.warehouse import Layer, Warehouse
from quotemill.streaming import bursts, drawdowns, responses, sentiment
from quotemill.streaming.runner import read_input_stream, read_live_table
from tests.support import (
    make_arrow_table,
    article,
    assert_rows_equal,
    at,
    bar,
    day,
    make_watchlist_rows,
    make_inputs,
    overview_payload,
    price_payload,
    response,
    collect_sorted_rows,
    capture_write_plans,
)


@pytest.fixture
def deliver(spark, tmp_path: Path):
    """Return a helper that writes rows to a table's input directory and returns a stream over that directory."""

    def write_input_file(table: str, *rows: dict):
        (tmp_path / table).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            tmp_path / table / f"{uuid.uuid4().hex}.parquet",
        )
        return read_input_stream(spark, str(tmp_path / table), table)

    return write_input_file


def test_revised_article_is_removed_from_its_previous_date(warehouse, deliver):
    original = article(1, "A", "u", "20240102T090000", "1")
    other = article(2, "A", "v", "20240802T090000", "0")
    revised = article(3, "A", "u", "20240802T100000", "0.5")
    for batch in ([original, other], [revised], [original]):
        sentiment.start_daily_sentiment(
            warehouse, deliver("raw_news", *batch)
        ).awaitTermination()
    assert collect_sorted_rows(read_live_table(warehouse, sentiment.SENTIMENT)) == [
        ("A", day("2024-08-02"), 0.25, None, 2)
    ]


def test_prices_and_news_join_regardless_of_arrival_order(spark, warehouse, deliver):
    watchlist = make_inputs(
        spark,
        watchlist=[*make_watchlist_rows("A"), *make_watchlist_rows("B", active=False)],
    )["watchlist"]
    batches = [
        (
            [bar("A", "2024-01-02", 10), bar("B", "2024-01-02", 1)],
            article(1, "A", "u", "20240802T090000", "1"),
        ),
        (
            [bar("A", "2024-08-02", "None"), bar("A", "2024-08-05", 12)],
            article(2, "A", "v", "20240102T090000", "-1"),
        ),
    ]
    for bars, news in batches:
        streams = deliver("raw_prices", *bars), deliver("raw_news", news)
        sentiment.start_price_sentiment(
            warehouse, *streams, watchlist
        ).awaitTermination()
    assert [
        row[2:]
        for row in collect_sorted_rows(
            read_live_table(warehouse, sentiment.PRICE_SENTIMENT)
        )
    ] == [
        (10, -1, 1),
        (None, 1, 1),
        (12, None, 0),
    ]


def test_batch_is_joined_to_watchlist_and_stored_articles_once(
    spark, warehouse, deliver, monkeypatch
):
    watchlist = materialize(
        make_inputs(spark, watchlist=make_watchlist_rows("A", "A", None))["watchlist"],
        "watchlist",
    )
    plans = capture_write_plans(monkeypatch)
    files_read = set()

    def spy_write(layer, table, df, *args, original_write=Layer.write, **kwargs):
        files_read.update(df.inputFiles())
        return original_write(layer, table, df, *args, **kwargs)

    def run_batch(bars: list[dict], news: list[dict]) -> list[tuple]:
        streams = deliver("raw_prices", *bars, *bars), deliver("raw_news", *news, *news)
        sentiment.start_price_sentiment(
            warehouse, *streams, watchlist
        ).awaitTermination()
        return [
            row[2:]
            for row in collect_sorted_rows(
                read_live_table(warehouse, sentiment.PRICE_SENTIMENT)
            )
        ]

    monkeypatch.setattr(Layer, "write", spy_write)
    initial_cached_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    bars = [
        bar("A", "2024-01-02", 10),
        bar("A", "2024-08-02", "None"),
        bar(None, "2024-01-02", 1),
    ]
    news = [
        article(1, "A", "u", "20240102T090000", "1"),
        article(2, "A", "v", None),
        article(3, None, "u", None),
    ]
    assert run_batch(bars, news) == [(10, 1, 1), (None, None, 0)]
    assert run_batch([], []) == [(10, 1, 1), (None, None, 0)]
    revised = [
        article(4, "A", "u", None, "1"),
        article(5, "A", "v", "20240802T090000", "-1"),
    ]
    assert run_batch([bar("A", "2024-08-02", 12, at("2025-02-01"))], revised) == [
        (10, None, 0),
        (12, -1, 1),
    ]
    assert files_read.isdisjoint(watchlist.inputFiles())
    assert [
        path
        for path, plan in plans.items()
        if "/live/" in path and "keys=[_hash#" in plan
    ] == []
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_cached_rdd_count
    )


def test_late_and_restated_bars_update_drawdown(warehouse, deliver):
    def run_batch(*bars: dict) -> list[tuple]:
        drawdowns.start_drawdown_monitor(
            warehouse, deliver("raw_prices", *bars)
        ).awaitTermination()
        return [
            row[2:]
            for row in collect_sorted_rows(
                read_live_table(warehouse, drawdowns.DRAWDOWNS)
            )
        ]

    bars = [
        bar("A", "2024-03-01", 50),
        bar("A", "2024-03-04", 40),
        bar("A", "2024-04-01", 80),
        bar("A", "2024-04-02", 0),
    ]
    assert_rows_equal(run_batch(*bars), [(3, 80, 80, 0, -0.2)])
    assert_rows_equal(
        run_batch(bar("A", "2023-12-01", 100), bars[0]), [(4, 80, 100, -0.2, -0.6)]
    )
    assert_rows_equal(
        run_batch(bar("A", "2024-03-04", 70, at("2025-02-01"))),
        [(4, 80, 100, -0.2, -0.5)],
    )


def test_late_article_merges_sessions_and_batch_replay_is_idempotent(
    warehouse, deliver, monkeypatch
):
    timestamps = [
        "20240331T200000",
        "20240401T080000",
        "20240401T140001",
        "20240401T020000",
    ]
    articles = [
        article(number, "A", f"u{number}", timestamp)
        for number, timestamp in enumerate(timestamps)
    ]
    bursts.start_news_bursts(
        warehouse, deliver("raw_news", *articles[:3])
    ).awaitTermination()
    assert read_live_table(warehouse, bursts.BURSTS).isEmpty()

    def publish_then_fail(
        layer: Layer, batch: int, original_publish=Layer.publish
    ) -> None:
        original_publish(layer, batch)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Layer, "publish", publish_then_fail)
        bursts.start_news_bursts(
            warehouse, deliver("raw_news", *articles)
        ).awaitTermination()
    bursts.start_news_bursts(warehouse, deliver("raw_news")).awaitTermination()
    assert collect_sorted_rows(read_live_table(warehouse, bursts.BURSTS)) == [
        ("A", at("2024-03-31 20:00"), at("2024-04-01 08:00"), 3)
    ]


def price_response(number: int, symbol: str, month: int) -> dict:
    return response(
        number, "daily_prices", symbol, price_payload({f"2024-{month:02d}-01": number})
    )


def profile_response(number: int, symbol: str, month: int) -> dict:
    return response(
        number,
        "overview",
        symbol,
        overview_payload(str(number)),
        f"2024-{month:02d}-01",
    )


def dated_article(number: int, symbol: str, month: int) -> dict:
    return article(number, symbol, f"u{number}", f"2024{month:02d}02T090000")


def dated_bar(number: int, symbol: str, month: int) -> dict:
    return bar(symbol, f"2024-{month:02d}-01", number + 1)


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (responses.start_ingest, "responses", price_response),
        (responses.start_fundamentals_history, "responses", profile_response),
        (sentiment.start_daily_sentiment, "raw_news", dated_article),
        (sentiment.start_price_sentiment, "raw_news", dated_article),
        (bursts.start_news_bursts, "raw_news", dated_article),
        (drawdowns.start_drawdown_monitor, "raw_prices", dated_bar),
    ],
)
def test_single_late_row_reads_and_rewrites_few_files(
    spark, tmp_path, deliver, monkeypatch, job, table, row
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), buckets=8)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def run_and_list_files(*rows: dict) -> set[Path]:
        streams = [deliver(table, *rows)]
        if job is sentiment.start_price_sentiment:
            streams = [
                deliver("raw_prices"),
                *streams,
                make_inputs(spark, watchlist=make_watchlist_rows(*symbols))[
                    "watchlist"
                ],
            ]
        job(warehouse, *streams).awaitTermination()
        return {
            path
            for path in Path(warehouse.root).rglob("*.parquet")
            if "/bucket=" in str(path)
        }

    history_keys = [(symbol, month) for symbol in symbols for month in (1, 10)]
    existing_files = run_and_list_files(
        *(row(number, *key) for number, key in enumerate(history_keys))
    )
    files_read = set()

    def spy_read(*args, original_read=Layer.read):
        df = original_read(*args)
        files_read.update(
            Path(uri.removeprefix("file:")).resolve() for uri in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Layer, "read", spy_read)
    files_written = run_and_list_files(row(99, "A", 2)) - existing_files
    assert (
        0 < len(files_written) < len(existing_files) / 4
        and 0 < len(files_read & existing_files) < len(existing_files) / 4
    )
