"""Backfills of selected symbols and feeds, and resumable multi-day loads."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import aliased_columns
from quotemill.ingest.load import Load, file_away, load_responses, screen_once
from quotemill.ingest.raw import LANDING, explode_entries, upsert_entries
from quotemill.ingest.validation import IS_MACRO, select_accepted_documents
from quotemill.session import run_concurrently, create_small_df
from quotemill.sources import feeds
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Table, Warehouse

# User-facing feed aliases and the endpoints they expand to.
ENDPOINTS_BY_FEED = {
    "prices": feeds.PRICES.endpoints,
    "news": feeds.NEWS.endpoints,
    "technicals": feeds.TECHNICALS.endpoints,
    "economic": feeds.MACRO.endpoints,
}

Symbols = DataFrame | Iterable[str] | None

LEDGER = Table(
    "load_ledger",
    {
        "load_day": "date",
        "accepted": "bigint",
        "rejected": "bigint",
        "rows_upserted": "bigint",
    },
)


def resolve_feeds(feed_names: str | Iterable[str]) -> set[str]:
    """Resolve feed names, given as an iterable or a comma-separated string, to endpoints."""
    stripped_names = {
        name.strip()
        for name in (
            feed_names.split(",") if isinstance(feed_names, str) else feed_names
        )
    }
    return {
        endpoint
        for name in stripped_names - {""}
        for endpoint in ENDPOINTS_BY_FEED.get(name, [name])
    }


def filter_responses(
    responses: DataFrame, symbols: Symbols, endpoints: set[str]
) -> DataFrame:
    """Filter responses by endpoint and symbol. Macro responses bypass the symbol filter, and ``None`` disables it.

    The given symbols are trimmed and uppercased. Pass long lists as a DataFrame with a ``symbol`` column.
    """
    responses = responses.filter(F.col("endpoint").isin(*sorted(endpoints)))
    if symbols is None:
        return responses
    if not isinstance(symbols, DataFrame):
        symbols = create_small_df(
            responses.sparkSession,
            [(symbol,) for symbol in symbols],
            {"symbol": "string"},
        )
    symbols_df = symbols.selectExpr(
        r"upper(regexp_replace(symbol, r'(?U)^\s+|\s+$', '')) AS symbol"
    ).filter("symbol <> ''")
    return responses.filter(IS_MACRO).unionByName(
        responses.filter(f"NOT {IS_MACRO}").join(symbols_df, "symbol", "semi")
    )


def backfill(
    warehouse: Warehouse,
    inputs: Inputs,
    symbols: Symbols,
    feed_names: str | Iterable[str],
) -> Load:
    """Load only the selected symbols and feeds, leaving all other stored rows unchanged."""
    endpoints = resolve_feeds(feed_names)
    tables = [
        table for table in feeds.RAW_TABLES if endpoints.intersection(table.endpoints)
    ]
    return load_responses(
        warehouse,
        filter_responses(inputs["responses"], symbols, endpoints),
        inputs,
        tables,
    )


def load_by_day(
    warehouse: Warehouse,
    responses: DataFrame,
    opening: Inputs | None = None,
    on_loaded: Callable[[date], None] | None = None,
) -> None:
    """Load responses one UTC fetch date at a time, oldest first, checkpointing each completed day in a ledger.

    A restart skips days in the ledger unless new responses have arrived for them. Loads are idempotent, so a failure
    between publishing a day's rows and its ledger entry only causes a harmless reload. ``on_loaded`` is called with
    each day between those two steps. All pending days are validated and archived in one batch before any is loaded.
    """
    spark = warehouse.spark
    raw_layer = warehouse.layer("raw")
    audit_layer = warehouse.layer("audit")
    dated_df = responses.selectExpr("*", "date(fetched_at) AS load_day")
    fetched_counts_df = dated_df.groupBy("load_day").agg(
        *aliased_columns(responses="count(DISTINCT response_id)")
    )
    loaded_counts_df = audit_layer.read(LEDGER).selectExpr(
        "load_day", "accepted + rejected AS responses"
    )
    pending_days = [
        day
        for day, _ in fetched_counts_df.join(
            loaded_counts_df, ["load_day", "responses"], "anti"
        ).collect()
    ]
    if not pending_days:
        return

    validated_df = screen_once(
        dated_df.filter(F.col("load_day").isin(*pending_days)), "load_day"
    )
    count_cols = aliased_columns(
        accepted="count_if(accepted)",
        rejected="count_if(NOT accepted)",
        rows_upserted="sum(rows_upserted)",
    )
    new_ledger_rows, existing_ledger_rows, _ = run_concurrently(
        spark,
        validated_df.groupBy("load_day").agg(*count_cols).collect,
        audit_layer.read(LEDGER).collect,
        partial(file_away, warehouse, validated_df),
    )
    ledger = {row.load_day: row for row in existing_ledger_rows}
    entries_df = explode_entries(
        select_accepted_documents(validated_df, "load_day"), "load_day"
    )
    for row in sorted(new_ledger_rows):
        ledger[row.load_day] = row
        run_concurrently(
            spark,
            partial(
                upsert_entries,
                raw_layer,
                entries_df.filter(F.col("load_day") == row.load_day).drop("load_day"),
                opening,
            ),
            partial(
                audit_layer.write,
                LEDGER,
                create_small_df(spark, sorted(ledger.values()), LEDGER.schema).coalesce(
                    1
                ),
            ),
        )
        raw_layer.publish()
        if on_loaded:
            on_loaded(row.load_day)
        audit_layer.publish()


def get_ledger_with_current_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ledger with the number of raw rows whose current version was fetched on each day."""
    landing_df = warehouse.layer("raw").read(LANDING)
    row_counts_df = landing_df.groupBy(
        *aliased_columns(load_day="date(loaded_at)")
    ).agg(*aliased_columns(rows_surviving="count(*)"))
    return (
        warehouse.layer("audit")
        .read(LEDGER)
        .join(row_counts_df, "load_day", "left")
        .fillna({"rows_surviving": 0})
    )
