"""The model catalog and dependency graph, exposed as lazy DataFrames over one set of inputs."""

from collections.abc import Iterable, Sequence
from copy import copy
from dataclasses import replace
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.dates import date_literal
from quotemill.functions.text import aliased_columns
from quotemill.models import intermediate, marts
from quotemill.models.fact import (
    FACT,
    FactFeeds,
    build_daily_fact,
    select_with_lookback,
)
from quotemill.operators.reshape import union_all
from quotemill.operators.series import DAY_KEY
from quotemill.operators.skew import prefilter_by_key_hash
from quotemill.session import map_concurrently, materialize
from quotemill.sources import feeds
from quotemill.sources.inputs import Inputs
from quotemill.staging import views
from quotemill.staging.records import CAST_ERRORS_COLUMN, INDICATORS


class ModelInfo(NamedTuple):
    layer: str
    kind: str
    key: Sequence[str]


MODELS = {
    "stage_prices": ModelInfo("staging", "view", DAY_KEY),
    "stage_technicals": ModelInfo("staging", "view", [*DAY_KEY, "indicator"]),
    "stage_overview": ModelInfo("staging", "view", ["symbol"]),
    "stage_earnings": ModelInfo(
        "staging", "view", ["symbol", "fiscal_date_ending", "report_type"]
    ),
    "stage_news": ModelInfo("staging", "view", views.ARTICLE_KEY),
    "stage_macro": ModelInfo("staging", "view", ["indicator", "period_date"]),
    "daily_returns": ModelInfo("intermediate", "view", DAY_KEY),
    "technicals_wide": ModelInfo("intermediate", "view", DAY_KEY),
    "daily_sentiment": ModelInfo("intermediate", "view", DAY_KEY),
    "macro_daily": ModelInfo("intermediate", "view", ["date"]),
    "sector_performance": ModelInfo("intermediate", "view", DAY_KEY),
    "reported_earnings": ModelInfo(
        "intermediate", "view", ["symbol", "fiscal_date_ending"]
    ),
    "fundamentals_point_in_time": ModelInfo(
        "intermediate", "view", ["symbol", "valid_from"]
    ),
    "watchlist": ModelInfo("marts", "table", ["symbol"]),
    "sector_etfs": ModelInfo("marts", "table", ["sector"]),
    "dim_date": ModelInfo("marts", "table", ["date_day"]),
    "dim_security": ModelInfo("marts", "table", ["symbol"]),
    "daily_equity_metrics": ModelInfo("marts", "incremental", DAY_KEY),
    "risk_monitor": ModelInfo("marts", "table", DAY_KEY),
    "watchlist_daily": ModelInfo("marts", "table", DAY_KEY),
}
# The upstream models and stored tables of each model. This mapping and MODELS are maintained manually.
MODEL_DEPENDENCIES = {
    **{
        table.name.replace("raw_", "stage_"): (table.name,)
        for table in feeds.RAW_TABLES
    },
    "daily_returns": ("stage_prices",),
    "technicals_wide": ("stage_technicals",),
    "daily_sentiment": ("stage_news",),
    "macro_daily": ("stage_prices", "stage_macro"),
    "sector_performance": (
        "stage_prices",
        "stage_overview",
        "watchlist",
        "sector_etfs",
    ),
    "reported_earnings": ("stage_earnings",),
    "fundamentals_point_in_time": ("fundamental_versions",),
    "watchlist": (),
    "sector_etfs": (),
    "dim_date": ("stage_prices",),
    "dim_security": ("watchlist", "fundamental_versions"),
    "daily_equity_metrics": (
        "watchlist",
        *(name for name, info in MODELS.items() if info.layer == "intermediate"),
    ),
    "risk_monitor": ("daily_equity_metrics", "dim_security"),
    "watchlist_daily": ("daily_equity_metrics", "dim_security"),
}


class Models:
    """Exposes every model in :data:`MODELS` as a lazy DataFrame attribute. Nothing is read until an action runs.

    Raw tables are parsed on demand unless supplied in ``typed_tables``. Any ``excluded_symbols`` are omitted from the
    daily fact table.
    """

    def __init__(
        self,
        inputs: Inputs,
        typed_tables: dict[feeds.RawTable, DataFrame] | None = None,
        excluded_symbols: DataFrame | None = None,
    ):
        self.inputs = inputs
        self.held_back = excluded_symbols
        self._typed = dict(typed_tables or {})

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create the models from a directory of input tables."""
        return cls(Inputs(spark, data_dir))

    def typed(
        self, table: feeds.RawTable, *columns: str, symbols: DataFrame | None = None
    ) -> DataFrame:
        """Return a raw table with at least ``columns`` parsed (all by default), optionally filtered to ``symbols``.

        Request only the columns you need: parsing is most of the cost of reading a raw table.
        """
        df = (
            self._source(table)
            if symbols is None
            else self._source(table).join(symbols, "symbol", "semi")
        )
        return (
            df
            if table in self._typed
            else views.parse_current_rows(df, table, *columns)
        )

    def holding_back(self, symbols: DataFrame) -> "Models":
        """Return a copy that excludes ``symbols`` from the fact table. Their bars still feed sectors and the calendar."""
        return Models(self.inputs, self._typed, symbols)

    def storing(self, *names: str) -> "Models":
        """Return a copy with the named models materialized to scratch tables, which models accessed later reuse.

        This is worthwhile for a small model that scans a large table and has several downstream consumers.
        """
        materialized = map_concurrently(
            self.inputs.spark,
            lambda name: materialize(getattr(self, name), name),
            names,
        )
        models = copy(self)
        for name, df in zip(names, materialized):
            setattr(models, name, df)
        return models

    def views(self) -> dict[str, DataFrame]:
        """Return the staging and intermediate models, keyed by name."""
        return {
            name: getattr(self, name)
            for name, info in MODELS.items()
            if info.kind == "view"
        }

    def without(self, symbols: DataFrame) -> "Models":
        """Return a copy with the rows for ``symbols`` removed from all inputs."""

        def exclude_symbols(df: DataFrame) -> DataFrame:
            return df.join(symbols, "symbol", "anti") if "symbol" in df.columns else df

        names = [
            "watchlist",
            "fundamental_versions",
            *(table.name for table in feeds.RAW_TABLES),
        ]
        inputs = self.inputs.replacing(
            **{name: exclude_symbols(self.inputs[name]) for name in names}
        )
        return Models(
            inputs,
            {table: exclude_symbols(df) for table, df in self._typed.items()},
            symbols,
        )

    @cached_property
    def cast_failures(self) -> DataFrame:
        return union_all(
            views.cast_failures(self.typed(table, CAST_ERRORS_COLUMN), table)
            for table in feeds.RAW_TABLES
        )

    @cached_property
    def stage_prices(self) -> DataFrame:
        return views.stage_prices(self.typed(feeds.PRICES))

    @cached_property
    def stage_technicals(self) -> DataFrame:
        return views.stage_technicals(self.typed(feeds.TECHNICALS))

    @cached_property
    def stage_overview(self) -> DataFrame:
        return views.stage_overview(self.typed(feeds.OVERVIEW))

    @cached_property
    def stage_earnings(self) -> DataFrame:
        return views.stage_earnings(self.typed(feeds.EARNINGS))

    @cached_property
    def stage_news(self) -> DataFrame:
        return views.stage_news(self.typed(feeds.NEWS))

    @cached_property
    def stage_macro(self) -> DataFrame:
        return views.stage_macro(self.typed(feeds.MACRO))

    @property
    def watchlist(self) -> DataFrame:
        return self.inputs["watchlist"]

    @property
    def sector_etfs(self) -> DataFrame:
        return self.inputs["sector_etfs"]

    @cached_property
    def active(self) -> DataFrame:
        active = self.watchlist.filter("is_active")
        return (
            active
            if self.held_back is None
            else active.join(self.held_back, "symbol", "anti")
        )

    @cached_property
    def bar_days(self) -> DataFrame:
        return views.bar_days(self._source(feeds.PRICES))

    @cached_property
    def active_days(self) -> DataFrame:
        return intermediate.filter_active(self.bar_days, self.active)

    @cached_property
    def trading_calendar(self) -> DataFrame:
        return views.trading_calendar(self._source(feeds.PRICES))

    @cached_property
    def closes(self) -> DataFrame:
        return views.closes(self.typed(feeds.PRICES, "close"))

    @cached_property
    def active_closes(self) -> DataFrame:
        return intermediate.filter_active(self.closes, self.active)

    @cached_property
    def daily_returns(self) -> DataFrame:
        return intermediate.with_returns(self.closes)

    @cached_property
    def technicals_wide(self) -> DataFrame:
        return intermediate.technicals_wide(self.stage_technicals)

    @cached_property
    def daily_sentiment(self) -> DataFrame:
        return intermediate.daily_sentiment(
            self.typed(feeds.NEWS, *views.SENTIMENT_COLUMNS)
        )

    @cached_property
    def macro_daily(self) -> DataFrame:
        return intermediate.macro_daily(self.trading_calendar, self.stage_macro)

    @cached_property
    def fund_returns(self) -> DataFrame:
        etf_symbols = self.sector_etfs.selectExpr("etf_symbol AS symbol")
        return intermediate.fund_returns(
            views.closes(self.typed(feeds.PRICES, "close", symbols=etf_symbols))
        )

    @cached_property
    def sector_returns(self) -> DataFrame:
        return intermediate.sector_returns(self.sector_etfs, self.fund_returns)

    @cached_property
    def sector_performance(self) -> DataFrame:
        daily_df = intermediate.with_sector(
            self.active_days, self.typed(feeds.OVERVIEW, "sector")
        )
        return intermediate.sector_performance(
            daily_df, self.sector_etfs, self.sector_returns
        )

    @cached_property
    def reported_earnings(self) -> DataFrame:
        return intermediate.reported_earnings(self.stage_earnings)

    @cached_property
    def fundamentals_point_in_time(self) -> DataFrame:
        return intermediate.fundamentals_point_in_time(
            self.inputs["fundamental_versions"]
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.trading_calendar)

    @cached_property
    def dim_security(self) -> DataFrame:
        return marts.dim_security(self.watchlist, self.inputs["fundamental_versions"])

    @cached_property
    def daily_equity_metrics(self) -> DataFrame:
        return self.metrics()

    @cached_property
    def risk_monitor(self) -> DataFrame:
        return marts.risk_monitor(self.metrics(*marts.RISK_INPUTS), self.dim_security)

    @cached_property
    def watchlist_daily(self) -> DataFrame:
        return marts.watchlist_daily(
            self.metrics(*marts.PERFORMANCE_INPUTS), self.watchlist
        )

    def metrics(self, *columns: str) -> DataFrame:
        """Build the daily fact table. Given ``columns``, select only those and the key, and skip unneeded feeds."""
        if not columns:
            return build_daily_fact(
                self.active_closes, self._all_feeds(self.active)
            ).selectExpr(*FACT.schema)
        bars = (
            self.active_days
            if set(columns).isdisjoint(intermediate.RETURN_COLUMNS)
            else self.active_closes
        )
        return build_daily_fact(bars, self._feeds(columns)).selectExpr(
            *DAY_KEY, *columns
        )

    def metrics_since(
        self, start_date: date, symbol_starts: DataFrame | None = None
    ) -> DataFrame:
        """Build the daily fact table from ``start_date`` onward, with the same values as a full refresh.

        Given ``symbol_starts``, include only its symbols, each from its own ``since`` date, which may be later.
        """
        bars = intermediate.filter_active(
            views.closes(self.typed(feeds.PRICES, "close"), "trade_date"), self.active
        )
        bars = (
            bars.select("*", *aliased_columns(since=date_literal(start_date)))
            if symbol_starts is None
            else bars.join(symbol_starts, "symbol")
        )
        recent_feeds = self._all_feeds(
            self.active if symbol_starts is None else symbol_starts, start_date
        )
        return build_daily_fact(select_with_lookback(bars), recent_feeds).selectExpr(
            *FACT.schema
        )

    def _source(self, table: feeds.RawTable) -> DataFrame:
        return self._typed[table] if table in self._typed else self.inputs[table.name]

    def _feeds(self, columns: Iterable[str]) -> FactFeeds:
        needs_any = set(columns).intersection
        return FactFeeds(
            versions=(
                self.inputs["fundamental_versions"]
                if needs_any(intermediate.FUNDAMENTAL_COLUMNS)
                else None
            ),
            reports=(
                self.reported_earnings
                if needs_any(intermediate.EARNINGS_COLUMNS)
                else None
            ),
            technicals=self.technicals_wide if needs_any(INDICATORS) else None,
            sentiment=(
                self.daily_sentiment
                if needs_any(intermediate.SENTIMENT_AGGREGATES)
                else None
            ),
            overview=(
                self.typed(feeds.OVERVIEW, "sector")
                if needs_any(["sector", "sector_return"])
                else None
            ),
            sector_returns=(
                self.sector_returns if needs_any(["sector_return"]) else None
            ),
            macro=self.macro_daily if needs_any(feeds.MACRO_ENDPOINTS) else None,
        )

    def _all_feeds(
        self, symbols: DataFrame, start_date: date | None = None
    ) -> FactFeeds:
        """Return all feeds, filtering the two large ones by symbol and date. Spark pushes the filters down to the scans."""
        technicals = prefilter_by_key_hash(
            self.typed(feeds.TECHNICALS), symbols, "symbol"
        )
        news = prefilter_by_key_hash(
            self.typed(feeds.NEWS, *views.SENTIMENT_COLUMNS), symbols, "symbol"
        )
        if start_date is not None:
            technicals = technicals.filter(f"trade_date >= '{start_date.isoformat()}'")
            news = news.filter(f"article_published_at >= {date_literal(start_date)}")
        return replace(
            self._feeds(
                FACT.schema.keys() - {*INDICATORS, *intermediate.SENTIMENT_AGGREGATES}
            ),
            technicals=intermediate.technicals_wide(views.stage_technicals(technicals)),
            sentiment=intermediate.daily_sentiment(news),
        )
