"""Export reports from a built warehouse as complete, sorted Parquet datasets."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import defaults
from quotemill.models import marts
from quotemill.operators.ordering import sort_without_recompute
from quotemill.operators.reshape import union_all
from quotemill.operators.skew import skew_safe_join
from quotemill.plans.state import read_model
from quotemill.reports import leadership, research, risk
from quotemill.session import map_concurrently
from quotemill.sources.files import Folder
from quotemill.sources.warehouse import Warehouse

# Reports with an optional symbol filter: name -> (view, sort columns).
_RESEARCH_REPORTS = {
    "latest_fundamentals": (research.latest_fundamentals, ["symbol"]),
    "recent_earnings": (research.recent_earnings, ["symbol", "position"]),
}
# Watchlist-wide reports: name -> (view, source mart, sort columns). Views that sort their own output list no columns.
_OVERVIEW_REPORTS = {
    "latest_risk": (risk.latest_risk, marts.RISK_MONITOR, []),
    "volatility_trend": (risk.volatility_trend, marts.RISK_MONITOR, []),
    "latest_performance": (leadership.latest_performance, marts.WATCHLIST_DAILY, []),
    "top_movers": (leadership.top_movers, marts.WATCHLIST_DAILY, []),
    "sector_concentration": (risk.sector_concentration, marts.FACT, ["date", "sector"]),
    "sector_heatmap": (
        leadership.sector_heatmap,
        marts.WATCHLIST_DAILY,
        ["month_start", "sector"],
    ),
}
REPORTS = ("security_history", *_RESEARCH_REPORTS, *_OVERVIEW_REPORTS, "news_window")
DASHBOARD_REPORTS = tuple(name for name in REPORTS if not name.startswith("sector_"))


@dataclass(frozen=True)
class Selection:
    """An exact-match ``symbol`` for the three research reports, and the date range and limit for the news report."""

    symbol: str | None = None
    news_start: date | None = None
    news_end: date | None = None
    news_limit: int = defaults.NEWS_LIMIT


def build_report(
    warehouse: Warehouse, name: str, report_filter: Selection
) -> DataFrame:
    """Build a complete, sorted report. News is read from the staging layer, everything else from published marts."""
    if name == "news_window":
        news = read_model(warehouse, "staging", "stage_news")
        latest_articles = research.news_window(
            news,
            report_filter.news_start,
            report_filter.news_end,
            report_filter.news_limit,
        )
        return sort_without_recompute(latest_articles, "symbol", "position")
    if name in _OVERVIEW_REPORTS:
        view, mart, sort_cols = _OVERVIEW_REPORTS[name]
        report_df = view(warehouse.layer("marts").read(mart))
        return report_df.orderBy(*sort_cols) if sort_cols else report_df
    fact = warehouse.layer("marts").read(marts.FACT)
    if name == "security_history":
        if report_filter.symbol is None:
            raise ValueError("The report security_history needs a symbol.")
        return research.security_history(fact, report_filter.symbol)
    view, sort_cols = _RESEARCH_REPORTS[name]
    return view(
        fact
        if report_filter.symbol is None
        else fact.filter(F.col("symbol") == report_filter.symbol)
    ).orderBy(*sort_cols)


def export_reports(
    warehouse: Warehouse,
    output_dir: str,
    names: Sequence[str],
    report_filter: Selection,
) -> None:
    """Write each report, even if empty, to ``<output_dir>/<name>``, overwriting any previous export."""
    output = Folder(warehouse.spark, output_dir)
    names = list(dict.fromkeys(names))
    reports = map_concurrently(
        warehouse.spark,
        lambda name: build_report(warehouse, name, report_filter),
        names,
    )
    map_concurrently(
        warehouse.spark, lambda report: output.put_rows(*report), zip(names, reports)
    )


def read_export(
    spark: SparkSession, output_dir: str, names: Sequence[str]
) -> DataFrame:
    """Read and union exported reports, adding each row's ``report`` name and its ``line_number`` in file order."""

    def read_report(name: str) -> DataFrame:
        metadata_exprs = ("_metadata.file_name AS _file", "_metadata.row_index AS _row")
        return spark.read.parquet(f"{output_dir}/{name}").select(
            F.lit(name).alias("report"), *map(F.expr, metadata_exprs), "*"
        )

    reports_df = union_all(map_concurrently(spark, read_report, names))
    offset_expr = "sum(count) OVER (PARTITION BY report ORDER BY length(_file), _file) - count AS _before"
    file_offsets = (
        reports_df.groupBy("report", "_file")
        .count()
        .selectExpr("report", "_file", offset_expr)
    )
    joined_df = skew_safe_join(reports_df, file_offsets, ["report", "_file"])
    return joined_df.selectExpr(
        "report", "_before + _row + 1 AS line_number", *reports_df.columns[3:]
    )
