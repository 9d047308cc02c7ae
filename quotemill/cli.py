"""The command line: one command per job. Of these, daily, load and build exit with 1 when the data fails them."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from quotemill import defaults
from quotemill.ingest.archive import replay_archive
from quotemill.ingest.backfill import (
    backfill,
    get_ledger_with_current_row_counts,
    load_by_day,
)
from quotemill.ingest.load import load_responses
from quotemill.models.catalog import MODELS, Models
from quotemill.models.fact import FACT
from quotemill.models.fundamentals import BackdatedClock, take_snapshot
from quotemill.plans import audit
from quotemill.plans.build import repair_warehouse
from quotemill.plans.daily import run_day, run_name
from quotemill.plans.gate import Candidate, RunStatus
from quotemill.plans.incremental import fact_drift
from quotemill.plans.schedule import run_scheduled
from quotemill.plans.state import (
    current_state,
    opening_history,
    read_model,
    read_models,
    staged_models,
)
from quotemill.quality.monitors import source_freshness
from quotemill.quality.profile import CATALOG, profile_models
from quotemill.reports.export import REPORTS, Selection, build_report, export_reports
from quotemill.session import build_session
from quotemill.sources.documents import read_document_tree
from quotemill.sources.feeds import ENDPOINTS
from quotemill.sources.inputs import Inputs
from quotemill.sources.seeds import load_seeds
from quotemill.sources.warehouse import DEFAULT_BUCKETS, Warehouse
from quotemill.staging.store import MissingInput
from quotemill.streaming.responses import start_ingest
from quotemill.streaming.runner import read_input_stream

Options = argparse.Namespace
Command = Callable[[Warehouse, Inputs, Options], bool | None]


def daily(warehouse: Warehouse, inputs: Inputs, options: Options) -> bool:
    """Load, snapshot, build, test and publish."""
    _require_watchlist(warehouse, inputs)
    return _report_build_failure(
        warehouse,
        run_day(warehouse, inputs, options.clock, options.full_refresh).status,
        options.clock,
    )


def scheduled(warehouse: Warehouse, inputs: Inputs, options: Options) -> None:
    """Load the responses that are due and not yet handled, snapshot, and publish the marts unchecked."""
    _require_watchlist(warehouse, inputs)
    run_scheduled(warehouse, inputs, options.clock, options.take_all)
    _print_rows(
        audit.recorded(
            warehouse.layer("audit"), audit.KEY_CHANGES, run_name(options.clock)
        ).orderBy("endpoint")
    )


def seeds(warehouse: Warehouse, _: Inputs, options: Options) -> None:
    """Replace the watchlist and the sector map from CSV files."""
    load_seeds(warehouse, options.folder)


def load(warehouse: Warehouse, inputs: Inputs, options: Options) -> bool:
    """Load the responses, or only those of some symbols and feeds."""
    if options.symbols is None and options.feeds is None:
        done = load_responses(warehouse, inputs["responses"], opening=inputs)
    else:
        symbols = None if options.symbols is None else options.symbols.split(",")
        done = backfill(warehouse, inputs, symbols, options.feeds or ENDPOINTS)
    _print_rows(done.summary().orderBy("endpoint"))
    return done.hard_failures() > 0


def catch_up(warehouse: Warehouse, inputs: Inputs, _: Options) -> None:
    """Load the responses day by day, going on from where an earlier attempt stopped."""
    load_by_day(warehouse, inputs["responses"], opening=inputs)
    _print_rows(
        get_ledger_with_current_row_counts(warehouse).orderBy(
            "load_day", ascending=False
        )
    )


def stream(warehouse: Warehouse, inputs: Inputs, options: Options) -> None:
    """Load the responses that arrive in a folder."""
    responses = read_input_stream(warehouse.spark, options.folder, "responses")
    start_ingest(warehouse, responses, options.every, opening=inputs).awaitTermination()


def replay(warehouse: Warehouse, inputs: Inputs, _: Options) -> None:
    """Rebuild the raw tables from the archive, and from opening tables only if --inputs has them."""
    replay_archive(warehouse, opening=inputs)


def freshness(warehouse: Warehouse, inputs: Inputs, options: Options) -> None:
    """Show how long ago each feed was loaded."""
    _print_rows(
        source_freshness(current_state(warehouse, inputs), options.clock).orderBy(
            "feed"
        )
    )


def snapshot(warehouse: Warehouse, inputs: Inputs, options: Options) -> None:
    """Merge the current company profiles into their history."""
    profiles = Models(current_state(warehouse, inputs)).stage_overview
    take_snapshot(
        warehouse, profiles, options.clock, opening_history(warehouse, inputs)
    )


def build(warehouse: Warehouse, inputs: Inputs, options: Options) -> bool:
    """Build and test the marts, and publish them if every test passes."""
    _require_watchlist(warehouse, inputs)
    models = staged_models(warehouse, inputs)
    run = run_name(options.clock)
    candidate = Candidate.build(
        warehouse, models, options.clock.date(), options.full_refresh
    )
    if options.hold_back_faulty:
        candidate = candidate.without_faulty_symbols(run)
    return _report_build_failure(warehouse, candidate.submit(run), options.clock)


def repair(warehouse: Warehouse, inputs: Inputs, _: Options) -> None:
    """Mend the mart rows that late data, watchlist changes or held-back symbols affect, and publish them unchecked."""
    _require_watchlist(warehouse, inputs)
    repair_warehouse(warehouse, inputs)


def drift(warehouse: Warehouse, inputs: Inputs, _: Options) -> None:
    """Count the rows on which the published fact differs from a full refresh."""
    rebuilt = Models(current_state(warehouse, inputs)).daily_equity_metrics
    differences = fact_drift(warehouse.layer("marts").read(FACT), rebuilt)
    _print_rows(
        differences.groupBy("difference", "changed_columns")
        .count()
        .orderBy("count", ascending=False)
    )


def history(warehouse: Warehouse, _: Inputs, options: Options) -> None:
    """Print or write one security's series from the published fact."""
    _print_reports(warehouse, ["security_history"], Selection(options.symbol), options)


def report(warehouse: Warehouse, _: Inputs, options: Options) -> None:
    """Print or write dashboard views of the published marts, or the news of a range of days."""
    if "security_history" in options.names and options.symbol is None:
        raise SystemExit("The report security_history needs --symbol.")
    _print_reports(
        warehouse,
        options.names,
        Selection(options.symbol, options.start, options.end, options.limit),
        options,
    )


def model(warehouse: Warehouse, _: Inputs, options: Options) -> None:
    """Print a model of the warehouse, by layer and name."""
    _print_rows(read_model(warehouse, options.layer, options.name), options.preview)


def catalog(warehouse: Warehouse, _: Inputs, __: Options) -> None:
    """Write and print the columns of every model, with a profile of their values."""
    described = warehouse.layer("catalog").save(
        CATALOG, profile_models(read_models(warehouse))
    )
    _print_rows(described.orderBy("layer", "model", "column_name"))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("quotemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument("--warehouse", required=True, help="the warehouse folder")
        options.add_argument(
            "--inputs",
            help="a folder with the responses and any table that the warehouse lacks",
        )
        options.add_argument(
            "--documents",
            help="take the responses from a tree of response.json files instead",
        )
        options.add_argument(
            "--clock",
            type=_instant,
            default=datetime.now(UTC),
            help="ISO time, in UTC unless stated",
        )
        options.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_BUCKETS,
            help="symbol buckets of a new warehouse",
        )
        return options

    add(daily).add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact from its first day",
    )
    add(scheduled).add_argument(
        "--take-all",
        action="store_true",
        help="also load responses fetched after the clock",
    )
    add(seeds).add_argument("folder", help="holds watchlist.csv and sector_etfs.csv")
    loading = add(load)
    loading.add_argument("--symbols", help="separated by commas")
    loading.add_argument(
        "--feeds",
        help="prices, technicals, overview, earnings, news, economic or single endpoints",
    )
    streaming = add(stream)
    streaming.add_argument("folder", help="where Parquet files of responses arrive")
    streaming.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    building = add(build)
    building.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact from its first day",
    )
    building.add_argument(
        "--hold-back-faulty",
        action="store_true",
        help="rebuild without symbols that fail a test",
    )
    series = add(history)
    reporting = add(report)
    reading = add(model)
    series.add_argument("symbol")
    reporting.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    reporting.add_argument(
        "--symbol", help="the one security of the first three reports"
    )
    reporting.add_argument(
        "--start", type=date.fromisoformat, help="the first day of news_window"
    )
    reporting.add_argument(
        "--end", type=date.fromisoformat, help="the last day of news_window"
    )
    reporting.add_argument(
        "--limit",
        type=int,
        default=defaults.NEWS_LIMIT,
        help="news_window's articles per symbol",
    )
    reading.add_argument(
        "layer", choices=sorted({info.layer for info in MODELS.values()})
    )
    reading.add_argument("name", choices=MODELS, metavar="name", help=", ".join(MODELS))
    for showing in (series, reporting):
        showing.add_argument(
            "--output",
            help="write each report as a Parquet folder in this one, instead of printing",
        )
    for showing in (series, reporting, reading):
        showing.add_argument(
            "--preview", type=int, metavar="ROWS", help="print only the first rows"
        )
    for command in (catch_up, replay, freshness, snapshot, repair, drift, catalog):
        add(command)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    spark = build_session()
    inputs = Inputs.present_in(spark, options.inputs)
    if options.documents:
        inputs = inputs.replacing(
            responses=read_document_tree(spark, options.documents)
        )
    try:
        failed = options.command(
            Warehouse(spark, options.warehouse, options.buckets), inputs, options
        )
    except (BackdatedClock, MissingInput) as refusal:
        raise SystemExit(str(refusal)) from refusal
    return 1 if failed else 0


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def _require_watchlist(warehouse: Warehouse, inputs: Inputs) -> None:
    """Without a watchlist the marts would be empty, pass every test and replace the good ones."""
    if current_state(warehouse, inputs)["watchlist"].isEmpty():
        raise SystemExit(
            "There is no watchlist. Load one with the seeds command, or name a folder with --inputs."
        )


def _report_build_failure(
    warehouse: Warehouse, status: RunStatus, clock: datetime
) -> bool:
    print("Published." if status.published else f"Not published: {status}")
    if status.check_failures:
        _print_rows(
            audit.recorded(
                warehouse.layer("audit"), audit.CHECKS, run_name(clock)
            ).filter("NOT passed")
        )
    return not status.published


def _print_reports(
    warehouse: Warehouse, names: Sequence[str], selection: Selection, options: Options
) -> None:
    if options.output:
        export_reports(warehouse, options.output, names, selection)
        return
    for name in names:
        _print_rows(build_report(warehouse, name, selection), options.preview)


def _print_rows(rows: DataFrame, preview: int | None = None) -> None:
    """Print every row, fetching one partition at a time, or only a preview if one is asked for."""
    shown = rows if preview is None else rows.limit(preview)
    print("|", " | ".join(rows.columns), "|")
    for row in shown.selectExpr(
        *(f"coalesce(string(`{name}`), 'NULL')" for name in rows.columns)
    ).toLocalIterator():
        print("|", " | ".join(row), "|")
