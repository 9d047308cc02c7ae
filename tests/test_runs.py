"""End-to-end tests for the scheduled daily run, the pre-publish quality gate and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill.cli import main
from quotemill.models.fact import FACT
from quotemill.models.marts import MARTS, RISK_MONITOR
from tests.support import (
    make_arrow_table,
    at,
    bar,
    make_watchlist_rows,
    overview_payload,
    price_payload,
    response,
)

NOW = at("2025-03-04 12:00")
VALID_DAY_INPUTS = {
    "watchlist": make_watchlist_rows("A", "B"),
    "raw_prices": [bar("A", "2025-02-28", 10), bar("B", "2025-02-28", 5)],
    "responses": [
        response(1, "daily_prices", "A", price_payload({"2025-03-03": 11})),
        response(2, "overview", "A", overview_payload(Sector="MINING")),
        # Synthetic API quota notice, which must not fail the run.
        response(3, "rsi", "A", {"Information": "This is a premium endpoint."}),
    ],
}


def list_published_files(warehouse) -> list[list[str]]:
    return [sorted(warehouse.layer("marts").read(mart).inputFiles()) for mart in MARTS]


def raise_interrupted(*_, **__):
    raise InterruptedError


def test_cli_bootstraps_empty_warehouse(warehouse, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        assert (
            main(
                [
                    *args,
                    "--warehouse",
                    warehouse.root,
                    "--clock",
                    "2025-03-04T13:00+01:00",
                ]
            )
            == 0
        )
        return capsys.readouterr().out.replace(" ", "")

    for dir_name, responses in {
        "backlog": VALID_DAY_INPUTS["responses"][:1],
        "inbox": VALID_DAY_INPUTS["responses"][1:],
    }.items():
        (tmp_path / dir_name).mkdir()
        pq.write_table(
            make_arrow_table("responses", responses),
            tmp_path / dir_name / "responses.parquet",
        )
    (tmp_path / "watchlist.csv").write_text(
        "symbol,company_name,is_active\nA,A Works,true\n"
    )
    (tmp_path / "sector_etfs.csv").write_text("sector,etf_symbol\nMINING,FUND\n")

    with pytest.raises(SystemExit, match="no watchlist"):
        run_cli("build")
    run_cli("seeds", str(tmp_path))
    assert "|2025-03-03|1|0|1|1|" in run_cli(
        "catch-up", "--inputs", str(tmp_path / "backlog")
    )
    run_cli("stream", str(tmp_path / "inbox"))
    run_cli("replay")
    assert "|overview|2025-03-0306:00:00|30.0|pass|" in run_cli("freshness")
    run_cli("snapshot")
    assert "Published." in run_cli("build")
    assert "|2025-03-03|11.0|" in run_cli("history", "A")
    assert "|A|AWorks|MINING|2025-03-03|" in run_cli("report", "latest_risk")
    assert "missing" not in run_cli("drift")
