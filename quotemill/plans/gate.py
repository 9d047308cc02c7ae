"""Write-audit-publish: validate a build before publishing, so a failure leaves the last good marts in place."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.catalog import Models
from quotemill.plans import audit
from quotemill.plans.build import publish_marts, write_marts
from quotemill.quality import suite
from quotemill.session import run_concurrently, create_small_df
from quotemill.sources.warehouse import Layer, Warehouse


class RunStatus(NamedTuple):
    """Failure counts that determine whether a build is published."""

    hard_failures: int
    cast_failures: int
    check_failures: int

    @property
    def failures(self) -> int:
        return sum(self)

    @property
    def published(self) -> bool:
        return self.failures == 0


@dataclass(frozen=True)
class Candidate:
    """A build that has been written and checked but is not yet visible to readers."""

    warehouse: Warehouse
    models: Models
    today: date
    layer: Layer
    """The marts layer with the build's unpublished tables."""
    findings: DataFrame

    @classmethod
    def build(
        cls,
        warehouse: Warehouse,
        models: Models,
        today: date,
        full_refresh: bool = True,
    ) -> "Candidate":
        """Write the marts and run quality checks on every model. Views are checked concurrently with the write."""
        layer = warehouse.layer("marts")
        models = models.storing("trading_calendar", "sector_returns")
        mart_findings_df, view_findings_df = run_concurrently(
            warehouse.spark,
            lambda: suite.run_checks(write_marts(layer, models, full_refresh), today),
            lambda: suite.run_checks(models.views(), today),
        )
        return cls(
            warehouse,
            models,
            today,
            layer,
            mart_findings_df.unionByName(view_findings_df),
        )

    def faulty_symbols(self) -> DataFrame:
        """Return the distinct symbols that have a cast failure or a row that fails a quality check."""
        symbols_df = self.findings.select("symbol").union(
            self.models.cast_failures.select("symbol")
        )
        return symbols_df.filter("symbol IS NOT NULL").distinct()

    def without_faulty_symbols(self, run_id: str) -> "Candidate":
        """Quarantine the faulty symbols in the audit layer under ``run_id`` and run a full build without them.

        The marts also record these symbols, so that the next build backfills their full history.
        """
        audit_layer = self.warehouse.layer("audit")
        quarantined_df = audit.record(
            audit_layer, audit.HELD_BACK, run_id, self.faulty_symbols()
        )
        audit_layer.publish()
        return Candidate.build(
            self.warehouse, self.models.without(quarantined_df), self.today
        )

    def submit(self, run_id: str, hard_failures: int = 0) -> RunStatus:
        """Record the audit reports under ``run_id``, then publish all marts together only if there are no failures."""
        spark = self.warehouse.spark
        audit_layer = self.warehouse.layer("audit")
        report_df = suite.check_report(self.findings, self.today)
        cast_failures, check_failures = run_concurrently(
            spark,
            lambda: audit.record(
                audit_layer, audit.CAST_FAILURES, run_id, self.models.cast_failures
            ).count(),
            lambda: audit.record(audit_layer, audit.CHECKS, run_id, report_df)
            .agg(F.sum("failures"))
            .first()[0],
        )
        status = RunStatus(hard_failures, cast_failures, check_failures)
        if status.published:
            publish_marts(self.warehouse, self.layer)
        status_schema = {
            name: dtype for name, dtype in audit.STATUS.schema.items() if name != "run"
        }
        audit.record(
            audit_layer,
            audit.STATUS,
            run_id,
            create_small_df(spark, [(*status, status.published)], status_schema),
        )
        audit_layer.publish()
        return status
