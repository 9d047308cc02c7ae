"""Pipeline entry points that read a directory of input tables and write to a warehouse directory.

If ``warehouse_dir`` is omitted, they create a new warehouse in the shared scratch directory.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from quotemill.models.marts import MARTS
from quotemill.plans.gate import Candidate
from quotemill.quality.profile import CATALOG, profile_models
from quotemill.session import map_concurrently, create_small_df
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

_PUBLISH_REPORT_SCHEMA = {
    "build": "int",
    "mart": "string",
    "failures": "bigint",
    "published": "boolean",
    "rows_built": "bigint",
    "rows_visible": "bigint",
}


def _submit_build(build_number: int, candidate: Candidate) -> list[tuple]:
    status = candidate.submit(f"build-{build_number}")
    published_layer = candidate.warehouse.layer("marts")

    def build_report_row(mart: Table) -> tuple:
        row_counts = (
            candidate.layer.read(mart).count(),
            published_layer.read(mart).count(),
        )
        return build_number, mart.name, status.failures, status.published, *row_counts

    return map_concurrently(published_layer.spark, build_report_row, MARTS)
