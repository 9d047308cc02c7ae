"""Streaming jobs that consume vendor responses."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import month_label
from quotemill.functions.text import aliased_columns
from quotemill.ingest.load import land
from quotemill.ingest.validation import with_validation_result
from quotemill.models import fundamentals
from quotemill.models.fundamentals import PROFILE, VERSIONS
from quotemill.operators.skew import skew_safe_join
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import SYMBOL_PARTITIONING, Layer, Table, Warehouse
from quotemill.streaming.runner import start_live_query, start

CAPTURES = Table(
    "captures",
    {
        **{name: VERSIONS.schema[name] for name in PROFILE},
        "fetched_at": "timestamp",
        "response_id": "bigint",
    },
    partition_by={**SYMBOL_PARTITIONING, "month": month_label("fetched_at")},
)
LIVE_VERSIONS = replace(
    VERSIONS, partition_by={**SYMBOL_PARTITIONING, **VERSIONS.partition_by}
)


def start_ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    opening: Inputs | None = None,
) -> StreamingQuery:
    """Quarantine, archive and upsert responses as they arrive. The latest fetch wins, regardless of arrival order.

    As in any other load, the raw tables in ``opening`` are imported with the first batch.
    """
    return start(
        with_validation_result(responses),
        warehouse,
        "ingest",
        lambda batch_df, _: land(warehouse, batch_df, opening),
        every,
    )


def start_fundamentals_history(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that maintains the profile history. Late captures are applied in event-time order."""
    return start_live_query(
        fundamentals.profile_captures(responses),
        warehouse,
        VERSIONS,
        update_history,
        every,
    )


def update_history(layer: Layer, captures: DataFrame) -> None:
    """Rebuild each symbol's SCD Type 2 history, starting from the version active at its earliest capture in the batch.

    Unchanged captures are stored too, since a late capture can split a version and turn the next one into a change.
    """
    if not layer.upsert(
        CAPTURES, captures, fundamentals.one_per_instant, keys=["symbol", "fetched_at"]
    ):
        return
    replay_starts = captures.groupBy("symbol").agg(
        *aliased_columns(since="min(fetched_at)")
    )
    affected_partitions = layer.partitions_from(
        LIVE_VERSIONS, captures.selectExpr("symbol", "fetched_at AS valid_to")
    )
    existing_versions = skew_safe_join(
        layer.read(LIVE_VERSIONS, affected_partitions),
        replay_starts,
        ["symbol"],
        "left",
    )
    unaffected_versions = existing_versions.filter(
        "since IS NULL OR valid_to < since"
    ).drop("since")
    active_versions = existing_versions.filter(
        "valid_from < since AND (valid_to IS NULL OR valid_to >= since)"
    )
    seed_captures = active_versions.selectExpr(*PROFILE, "valid_from AS fetched_at")
    recent_captures = skew_safe_join(
        layer.read(CAPTURES, layer.partitions_from(CAPTURES, captures)),
        replay_starts,
        ["symbol"],
    )
    replay_captures = recent_captures.filter("fetched_at >= since").selectExpr(
        *PROFILE, "fetched_at"
    )
    layer.write(
        LIVE_VERSIONS,
        unaffected_versions.unionByName(
            fundamentals.history_of(seed_captures.union(replay_captures))
        ),
        replacing=affected_partitions,
    )
