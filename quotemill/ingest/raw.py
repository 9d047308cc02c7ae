"""Reads and upserts for the warehouse's six raw tables.

They share one partition layout, ``landing/<write>/table=raw_prices/bucket=0/quarter=2025Q1``, so a single Spark job
merges a load into all of them and they are published together. :func:`raw_table` reads one with its own schema.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import quarter_label
from quotemill.functions.text import (
    comma_separated,
    aliased_columns,
    quoted,
    string_fields,
)
from quotemill.operators.reshape import union_all
from quotemill.operators.skew import duplicate_key_hashes
from quotemill.session import map_concurrently
from quotemill.sources.feeds import (
    PRICES,
    RAW_TABLES,
    TECHNICALS,
    RawTable,
    case_by_endpoint,
)
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import (
    SYMBOL_PARTITIONING,
    Layer,
    Table,
    find_upsert_candidates,
)

# The most selective column comes first, so most sort comparisons are resolved by the key prefix.
ROW_KEY = ["symbol", "item", "endpoint", "report_type", "raw_table"]
ITEM_KEY = "concat_ws('/', report_type, item) AS item_key"

_RAW_TABLE_BY_ENDPOINT = case_by_endpoint(
    {table: f"'{table.name}'" for table in RAW_TABLES}
)

# Daily series are partitioned by event date, all other tables by latest load date. Loads mostly repeat recent
# entries, so in both cases only the newest quarter partitions are rewritten.
_DATE_KEYED_TABLES = (PRICES, TECHNICALS)
_IS_DATE_KEYED = f"raw_table IN ({quoted(table.name for table in _DATE_KEYED_TABLES)})"
_PARTITION_DATE = f"if({_IS_DATE_KEYED}, try_cast(item AS date), date(loaded_at))"
_DELIVERY_SCHEMA = {
    "record": "string",
    "source_s3_key": "string",
    "loaded_at": "timestamp",
    "response_id": "bigint",
    "delivery_id": "bigint",
}
LANDING = Table(
    "landing",
    {**string_fields(*ROW_KEY), **_DELIVERY_SCHEMA, "inherited": "boolean"},
    partition_by={
        "table": "raw_table",
        **SYMBOL_PARTITIONING,
        "quarter": f"coalesce({quarter_label(_PARTITION_DATE)}, 'undated')",
    },
)


def explode_entries(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode accepted documents into one landing row per entry; ``delivery_id`` is its position in the document."""
    return documents.selectExpr(
        "*", "posexplode(entries) AS (position, entry)"
    ).selectExpr(
        f"{_RAW_TABLE_BY_ENDPOINT} AS raw_table",
        "endpoint",
        "symbol",
        "entry.*",
        "source_s3_key",
        "fetched_at AS loaded_at",
        "response_id",
        "bigint(position) AS delivery_id",
        "false AS inherited",
        *extra_cols,
    )


def keep_latest(
    rows: DataFrame, recency: str = "response_id IS NOT NULL, loaded_at, response_id"
) -> DataFrame:
    """Deduplicate landing rows by key, keeping the last entry of the latest response.

    Responses take precedence over seed rows. The result is independent of load order, so loads can be repeated or
    arrive late. Partial aggregation reduces duplicates of a hot key before the shuffle.
    """
    latest_expr = f"max_by(struct({comma_separated(_DELIVERY_SCHEMA)}), struct({recency}, delivery_id))"
    latest_df = rows.groupBy(*ROW_KEY).agg(
        *aliased_columns(winner=latest_expr, inherited="bool_or(inherited)")
    )
    return latest_df.selectExpr(*ROW_KEY, "winner.*", "inherited")


def upsert_entries(
    layer: Layer,
    entries: DataFrame,
    opening: Inputs | None = None,
    tables: Sequence[RawTable] = RAW_TABLES,
) -> None:
    """Upsert the entries that belong to ``tables``, creating any missing tables. Keys are never deleted.

    Each table is seeded the first time ``opening`` has rows for it, even if it already contains data.
    """
    unseeded_tables = get_unseeded_tables(layer, opening, tables)
    updates_df = entries.filter(
        F.col("raw_table").isin([table.name for table in tables])
    )
    batch_df = union_seed_rows(updates_df, opening, unseeded_tables)
    if unseeded_tables and not layer.partitions(LANDING):
        # Most seed rows have a unique key, so they can skip the merge.
        seed_df = union_all(
            _seed_rows_to_landing(opening[table.name], table)
            for table in unseeded_tables
        )
        layer.write_merged(
            LANDING,
            seed_df,
            updates_df,
            keep_latest,
            ROW_KEY,
            duplicate_key_hashes(batch_df, ROW_KEY),
        )
    else:
        load_dated_df = batch_df.filter(f"NOT {_IS_DATE_KEYED}")
        load_date_partitions = list_table_partitions(
            layer, *tables
        ) - list_table_partitions(layer, *_DATE_KEYED_TABLES)
        existing_df = layer.read(
            LANDING,
            load_date_partitions
            and load_date_partitions & layer.partitions_with(LANDING, load_dated_df),
        )
        layer.upsert(
            LANDING,
            batch_df,
            keep_latest,
            find_upsert_candidates(load_dated_df, existing_df, ROW_KEY),
            keys=ROW_KEY,
        )
    if unseeded_tables:
        layer.note(
            taken_over=[
                *layer.notes.get("taken_over", ()),
                *(table.name for table in unseeded_tables),
            ]
        )


def get_unseeded_tables(
    layer: Layer, opening: Inputs | None, tables: Sequence[RawTable] = RAW_TABLES
) -> list[RawTable]:
    """Return the tables that have seed rows in ``opening`` and have not yet been seeded in this layer."""
    candidates = [
        table
        for table in tables
        if opening and table.name not in layer.notes.get("taken_over", ())
    ]
    empty_flags = map_concurrently(
        layer.spark, lambda table: opening[table.name].isEmpty(), candidates
    )
    return [table for table, is_empty in zip(candidates, empty_flags) if not is_empty]


def union_seed_rows(
    entries: DataFrame, opening: Inputs | None, tables: Sequence[RawTable] = RAW_TABLES
) -> DataFrame:
    """Union the entries with the tables' seed rows (data that predates the warehouse), if any."""
    if opening is None:
        return entries
    return union_all(
        [
            entries,
            *(_seed_rows_to_landing(opening[table.name], table) for table in tables),
        ]
    )


def raw_table(
    layer: Layer,
    table: RawTable,
    *extra_cols: str,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read one raw table with its own schema, scanning only its partitions or the given subset."""
    table_partitions = (
        list_table_partitions(layer, table) if partitions is None else partitions
    )
    return select_raw_table(layer.read(LANDING, table_partitions), table, *extra_cols)


def select_raw_table(
    landing_df: DataFrame, table: RawTable, *extra_cols: str
) -> DataFrame:
    """Project one raw table's landing rows onto that table's schema."""
    return landing_df.selectExpr(
        *(f"item AS {name}" if name == table.item else name for name in table.schema),
        *extra_cols,
    )


def read_raw_tables(layer: Layer, opening: Inputs) -> dict[str, DataFrame]:
    """Return the non-empty raw tables by name, each merged with any seed rows that have not been loaded yet."""
    stored_tables = [
        table for table in RAW_TABLES if list_table_partitions(layer, table)
    ]
    dfs_by_name = {table.name: raw_table(layer, table) for table in stored_tables}
    for table in get_unseeded_tables(layer, opening, stored_tables):
        combined_df = union_seed_rows(
            layer.read(LANDING, list_table_partitions(layer, table)), opening, [table]
        )
        dfs_by_name[table.name] = select_raw_table(keep_latest(combined_df), table)
    return dfs_by_name


def count_rows_per_endpoint(layer: Layer) -> DataFrame:
    """Count the keys that each known endpoint has in its raw table, as ``rows_after``."""
    matched_df = layer.read(LANDING).filter(f"raw_table = {_RAW_TABLE_BY_ENDPOINT}")
    return matched_df.groupBy("endpoint").agg(*aliased_columns(rows_after="count(*)"))


def list_table_partitions(layer: Layer, *tables: RawTable) -> set[str]:
    """Return the landing partitions that belong to the given tables."""
    prefixes = tuple(f"table={table.name}/" for table in tables)
    return {
        partition
        for partition in layer.partitions(LANDING)
        if partition.startswith(prefixes)
    }


def _seed_rows_to_landing(rows: DataFrame, table: RawTable) -> DataFrame:
    return rows.selectExpr(
        f"'{table.name}' AS raw_table",
        *(f"{expression} AS {name}" for name, expression in table.address.items()),
        "record",
        "source_s3_key",
        "loaded_at",
        "bigint(NULL) AS response_id",
        "delivery_id" if table.numbered else "0L AS delivery_id",
        "true AS inherited",
    )
