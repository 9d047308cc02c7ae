"""Helpers for reading input files as a stream and running checkpointed micro-batch jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.text import to_ddl
from quotemill.session import configure, create_empty_df
from quotemill.sources.inputs import SCHEMAS
from quotemill.sources.warehouse import Layer, Table, Warehouse


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the input table's declared schema."""
    reader = (
        configure(spark)
        .readStream.schema(to_ddl(SCHEMAS[table_name]))
        .option("recursiveFileLookup", True)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or changed rows, and its batch ID, to ``process_batch``.

    Progress is checkpointed under ``checkpoint_name``. If ``every`` is a trigger interval such as ``"5 minutes"``,
    the query keeps running; otherwise it processes the available data and stops.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # The union moves the batch out of the stream's session, where adaptive query execution may be disabled.
            process_batch(
                create_empty_df(warehouse.spark, dict(batch_df.dtypes)).union(batch_df),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/progress/{checkpoint_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(on_batch)
        .start()
    )


def start_live_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    update_fn: Callable[[Layer, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that maintains a live table, applying each micro-batch exactly once.

    ``update_fn`` writes the table and any intermediate tables to a dedicated layer. They are published atomically
    with the batch ID, which is used to detect batches replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        layer = get_live_layer(warehouse, table)
        if layer.last_batch is not None and batch_id <= layer.last_batch:
            # Force evaluation: Spark only updates its state store when the batch is computed.
            batch_df.count()
            return
        update_fn(layer, batch_df)
        layer.publish(batch=batch_id)

    return start(stream_df, warehouse, table.name, process_batch, every)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame derived from a micro-batch to executor disk for the duration of the block.

    It is materialized on entry, since concurrent actions would otherwise each compute it.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def get_live_layer(warehouse: Warehouse, table: Table) -> Layer:
    """Return the layer that holds a live table, as of its last committed batch."""
    return warehouse.layer(f"live/{table.name}")


def read_live_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a live table as of its last committed batch."""
    return get_live_layer(warehouse, table).read(table)
