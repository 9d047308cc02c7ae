"""Reader for API responses that a fetcher saved one per file, as ``endpoint=E/symbol=S/dt=D/response.json``."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import configure
from quotemill.sources.feeds import NO_SYMBOL


def read_document_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root`` as a ``responses`` table, using each file's modification time as ``fetched_at``.

    Filters on endpoint and run date benefit from partition pruning. Partition column types are declared explicitly,
    because type inference would parse a symbol such as ``0700`` as a number.
    """
    files_df = (
        configure(spark)
        .read.schema("value string, endpoint string, symbol string, dt date")
        .text(root, wholetext=True, pathGlobFilter="response.json")
    )
    return files_df.selectExpr(
        "xxhash64(endpoint, symbol, dt, _metadata.file_modification_time) AS response_id",
        "endpoint",
        f"nullif(symbol, '{NO_SYMBOL}') AS symbol",
        "dt AS run_date",
        "_metadata.file_modification_time AS fetched_at",
        "value AS payload",
    )
