"""Input table schemas, and a reader for a directory that stores the tables as ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.text import Schema, to_ddl, double_fields, string_fields
from quotemill.session import configure, create_empty_df
from quotemill.sources.feeds import RAW_TABLES
from quotemill.sources.files import Folder

PROFILE_STRING_COLUMNS = (
    "company_name",
    "sector",
    "industry",
    "exchange_code",
    "currency",
    "country",
)
PROFILE_NUMERIC_COLUMNS = (
    "market_cap",
    "pe_ratio",
    "peg_ratio",
    "book_value",
    "eps",
    "dividend_per_share",
    "dividend_yield",
    "beta",
    "profit_margin",
    "week_52_high",
    "week_52_low",
)

SCHEMAS: dict[str, Schema] = {
    "responses": {
        "response_id": "bigint",
        "endpoint": "string",
        "symbol": "string",
        "run_date": "date",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    **{table.name: table.schema for table in RAW_TABLES},
    "fundamental_versions": {
        "symbol": "string",
        **string_fields(*PROFILE_STRING_COLUMNS),
        **double_fields(*PROFILE_NUMERIC_COLUMNS),
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    "watchlist": {"symbol": "string", "company_name": "string", "is_active": "boolean"},
    "sector_etfs": {"sector": "string", "etf_symbol": "string"},
}


class Inputs:
    """Input tables by name. Tables are loaded lazily, so a job only reads the ones it needs.

    DataFrames in ``given`` override the tables in ``folder``. Without a folder, all other tables are empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        given: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = configure(spark)
        self.folder = folder
        self._frames = dict(given or {})

    @classmethod
    def present_in(cls, spark: SparkSession, folder: str | None) -> "Inputs":
        """Load the tables that exist in ``folder``, which must contain at least one. Missing tables are empty."""
        if folder is None:
            return cls(spark)
        files = Folder(spark, folder).find("*.parquet")
        all_inputs = cls(spark, folder)
        existing_tables = {
            name: all_inputs[name] for name in SCHEMAS if f"{name}.parquet" in files
        }
        if not existing_tables:
            raise FileNotFoundError(f"{folder} holds none of the input tables.")
        return cls(spark, given=existing_tables)

    def __contains__(self, name: str) -> bool:
        """Return whether the table was provided, even if it is empty."""
        return self.folder is not None or name in self._frames

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            return create_empty_df(self.spark, SCHEMAS[name])
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._frames[name]

    def replacing(self, **overrides: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self.folder, {**self._frames, **overrides})
