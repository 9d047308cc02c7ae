"""Write-audit-publish on plain Parquet.

A warehouse is a directory of layers, and a layer is a directory of tables. Every write goes to a new subdirectory,
and a layer's latest release manifest lists the current ones. This lets a job read the table it is replacing, makes
multi-table commits atomic, and hides the partial output of failed jobs from readers. Files are never overwritten
or deleted. Each layer supports a single writer at a time and any number of concurrent readers.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.text import Schema, to_ddl, comma_separated, aliased_columns
from quotemill.operators.compare import enforce_schema
from quotemill.operators.reshape import union_all
from quotemill.operators.skew import key_hashes, split_by_key_hashes
from quotemill.session import configure, create_empty_df, new_scratch_path
from quotemill.sources.files import COMPRESSION, Folder

# Hash-partition by symbol so that updating a few symbols only rewrites the files in their buckets.
SYMBOL_PARTITIONING = {"bucket": "pmod(xxhash64(symbol), {buckets})"}
DEFAULT_BUCKETS = 4
# Below this average row count per file, rebalancing by partition to avoid small files is worth the shuffle.
MIN_ROWS_PER_FILE = 1000


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs modify the same table concurrently."""


@dataclass(frozen=True)
class Table:
    """A table's name, declared schema and storage layout."""

    name: str
    schema: Schema
    partition_by: Mapping[str, str] = field(default_factory=dict)
    """Partition columns and their SQL expressions. Values must be low-cardinality and path-safe, e.g. months."""
    sort_by: Sequence[str] = ()
    """Sort order within files, which enables row group skipping based on Parquet statistics."""


def find_upsert_candidates(
    batch: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows that the batch may replace. A key hash collision only adds a false positive."""
    hashes = key_hashes(batch, keys)
    candidates_df, _ = split_by_key_hashes(existing_df, keys, hashes)
    return (
        key_hashes(candidates_df, keys, "*")
        .join(hashes.distinct(), "_hash", "semi")
        .drop("_hash")
    )


class Layer:
    """A layer's latest release plus this instance's pending writes, which others see after :meth:`publish`."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self._folder = Folder(spark, path)
        release = self._newest_release()
        self.last_batch: int | None = release["batch"]
        self.notes: dict = {"buckets": buckets} | release.get("notes", {})
        """Metadata published together with the tables. The bucket count is fixed by the first release."""
        self._noted: set[str] = set()
        self._tables: dict[str, dict] = release["tables"]
        self._written: set[str] = set()
        self._amended: dict[str, dict | None] = {}
        """The published base state of each partially overwritten table, used to detect write conflicts."""

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def note(self, **metadata) -> None:
        """Set metadata entries in ``notes``. Values must be JSON-serializable."""
        self.notes.update(metadata)
        self._noted.update(metadata)

    def label(self, table: Table) -> str:
        """Return a SQL expression for a row's partition name, such as ``bucket=3/month=2025-01``."""
        segments = comma_separated(
            f"concat('{column}=', {expr})"
            for column, expr in self._levels(table.partition_by).items()
        )
        return f"concat_ws('/', {segments})"

    def locations(self, table: Table) -> dict[str, str]:
        """Map each non-empty partition to its directory. Rewriting a partition changes its directory."""
        return self._tables[table.name]["locations"] if table in self else {}

    def partitions(self, table: Table) -> set[str]:
        """Return the names of the non-empty partitions."""
        return set(self.locations(table))

    def partitions_of(self, table: Table, *dfs: DataFrame) -> set[str]:
        """Return the partitions that the rows of the given DataFrames belong to."""
        partitions_df = union_all(
            df.selectExpr(f"{self.label(table)} AS label") for df in dfs
        )
        return {row.label for row in partitions_df.distinct().collect()}

    def partitions_from(self, table: Table, rows: DataFrame) -> set[str]:
        """Return the existing partitions that ``rows`` belong to, plus later ones by the last partition column."""
        min_by_parent = {
            name.rpartition("/")[0]: name
            for name in sorted(self.partitions_of(table, rows), reverse=True)
        }
        return {
            name
            for name in self.partitions(table)
            if name >= min_by_parent.get(name.rpartition("/")[0], "~")
        }

    def partitions_with(self, table: Table, symbols_df: DataFrame) -> set[str]:
        """Return the existing partitions that may contain the symbols. Requires :data:`SYMBOL_PARTITIONING`."""
        if not self.partitions(table):
            return set()
        buckets = self.partitions_of(
            Table(table.name, table.schema, SYMBOL_PARTITIONING), symbols_df
        )
        return {
            name
            for name in self.partitions(table)
            if buckets.intersection(name.split("/"))
        }

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. A table that was never written reads as empty."""
        schema = self._tables[table.name]["schema"] if table in self else table.schema
        paths = [
            f"{self._folder.path}/{location}"
            for partition, location in self.locations(table).items()
            if partitions is None or partition in partitions
        ]
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Collection[str] | None = None,
        gather: bool = True,
    ) -> set[str]:
        """Overwrite the whole table, or only the partitions in ``replacing``. Rows may also create new partitions.

        Returns the partitions written. Raises before writing anything if ``rows`` does not match the declared
        schema or, for a partial overwrite, the stored schema. Pass ``gather=False`` to skip the rebalance shuffle
        when the rows are already clustered by partition.
        """
        rows = enforce_schema(rows, table.schema, table.name)
        retained = {}
        if replacing is not None and table in self:
            enforce_schema(rows, self._tables[table.name]["schema"], table.name)
            retained = {
                partition: path
                for partition, path in self.locations(table).items()
                if partition not in replacing
            }
        if any(
            re.findall(r"(\w+)=", partition) != list(table.partition_by)
            for partition in retained
        ):
            raise ValueError(
                f"{table.name} is stored under other folder levels; rewrite it in full."
            )
        written = self._write_files(
            table, self._gathered(table, rows) if gather else rows
        )
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"{table.name}: rows fall in partitions that are not being replaced: {sorted(conflicts)}"
            )
        if replacing is not None and table.name not in self._written:
            self._amended[table.name] = self._tables.get(table.name)
        self._tables[table.name] = {
            "schema": dict(table.schema),
            "locations": retained | written,
        }
        self._written.add(table.name)
        return set(written)

    def upsert(
        self,
        table: Table,
        batch: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        *candidate_dfs: DataFrame,
        keys: Sequence[str] = (),
    ) -> set[str]:
        """Merge a batch into the table, rewriting only the affected partitions, and return those partitions.

        ``merge`` receives the union of the existing rows and the batch, and returns the rows to keep. With ``keys``,
        it only receives rows with the batch's keys, plus a few false positives; the rest are copied unchanged. If a
        key can move between partitions, also pass the result of :func:`find_upsert_candidates` as ``candidate_dfs``.
        """
        if not self.partitions(table):
            return self.write(table, merge(batch), replacing=())
        affected = self.partitions_of(table, batch, *candidate_dfs)
        if affected and keys:
            self.write_merged(
                table,
                self.read(table, affected),
                batch,
                merge,
                keys,
                key_hashes(batch, keys),
                affected,
            )
        elif affected:
            self.write(
                table, merge(self.read(table, affected).unionByName(batch)), affected
            )
        return affected

    def write_merged(
        self,
        table: Table,
        base_df: DataFrame,
        batch: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        merge_hashes: DataFrame,
        replacing: Collection[str] = (),
    ) -> None:
        """Merge a batch with the ``base_df`` rows whose key hash is in ``merge_hashes``, and copy the rest unchanged.

        Unchanged rows are written without a shuffle, unless that would produce many small files.
        """
        matched_df, unchanged_df = split_by_key_hashes(base_df, keys, merge_hashes)
        merged_df = merge(matched_df.unionByName(batch))
        if self._fills_files(table, base_df):
            self.write(
                table,
                self._gathered(table, merged_df).unionByName(unchanged_df),
                replacing,
                gather=False,
            )
        else:
            self.write(table, merged_df.unionByName(unchanged_df), replacing)

    def revise(
        self,
        table: Table,
        partitions: Collection[str],
        keys: DataFrame,
        rows: DataFrame,
    ) -> set[str]:
        """Delete the existing rows that match ``keys`` from the given partitions, and insert ``rows``."""
        retained_df = self.read(table, partitions).join(keys, keys.columns, "anti")
        return self.write(table, retained_df.unionByName(rows), replacing=partitions)

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table, publish it and read it back."""
        self.write(table, rows)
        self.publish()
        return self.read(table)

    def publish(self, batch: int | None = None) -> None:
        """Atomically commit this instance's pending writes. Streaming jobs record their micro-batch ID in ``batch``.

        To prevent lost updates, raises if another job has since published a table that was partially overwritten here.
        """
        if not self._written and not self._noted:
            return
        latest = self._newest_release()
        if conflicts := [
            name
            for name, base in self._amended.items()
            if latest["tables"].get(name) != base
        ]:
            raise ConcurrentWriteError(
                f"Another job has changed {comma_separated(conflicts)} in {self._folder.path}; run again."
            )
        tables = latest["tables"] | {name: self._tables[name] for name in self._written}
        notes = latest.get("notes", {}) | {
            name: self.notes[name] for name in ("buckets", *self._noted)
        }
        release = {
            "number": latest["number"] + 1,
            "batch": batch,
            "notes": notes,
            "tables": tables,
        }
        self._folder.create_text(
            f"_releases/{release['number']:010d}.json", json.dumps(release, indent=1)
        )
        self._written.clear()
        self._amended.clear()
        self._noted.clear()

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the latest release: superseded, rejected or orphaned by a failure.

        Only delete them once every job that started before that release has finished reading and writing.
        """
        tables = self._newest_release()["tables"].values()
        referenced = {
            "/".join(path.split("/")[:2])
            for table in tables
            for path in table["locations"].values()
        }
        return [
            f"{self._folder.path}/{path}"
            for path in self._folder.find("[^_]*/*")
            if path not in referenced
        ]

    def _levels(self, partition_by: Mapping[str, str]) -> dict[str, str]:
        return {
            column: expr.format(buckets=self.notes["buckets"])
            for column, expr in partition_by.items()
        }

    def _newest_release(self) -> dict:
        paths = self._folder.find("_releases/*.json", last=1)
        return (
            json.loads(self._folder.read_text(paths[0]))
            if paths
            else {"number": 0, "batch": None, "tables": {}}
        )

    def _fills_files(self, table: Table, rows: DataFrame) -> bool:
        """Return whether writing without a shuffle would average at least :data:`MIN_ROWS_PER_FILE` rows per file."""
        file_keys_df = rows.select(
            *aliased_columns(
                _task="spark_partition_id()", **self._levels(table.partition_by)
            )
        )
        avg_rows_per_file = (
            file_keys_df.groupBy(*file_keys_df.columns)
            .count()
            .selectExpr("avg(count)")
            .first()[0]
        )
        return (avg_rows_per_file or 0) >= MIN_ROWS_PER_FILE

    def _gathered(self, table: Table, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to coalesce small partitions and split large ones across tasks."""
        partition_exprs = self._levels(table.partition_by)
        return (
            rows.select("*", *aliased_columns(**partition_exprs))
            .hint("rebalance", *partition_exprs)
            .drop(*partition_exprs)
            if partition_exprs
            else rows
        )

    def _write_files(self, table: Table, rows: DataFrame) -> dict[str, str]:
        """Write to a new subdirectory and return the location of each partition."""
        location = f"{table.name}/{uuid.uuid4().hex}"
        partition_cols = list(table.partition_by)
        if partition_cols:
            rows = rows.select(
                "*", *aliased_columns(**self._levels(table.partition_by))
            )
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *table.sort_by)
        rows.write.partitionBy(*partition_cols).parquet(
            f"{self._folder.path}/{location}", compression=COMPRESSION
        )
        if not partition_cols:
            return {"": location}
        partition_paths = self._folder.find(
            "/".join([location, *(f"{column}=*" for column in partition_cols)])
        )
        return {path.removeprefix(f"{location}/"): path for path in partition_paths}


class Warehouse:
    """A warehouse directory with layers such as ``archive``, ``raw``, ``snapshots``, ``marts`` and ``audit``.

    New layers hash symbols into ``buckets`` buckets. Choose the count so that a quarter of one bucket is a few GB.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = configure(spark)
        self.buckets = buckets
        self.root = str(root).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to a new, empty one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def layer(self, name: str) -> Layer:
        """Open a layer at its latest release."""
        return Layer(self.spark, f"{self.root}/{name}", self.buckets)
