"""Tests for publishing, partition overwrites, schema enforcement, manually maintained lists and scratch paths."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from quotemill.operators import skew
from quotemill.operators.compare import SchemaMismatchError
from quotemill.operators.ordering import latest_per_key
from quotemill.session import new_scratch_path
from quotemill.sources.warehouse import ConcurrentWriteError, Table, Warehouse
from tests.support import (
    make_df,
    collect_sorted_rows,
    count_downstream_shuffles,
    capture_write_plans,
)

SCHEMA = {"year": "int", "value": "string"}
UNPARTITIONED_TABLE = Table("plain", SCHEMA)
PARTITIONED_TABLE = Table("yearly", SCHEMA, partition_by={"of": "string(year)"})


def test_writes_become_visible_atomically_on_publish(spark, warehouse):
    writer = warehouse.layer("marts")
    for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE):
        writer.write(table, make_df(spark, [(2024, "a")], **SCHEMA))
    assert writer.read(UNPARTITIONED_TABLE).count() == 1
    assert [
        warehouse.layer("marts").read(table).count()
        for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    ] == [0, 0]
    writer.publish()
    assert [
        warehouse.layer("marts").read(table).count()
        for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    ] == [1, 1]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    layer = warehouse.layer("marts")
    old_df = layer.save(UNPARTITIONED_TABLE, make_df(spark, [(2024, "a")], **SCHEMA))
    new_df = layer.save(
        UNPARTITIONED_TABLE, old_df.selectExpr("upper(value) AS value", "year")
    )
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(2024, "a")],
        [(2024, "A")],
    )
    assert [Path(folder).name for folder in layer.unused_folders()] == [
        Path(old_df.inputFiles()[0]).parent.name
    ]


def test_overwrite_can_empty_listed_partitions_and_protects_others(spark, warehouse):
    layer = warehouse.layer("marts")
    layer.write(PARTITIONED_TABLE, make_df(spark, [(2023, "a"), (2024, "b")], **SCHEMA))
    layer.write(
        PARTITIONED_TABLE,
        make_df(spark, [(2025, "c")], **SCHEMA),
        replacing=["of=2024"],
    )
    with pytest.raises(ValueError, match="of=2023"):
        layer.write(
            PARTITIONED_TABLE,
            make_df(spark, [(2023, "d")], **SCHEMA),
            replacing=["of=2025"],
        )
    assert collect_sorted_rows(layer.read(PARTITIONED_TABLE)) == [
        (2023, "a"),
        (2025, "c"),
    ]


def test_second_concurrent_upsert_is_rejected(spark, warehouse):
    first_writer = warehouse.layer("marts")
    second_writer = warehouse.layer("marts")
    first_writer.upsert(
        PARTITIONED_TABLE,
        make_df(spark, [(2024, "a")], **SCHEMA),
        lambda df: df.distinct(),
    )
    second_writer.upsert(
        PARTITIONED_TABLE,
        make_df(spark, [(2024, "b")], **SCHEMA),
        lambda df: df.distinct(),
    )
    first_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()
    assert collect_sorted_rows(warehouse.layer("marts").read(PARTITIONED_TABLE)) == [
        (2024, "a")
    ]


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        (["year"], "value is missing"),
        (["*", "1 AS more"], "more is extra"),
        (["value", "1L AS year"], "year is retyped"),
    ],
)
def test_write_rejects_schema_mismatch(spark, warehouse, columns, fault):
    with pytest.raises(SchemaMismatchError, match=fault):
        warehouse.layer("marts").write(
            UNPARTITIONED_TABLE,
            make_df(spark, [(2024, "a")], **SCHEMA).selectExpr(*columns),
        )
    assert not Path(warehouse.root).exists()


def test_schema_change_requires_full_rewrite(spark, warehouse):
    layer = warehouse.layer("marts")
    evolved_table = replace(PARTITIONED_TABLE, schema={**SCHEMA, "more": "int"})
    df = layer.save(
        PARTITIONED_TABLE, make_df(spark, [(2024, "a")], **SCHEMA)
    ).selectExpr("*", "1 AS more")
    with pytest.raises(SchemaMismatchError):
        layer.write(evolved_table, df, replacing=["of=2024"])
    assert collect_sorted_rows(layer.save(evolved_table, df)) == [(2024, "a", 1)]


def test_scratch_path_uses_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


def test_metadata_and_bucket_count_are_published_with_tables(spark, warehouse):
    layer = Warehouse(spark, warehouse.root, buckets=7).layer("raw")
    layer.note(seen=["a"])
    assert "seen" not in warehouse.layer("raw").notes
    layer.publish()
    assert warehouse.layer("raw").notes == {"buckets": 7, "seen": ["a"]}


def test_partitioning_change_requires_full_rewrite(spark, warehouse):
    layer = warehouse.layer("marts")
    df = layer.save(PARTITIONED_TABLE, make_df(spark, [(2024, "a")], **SCHEMA))
    with pytest.raises(ValueError, match="other folder levels"):
        layer.upsert(
            replace(PARTITIONED_TABLE, partition_by={"text": "value"}),
            df,
            lambda combined_df: combined_df.distinct(),
        )


@pytest.mark.parametrize("crowded_filter", [False, True])
def test_upsert_copies_unchanged_rows_without_shuffle(
    spark, warehouse, monkeypatch, crowded_filter
):
    if crowded_filter:
        monkeypatch.setattr(skew, "_WORD", "_hash & 1")
    table = Table("keyed", {"id": "bigint", **SCHEMA}, PARTITIONED_TABLE.partition_by)
    layer = warehouse.layer("raw")
    layer.write(
        table,
        spark.range(9000).selectExpr(
            "nullif(id, 0) AS id", "2024 AS year", "'a' AS value"
        ),
    )
    batch_df = spark.range(0, 9900, 300).selectExpr(
        "nullif(id, 0) AS id", "2024 AS year", "'b' AS value"
    )
    plans = capture_write_plans(monkeypatch)
    layer.upsert(
        table, batch_df, lambda df: latest_per_key(df, ["id"], ["value"]), keys=["id"]
    )
    (plan,) = plans.values()
    assert 0 in count_downstream_shuffles(plan, "FileScan")
    assert collect_sorted_rows(layer.read(table).groupBy("value").count()) == [
        ("a", 8970),
        ("b", 33),
    ]
