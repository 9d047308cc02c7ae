"""Check that a hot key holding a third of all rows is split across multiple tasks."""

import pytest
from quotemill.operators.skew import skew_safe_join
from quotemill.session import configure
from tests.support import at

ROWS = 90_000


@pytest.fixture
def rows(spark):
    """Return a DataFrame with one hot key, in a session with auto-broadcast disabled and low AQE skew thresholds."""
    session = configure(spark.newSession())
    for key, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }.items():
        session.conf.set(key, value)
    return session.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id", "md5(string(id)) AS value"
    )


def test_skew_safe_join_with_aggregate_splits_hot_key(rows):
    joined_df = skew_safe_join(rows, rows.groupBy("key").count(), ["key"])
    rows_per_task = (
        joined_df.selectExpr("spark_partition_id() AS task", "value", "count")
        .toPandas()
        .task.value_counts()
    )
    assert rows_per_task.sum() == ROWS
    assert rows_per_task.max() < ROWS / 10
