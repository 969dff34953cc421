"""Tests that a skewed join key holding a third of all rows is split across tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tramlake.operators.joins import join_summary

ROWS = 3_000_000

# Simulate cluster-scale AQE on small data: disable broadcast joins and lower the size thresholds.
SCALED_DOWN_AQE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_summary_splits_skewed_key_across_partitions(spark, how):
    session = spark.newSession()
    for conf_key, value in SCALED_DOWN_AQE_CONF.items():
        session.conf.set(conf_key, value)
    df = session.range(ROWS, numPartitions=16).selectExpr(
        "hash(id) AS value", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    joined = join_summary(df, df.groupBy("key").count(), "key", how)
    rows_per_partition = (
        joined.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    partition_sizes = rows_per_partition.field("counts").to_pylist()
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < ROWS / 10
