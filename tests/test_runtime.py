"""Tests that runtime helpers use shared scratch storage and no node-local resources on a cluster."""

from types import SimpleNamespace

import pytest

from tramlake import runtime
from tramlake.sources.inputs import read_table
from tramlake.sources.jdbc import Database


def fake_cluster_session(conf):
    """Return a stub of a cluster SparkSession that exposes only its configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_cluster_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (runtime.scratch_path(session, "test") for _ in range(2))
    assert first.startswith("hdfs:///shared/tramlake/test-") and first != second


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.scratch_path(fake_cluster_session({}), "test")
    with pytest.raises(ValueError, match="spark.tramlake.jdbc.url"):
        Database.from_settings(fake_cluster_session({}))


def test_materialized_dataframe_is_backed_by_files(spark):
    df, even_count = runtime.materialize_and_count(spark.range(9), "id % 2 = 0", "test")
    assert df.inputFiles() and (df.count(), even_count) == (9, 5)


def test_only_small_inputs_are_repartitioned(spark, sample_dir):
    large_df = spark.range(10**9)
    assert runtime.repartition_if_small(large_df) is large_df
    small_df = runtime.repartition_if_small(read_table(spark, sample_dir, "stops"))
    cores = spark.sparkContext.defaultParallelism
    assert small_df.rdd.getNumPartitions() == min(cores, runtime.SMALL_INPUT_PARTITIONS)


def test_shuffle_partitions_are_restored_after_temporary_cap(spark):
    original_value = spark.conf.get(runtime.SHUFFLE_PARTITIONS_SETTING)
    with runtime.shuffle_partitions_at_most(spark, 1):
        assert spark.conf.get(runtime.SHUFFLE_PARTITIONS_SETTING) == "1"
    assert spark.conf.get(runtime.SHUFFLE_PARTITIONS_SETTING) == original_value
