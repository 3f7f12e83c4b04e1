"""Tests for physical query plans and the storage of intermediate results."""

from types import SimpleNamespace

import pytest

from meshwatch import workspace
from meshwatch.plans import configs, datasets, monitoring, statistics
from meshwatch.sources import files


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data_dir, capsys):
    plan = get_query_plan(
        statistics.top_features_per_client(spark, small_data_dir), capsys
    )
    assert "StringStartsWith(topic,sensor_train_)" in plan
    assert "ReadSchema: struct<topic:string,payload:string>" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("query", [datasets.holdout_split, datasets.kfold_assignment])
def test_exact_splits_do_not_shuffle(spark, small_data_dir, capsys, query):
    assert "Exchange" not in get_query_plan(query(spark, small_data_dir), capsys)


@pytest.mark.parametrize(
    "query",
    [
        datasets.balance_classes,
        configs.features_by_config_in_force,
        monitoring.flagged_sensor_counts,
    ],
)
def test_plans_stay_scalable_with_auto_broadcast_disabled(
    spark, small_data_dir, setting, capsys, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(query(spark, small_data_dir), capsys)
    assert not [
        keyword
        for keyword in ("Broadcast", "CartesianProduct", "SinglePartition")
        if keyword in plan
    ]


def test_scratch_table_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with workspace.scratch_table(spark.range(3, numPartitions=1)) as scratch_df:
        (file_path,) = scratch_df.inputFiles()
        assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in file_path
        assert files.exists(spark, file_path)
    assert not files.exists(spark, file_path)


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
