"""Tests for scratch and checkpoint directories, concurrent actions and partition counts."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from panelytics import runtime


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession, since one process cannot run sessions with different masters."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": checkpoint_dir})


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    paths = {runtime.new_scratch_path(spark, "job") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/panelytics/job-") for path in paths)
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.get_checkpoint_dir(make_mock_session(master, None))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    spark = make_mock_session("local[2]", None)
    runtime.get_checkpoint_dir(spark)
    assert Path(spark.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert runtime.run_concurrently(
        spark, spark.range(9).count, spark.range(2).count
    ) == [9, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(9).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    ("cores", "settings", "expected"),
    [
        (12, {}, 24),
        (2, {}, 16),
        (400, {}, 200),
        (12, {"spark.dynamicAllocation.enabled": "true"}, 200),
        (12, {runtime.FIXED_PARTITIONS_SETTING: "500"}, 500),
    ],
)
def test_fixed_partition_count_scales_with_cluster_size(cores, settings, expected):
    context = Mock(master="yarn", defaultParallelism=cores)
    spark = Mock(
        sparkContext=context, conf={"spark.sql.shuffle.partitions": "200"} | settings
    )
    assert runtime.get_fixed_partitions(spark) == expected
