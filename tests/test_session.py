"""Tests for scratch directories and background tasks."""

from unittest.mock import MagicMock

import pytest

from ratewake import session


def make_mock_session(master, checkpoint_dir=None):
    spark = MagicMock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first, second = (session.make_scratch_path(spark, "lake") for _ in range(2))
    assert first.startswith("hdfs:///shared/lake_") and first != second
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_mock_session("yarn"))


def test_background_task_exception_propagates(spark):
    with pytest.raises(ZeroDivisionError), session.background(spark) as submit:
        submit(divmod, 1, 0)
