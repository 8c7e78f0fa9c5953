"""Test the session helpers' cluster behavior using a mock SparkContext."""

import zipfile
from unittest.mock import Mock

import pytest

from flowgauge import session


def mock_cluster_session(spark, conf: dict) -> Mock:
    context = Mock(master="yarn", applicationId="application_1")
    context.getCheckpointDir.return_value = None
    return Mock(sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc)


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(mock_cluster_session(spark, {}))


def test_package_is_shipped_to_executors_once_via_shared_folder(spark, tmp_path):
    cluster_session = mock_cluster_session(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    )
    session.ship_package(cluster_session)
    session.ship_package(cluster_session)
    (archive,) = tmp_path.rglob("*.zip")
    cluster_session.sparkContext.addPyFile.assert_called_once_with(str(archive))
    assert "flowgauge/learners/trees.py" in zipfile.ZipFile(archive).namelist()


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert session.concurrently(spark, spark.range(3).count, lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        session.concurrently(spark, spark.range(3).count, lambda: 1 / 0)
