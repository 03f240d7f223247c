"""Test how the directory for intermediate results is resolved."""

from unittest.mock import Mock

import pytest

from tracelake.session import new_temp_path, get_shared_folder


def session(master: str, folder: str | None) -> Mock:
    return Mock(
        conf={"spark.checkpoint.dir": folder},
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None),
    )


def test_temp_paths_use_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    first = new_temp_path(spark, "report")
    second = new_temp_path(spark, "report")
    assert first.startswith("hdfs:///shared/report-") and first != second


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master, None))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    spark = session("local[2]", None)
    folder = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)
