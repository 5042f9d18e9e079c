"""Tests for resolving the directory that stores intermediate results."""

from types import SimpleNamespace

import pytest

from evenstep.workspace import new_temp_path, get_shared_dir


def session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    first = new_temp_path(spark, "job")
    second = new_temp_path(spark, "job")
    assert first.startswith("hdfs:///scratch/job-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master, {}))


def test_local_session_creates_and_reuses_checkpoint_dir():
    spark = session("local[2]", {})
    assert (
        get_shared_dir(spark)
        == get_shared_dir(spark)
        == spark.sparkContext.getCheckpointDir()
    )
