import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from featurekit.concurrency import map_concurrently
from featurekit.sources.scratch import materialize, ensure_checkpoint_dir


def make_session_stub(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = make_session_stub("yarn", "hdfs:///shared")
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_session_stub(master, None))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(ensure_checkpoint_dir(make_session_stub("local[2]", None))).is_dir()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(ensure_checkpoint_dir(spark)).name in path for path in files
    )


def test_scratch_files_and_checkpoints_are_removed_on_exit(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from featurekit.sources.scratch import checkpoint, materialize
settings = {{"spark.checkpoint.dir": "{tmp_path}", "spark.ui.enabled": "false"}}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
assert checkpoint(materialize(spark.range(3))).count() == 3
"""
    (tmp_path / "not-ours").touch()
    # Capturing output also waits for the JVM, which holds the pipes open until it exits.
    options = {"capture_output": True, "check": True, "timeout": 300}
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], **options
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["not-ours"]
    assert not list(tmp_path.rglob("rdd-*"))


def test_map_concurrently_preserves_order_and_propagates_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    try:
        results = map_concurrently(
            spark, lambda i: (i, sc.getLocalProperty("team")), range(20)
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(i, "risk") for i in range(20)]
