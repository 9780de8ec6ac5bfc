"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from featurekit.sources.files import resolve_hadoop_path
from featurekit.sources.parquet import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, ready for use by ``checkpoint()``.

    Only a session in local mode may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="featurekit-")
        _delete_on_exit(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty subdirectory of the checkpoint directory, deleted on application exit."""
    scratch_dir = (
        f"{ensure_checkpoint_dir(spark)}/featurekit-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    _delete_on_exit(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so that later steps can reuse it without recomputation."""
    return write_parquet(df, f"{create_scratch_dir(df.sparkSession, 'table')}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitions and row order.

    Like a scratch table, the checkpoint is deleted on application exit.
    """
    ensure_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    _delete_on_exit(df.sparkSession, checkpoint_file.get())
    return checkpointed_df


def _delete_on_exit(spark: SparkSession, owned_dir: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, owned_dir)
    fs.deleteOnExit(hadoop_path)
