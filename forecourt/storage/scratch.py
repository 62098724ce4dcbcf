"""Intermediate results stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt.storage.folders import Folder

_RUN_FOLDER = f"forecourt-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a reliable checkpoint, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_folder(df.sparkSession, "checkpoints").path)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and evaluate the aggregate ``metric`` (0 for empty input) in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"] or 0


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path in this run's scratch folder, which is deleted when the application exits."""
    run_folder = Folder(spark, _get_checkpoint_root(spark)) / _RUN_FOLDER
    if not run_folder.exists():
        run_folder.create()
        run_folder.file_system.deleteOnExit(run_folder.hadoop_path)
    return run_folder / f"{prefix}-{uuid.uuid4().hex[:12]}"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_root(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_session(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return os.path.join(tempfile.gettempdir(), "forecourt-checkpoints")
