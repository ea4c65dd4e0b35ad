"""Session helpers: where shared job output goes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, materialised tables and streaming progress below it, so the
    folder must be on storage every executor can reach.  The setting is read from the
    session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder and return that folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run's output table."""
    return f"{shared_dir(spark)}/quarry/{name}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` (one parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
