"""Session-level helpers: where jobs may write their working folders.

Jobs that cut lineage or keep streaming progress write under the shared folder
the cluster names in ``spark.checkpoint.dir``. It is read from the session and
never invented here: a machine-local folder would not survive the loss of the
machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "(for example an HDFS or object-store path) before running this job"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/wharf-runs/{job}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write frame under the checkpoint folder and read it again: its lineage ends there, and it is not computed twice."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
