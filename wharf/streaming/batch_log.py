"""An append-only log of per-micro-batch results, safe to replay.

``foreachBatch`` may run a batch again after a failure (same batch id, same
input rows). Each run writes its rows to a new folder
``<log>/rows/batch_id=<id>/attempt=<random>`` and then notes that attempt under
``<log>/finished``. Readers take one finished attempt per batch id, so a replayed
batch is never counted twice, a half-written one never counts, and nothing has
to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Append one micro-batch's rows as a new attempt of ``batch_id``."""
    log_dir, attempt = log_dir.rstrip("/"), uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{log_dir}/rows/batch_id={batch_id}/attempt={attempt}")
    note = df.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id int, attempt string")
    note.coalesce(1).write.mode("append").parquet(f"{log_dir}/finished")


def read_log(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    """All logged rows, one attempt per batch; empty with ``schema`` when nothing was logged yet."""
    try:
        finished = spark.read.parquet(f"{log_dir.rstrip('/')}/finished")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    log = spark.read.schema(StructType([*schema.fields, *finished.schema.fields])).parquet(f"{log_dir.rstrip('/')}/rows")
    chosen = finished.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return log.join(chosen, ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())
