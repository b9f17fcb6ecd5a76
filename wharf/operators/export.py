"""Writing report results as CSV files for download."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wharf.functions.time import parse_as_of

# Text layout of exported files: a header line, no index column, whitespace
# kept as stored, timestamps with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# Stands for a quoted empty text while a file is read, which would else become NULL.
EMPTY_TEXT = "\x01"


def export_file_name(prefix: str, as_of: datetime | str | None) -> str:
    """``<prefix>_YYYYMMDD.csv`` for as_of's date."""
    return f"{prefix}_{parse_as_of(as_of).strftime('%Y%m%d')}.csv"


def export_csv(df: DataFrame, directory: str, as_of: datetime | str | None, prefix: str = "orders") -> str:
    """Write a bounded report as one CSV file named by as_of's date; returns its path.

    The input must already be bounded (a top-k report): one task writes it to a
    folder beside the target, and its file is then moved into place. An export
    that is already there stays, and the job fails.
    """
    path = f"{directory.rstrip('/')}/{export_file_name(prefix, as_of)}"
    staging = f"{path}.{uuid.uuid4().hex[:12]}.tmp"
    context = df.sparkSession.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    target, folder = hadoop.Path(path), hadoop.Path(staging)
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(path)
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(staging)
    parts = [status.getPath() for status in files.listStatus(folder) if status.getPath().getName().startswith("part-")]
    if len(parts) != 1 or not files.rename(parts[0], target):
        raise OSError(f"could not move the export into place: {staging}")
    files.delete(folder, True)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV back with its column types; empty texts and line breaks in values are kept."""
    rows = spark.read.options(**CSV_OPTIONS, multiLine="true", emptyValue=EMPTY_TEXT, mode="FAILFAST").schema(schema).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})
