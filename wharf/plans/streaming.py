"""Ready-to-run streaming jobs over one data folder.

Each job treats a table of the folder as the stream's source, drains it with an
available-now trigger, and returns the maintained result table. Rerunning with
the same ``state_dir`` resumes from the checkpoint and adds only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.session import run_folder
from wharf.sources.tables import read_table, table_path
from wharf.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, table)).schema
    # The file source watches a folder; a glob naming the table lets it take a
    # table stored as a single file as well as a folder of files.
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{{{table}.parquet}}")


def streaming_daily_revenue(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state_dir = state_dir or run_folder(spark, "daily-revenue-stream")
    jobs.run_daily_revenue_stream(
        _stream(spark, data_dir, "order_header"),
        read_table(spark, data_dir, "location_dim"),
        read_table(spark, data_dir, "city_dim"),
        read_table(spark, data_dir, "country_dim"),
        state_dir,
    )
    return jobs.daily_revenue_table(spark, state_dir)


def streaming_ingest_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state_dir = state_dir or run_folder(spark, "ingest-summary-stream")
    jobs.run_ingest_summary_stream(_stream(spark, data_dir, "copy_history"), state_dir)
    return jobs.ingest_summary_table(spark, state_dir)


def hr_incremental_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the staged HR lines incrementally; returns every row appended to the target so far."""
    output_dir = output_dir or run_folder(spark, "hr-incremental-load")
    target = f"{output_dir}/employee_detail"
    jobs.run_hr_incremental_load(
        _stream(spark, data_dir, "hr_staged_lines"), target, f"{output_dir}/quarantine", f"{output_dir}/state"
    )
    return spark.read.parquet(target)
