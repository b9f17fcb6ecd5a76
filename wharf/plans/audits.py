"""Ready-to-run account audits: each reads one data folder and returns a DataFrame.

Clock-dependent audits take ``as_of`` (default 2025-12-31 12:00:00).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.operators import audits
from wharf.session import run_folder
from wharf.sources.tables import ACCOUNT_OBJECT_COLUMNS, read_table


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_objects", ACCOUNT_OBJECT_COLUMNS)


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_history")


def warehouses_without_auto_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.warehouses_without_auto_resume(_objects(spark, data_dir))


def warehouses_without_auto_suspend(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.warehouses_without_auto_suspend(_objects(spark, data_dir))


def warehouse_suspend_timeouts(spark: SparkSession, data_dir: str, min_seconds: int | None = None) -> DataFrame:
    return audits.warehouse_suspend_timeouts(_objects(spark, data_dir), min_seconds)


def warehouses_without_resource_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.warehouses_without_resource_monitor(_objects(spark, data_dir))


def shared_warehouses(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.shared_warehouses(_queries(spark, data_dir), as_of)


def idle_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.idle_users(_objects(spark, data_dir), as_of)


def never_logged_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.never_logged_in_users(_objects(spark, data_dir))


def idle_roles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.idle_roles(_objects(spark, data_dir), _queries(spark, data_dir), as_of)


def idle_warehouses(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.idle_warehouses(_objects(spark, data_dir), read_table(spark, data_dir, "metering_history"), as_of)


def stale_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.stale_streams(_objects(spark, data_dir))


def effective_statement_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.effective_statement_timeouts(_queries(spark, data_dir), _objects(spark, data_dir))


def parameter_search(
    spark: SparkSession, data_dir: str, object_kind: str = "ACCOUNT", object_name: str | None = None,
    pattern: str = "%TIMEOUT%",
) -> DataFrame:
    return audits.parameter_search(_objects(spark, data_dir), object_kind, object_name, pattern)


def account_audit_findings(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Run every hygiene check, write the findings table for the run and read it back."""
    output_dir = output_dir or run_folder(spark, "account-audit")
    findings = audits.account_audit_findings(
        _objects(spark, data_dir), _queries(spark, data_dir), read_table(spark, data_dir, "metering_history"), as_of
    )
    path = f"{output_dir}/findings"
    findings.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def failed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task runs that failed in the last seven days, newest first."""
    return audits.failed_tasks(read_table(spark, data_dir, "task_history"))


def long_running_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful task runs of the last seven days with their duration, longest first."""
    return audits.long_running_tasks(read_table(spark, data_dir, "task_history"))


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's streaks of failed runs, to tell lasting breakdowns from single failures."""
    return audits.task_failure_streaks(read_table(spark, data_dir, "task_history"))
