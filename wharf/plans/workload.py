"""Ready-to-run workload and cost reports: each reads one data folder and returns a DataFrame.

Clock-dependent reports take ``as_of`` (default 2025-12-31 12:00:00).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wharf.operators import concurrency, costs, lineage, suspension, workload
from wharf.operators.workload import SERVICE_TYPES
from wharf.session import run_folder
from wharf.sources.tables import read_table


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_history")


def _metering(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metering_history")


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.ingest_summary(read_table(spark, data_dir, "copy_history"))


def spill_heavy_queries(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    return workload.spill_heavy_queries(_queries(spark, data_dir), factor)


def cache_usage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return workload.cache_usage(_queries(spark, data_dir), as_of)


def heavy_scanners(spark: SparkSession, data_dir: str, as_of=None, days: int = 45) -> DataFrame:
    return workload.heavy_scanners(_queries(spark, data_dir), as_of, days)


def full_scan_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return workload.full_scan_users(_queries(spark, data_dir), as_of)


def full_scan_queries(spark: SparkSession, data_dir: str, as_of=None, n: int = 50) -> DataFrame:
    return workload.full_scan_queries(_queries(spark, data_dir), as_of, n)


def top_remote_spillers(spark: SparkSession, data_dir: str, as_of=None, days: int = 45, n: int = 10) -> DataFrame:
    return workload.top_remote_spillers(_queries(spark, data_dir), as_of, days, n)


def clustering_weekly_credits(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return workload.weekly_credits(_metering(spark, data_dir), SERVICE_TYPES["clustering"], as_of)


def view_refresh_weekly_credits(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return workload.weekly_credits(_metering(spark, data_dir), SERVICE_TYPES["view_refresh"], as_of)


def search_optimization_weekly_credits(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return workload.weekly_credits(_metering(spark, data_dir), SERVICE_TYPES["search_optimization"], as_of)


def pipe_weekly_credits(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return workload.weekly_credits(_metering(spark, data_dir), SERVICE_TYPES["pipe"], as_of)


def replication_weekly_credits(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return workload.weekly_credits(_metering(spark, data_dir), SERVICE_TYPES["replication"], as_of)


def weekly_credits_all_services(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return workload.weekly_credits(_metering(spark, data_dir), None, as_of)


def daily_service_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.daily_service_credits(_metering(spark, data_dir))


def warehouse_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.warehouse_daily_usage(_metering(spark, data_dir), _queries(spark, data_dir))


def queued_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and warehouses of the last month with queued load."""
    return workload.queued_days(read_table(spark, data_dir, "warehouse_load_history"))


def credit_spikes(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    return costs.credit_spikes(_metering(spark, data_dir), factor)


def ingest_credits_per_tb(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.ingest_credits_per_tb(read_table(spark, data_dir, "copy_history"), _metering(spark, data_dir))


def role_credit_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.role_credit_chargeback(_metering(spark, data_dir), _queries(spark, data_dir))


def query_pattern_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.query_pattern_costs(_queries(spark, data_dir))


def warehouse_tuning_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return costs.warehouse_tuning_report(
        read_table(spark, data_dir, "account_objects"),
        _queries(spark, data_dir),
        read_table(spark, data_dir, "warehouse_load_history"),
        _metering(spark, data_dir),
        as_of,
    )


def peak_warehouse_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most statements that ran at once on each warehouse and day, to size its clusters."""
    return concurrency.peak_concurrency(_queries(spark, data_dir))


def execution_time_quantiles(spark: SparkSession, data_dir: str, days: int = 30, output_dir: str | None = None) -> DataFrame:
    """Rolling median and 95th percentile execution time per warehouse, from daily summaries that are stored first."""
    output_dir = output_dir or run_folder(spark, "execution-times")
    summaries = workload.daily_execution_times(_queries(spark, data_dir))
    summaries.write.parquet(output_dir)
    return workload.rolling_execution_times(spark.read.schema(summaries.schema).parquet(output_dir), days)


def auto_suspend_simulation(spark: SparkSession, data_dir: str, timeouts: Sequence[int] = suspension.TIMEOUTS) -> DataFrame:
    """How long each warehouse would have run and idled under other auto-suspend timeouts."""
    return suspension.auto_suspend_simulation(_queries(spark, data_dir), timeouts)


def table_usage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How much statements use each table and view, and which have been idle for a month."""
    return lineage.table_usage(read_table(spark, data_dir, "account_objects"), _queries(spark, data_dir), as_of)
