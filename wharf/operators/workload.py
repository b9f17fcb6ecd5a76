"""Workload and cost reports over the usage histories.

Inputs are the large, append-mostly history tables: one row per statement
(``query_history``), per file load (``copy_history``) and per metered interval
(``metering_history``). Every report is a filter on folded literals (pushed to
the Parquet scan) followed by a partial/final hash aggregate keyed on a handful
of low-cardinality columns, so the shuffle carries one row per group and task,
not one per event. Top-k reports use ``TakeOrderedAndProject`` (bounded heap
per task) rather than a global sort.

Averages are derived from exact integer or decimal sums and counts and cast to
double last, so they do not depend on summation order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.time import (
    at_or_after,
    date_after,
    date_at_or_after,
    month_before,
    parse_as_of,
    week_start,
    year_before,
)

# Labels of the two ingest methods: bulk copy statements and continuous pipes.
COPY_METHOD = "COPY"
PIPE_METHOD = "PIPE"

# Metered service of each weekly credit report.
SERVICE_TYPES = {
    "clustering": "AUTO_CLUSTERING",
    "view_refresh": "MATERIALIZED_VIEW",
    "search_optimization": "SEARCH_OPTIMIZATION",
    "pipe": "PIPE",
    "replication": "REPLICATION",
    "warehouse": "WAREHOUSE_METERING",
}


def _mean(col: str):
    """Mean of non-NULL values from the exact sum and count, as double."""
    return F.sum(col).cast("double") / F.count(col)


def ingest_summary(copies: DataFrame, pipe_label: str = PIPE_METHOD) -> DataFrame:
    """Daily file-load summary per table and ingest method, volumes in bytes to terabytes."""
    keyed = copies.select(
        F.to_date("last_load_time").alias("load_date"),
        "status",
        F.col("table_catalog_name").alias("database_name"),
        F.col("table_schema_name").alias("schema_name"),
        "table_name",
        F.when(F.col("pipe_name").isNull(), F.lit(COPY_METHOD)).otherwise(F.lit(pipe_label)).alias("ingest_method"),
        "row_count",
        "row_parsed",
        "file_size",
    )
    keys = ["load_date", "status", "database_name", "schema_name", "table_name", "ingest_method"]
    grouped = keyed.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("row_parsed").alias("rows_parsed"),
        _mean("file_size").alias("avg_file_size_bytes"),
        F.sum("file_size").alias("total_file_size_bytes"),
    )
    return with_size_units(grouped).orderBy(
        F.asc_nulls_first("database_name"),
        F.asc_nulls_first("schema_name"),
        F.asc_nulls_first("table_name"),
        F.asc_nulls_first("load_date"),
        F.asc_nulls_first("status"),
    )


def with_size_units(df: DataFrame, total: str = "total_file_size_bytes") -> DataFrame:
    """Add the byte total in KB, MB, GB and TB (powers of 1024)."""
    units = {"kb": 1, "mb": 2, "gb": 3, "tb": 4}
    return df.withColumns(
        {f"total_file_size_{u}": F.col(total).cast("double") / float(1024**k) for u, k in units.items()}
    )


def queued_days(load: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Days and warehouses of the last month with queued load.

    ``load`` has one row per warehouse and interval with ``start_time``,
    ``warehouse_name``, ``avg_running`` and ``avg_queued_load``. Rows count when
    their start date, read as midnight, is at or after M.
    """
    m = month_before(parse_as_of(as_of))
    return (
        load.where(date_at_or_after("start_time", m))
        .groupBy(F.to_date("start_time").alias("date"), "warehouse_name")
        .agg(*(F.sum(c).cast("decimal(38,9)").alias(n) for c, n in (("avg_running", "sum_running"), ("avg_queued_load", "sum_queued"))))
        .where(F.col("sum_queued") > 0)
    )


def spill_heavy_queries(queries: DataFrame, factor: int = 2) -> DataFrame:
    """Queries that spilled more than ``factor`` times the bytes they scanned, worst ratio first."""
    spilled = F.col("bytes_spilled_to_remote_storage")
    scanned = F.col("bytes_scanned")
    heavy = queries.where(spilled.isNotNull() & scanned.isNotNull() & (spilled > scanned * F.lit(factor)))
    return heavy.select(
        "query_id",
        "user_name",
        "warehouse_name",
        "warehouse_size",
        "bytes_scanned",
        "bytes_spilled_to_remote_storage",
        F.try_divide(spilled.cast("double"), scanned.cast("double")).alias("spilling_read_ratio"),
    ).orderBy(F.desc_nulls_first("spilling_read_ratio"), F.asc_nulls_first("query_id"))


def cache_usage(queries: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Per warehouse, the byte-weighted fraction of scanned data served from cache, lowest first."""
    m = month_before(parse_as_of(as_of))
    rows = queries.where(at_or_after("start_time", m) & (F.col("bytes_scanned") > 0))
    cached = F.col("bytes_scanned") * F.col("percentage_scanned_from_cache")
    grouped = rows.groupBy("warehouse_name").agg(
        F.count(F.lit(1)).alias("query_count"),
        F.sum("bytes_scanned").alias("bytes_scanned"),
        F.sum(cached).alias("bytes_scanned_from_cache"),
    )
    return grouped.withColumn(
        "percent_scanned_from_cache", F.col("bytes_scanned_from_cache") / F.col("bytes_scanned").cast("double")
    ).orderBy(F.asc_nulls_first("percent_scanned_from_cache"), F.asc_nulls_first("warehouse_name"))


def heavy_scanners(queries: DataFrame, as_of: datetime | str | None = None, days: int = 45) -> DataFrame:
    """Unweighted mean share of partitions scanned per (user, warehouse) over the last ``days`` days."""
    since = parse_as_of(as_of).date() - timedelta(days=days)
    total = F.col("partitions_total")
    share = F.when(total > 0, F.col("partitions_scanned").cast("double") / total.cast("double")).otherwise(0.0)
    return (
        queries.where(date_after("start_time", since))
        .groupBy("user_name", "warehouse_name")
        .agg(F.avg(share).alias("avg_pct_scanned"))
        .orderBy(F.desc_nulls_first("avg_pct_scanned"), F.asc_nulls_first("user_name"), F.asc_nulls_first("warehouse_name"))
    )


def near_full_scans(queries: DataFrame, as_of: datetime | str | None = None, threshold_percent: int = 95) -> DataFrame:
    """Queries since M that scanned more than ``threshold_percent`` % of partitions, CREATE statements excepted.

    The comparison is exact integer arithmetic; NULL counts or a NULL type fail it.
    """
    m = month_before(parse_as_of(as_of))
    full = F.col("partitions_scanned") * 100 > F.col("partitions_total") * threshold_percent
    not_create = ~F.col("query_type").startswith("CREATE")
    return queries.where(at_or_after("start_time", m) & full & not_create)


def full_scan_users(queries: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Users by number of near-full scans in the last month, most first."""
    return (
        near_full_scans(queries, as_of)
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("count_of_queries"))
        .orderBy(F.desc("count_of_queries"), F.asc_nulls_first("user_name"))
    )


def full_scan_queries(queries: DataFrame, as_of: datetime | str | None = None, n: int = 50) -> DataFrame:
    """The ``n`` near-full scans of the last month with most partitions scanned, whole rows."""
    return near_full_scans(queries, as_of).orderBy(F.desc_nulls_first("partitions_scanned"), F.asc("query_id")).limit(n)


def top_remote_spillers(queries: DataFrame, as_of: datetime | str | None = None, days: int = 45, n: int = 10) -> DataFrame:
    """The ``n`` queries of the last ``days`` days that spilled most to remote storage."""
    since = parse_as_of(as_of).date() - timedelta(days=days)
    rows = queries.where(date_after("start_time", since) & (F.col("bytes_spilled_to_remote_storage") > 0))
    top = rows.orderBy(F.desc("bytes_spilled_to_remote_storage"), F.asc("query_id")).limit(n)
    return top.select(
        "query_id",
        F.substring("query_text", 1, 50).alias("partial_query_text"),
        "user_name",
        "warehouse_name",
        "warehouse_size",
        "bytes_spilled_to_remote_storage",
        "start_time",
        "end_time",
        (F.col("total_elapsed_time").cast("double") / 1000.0).alias("total_elapsed_time"),
    ).orderBy(F.desc("bytes_spilled_to_remote_storage"), F.asc("query_id"))


def _daily_credits(metering: DataFrame, keys: list[str]) -> DataFrame:
    return metering.groupBy(*keys, F.to_date("start_time").alias("usage_date")).agg(
        F.sum("credits_used").alias("daily_credits")
    )


def weekly_credits(
    metering: DataFrame, service_type: str | None, as_of: datetime | str | None = None
) -> DataFrame:
    """Average daily credits per Monday-based week over the last year.

    Credits are summed per day first; the week's value is the mean of its
    non-NULL daily sums, so it divides by days with rows, not by 7. With
    ``service_type=None`` every service is reported, keyed by ``service_type``.
    """
    start = year_before(parse_as_of(as_of))
    rows = metering.where(at_or_after("start_time", start))
    keys: list[str] = []
    if service_type is None:
        keys = ["service_type"]
    else:
        rows = rows.where(F.col("service_type") == F.lit(service_type))
    daily = _daily_credits(rows, keys)
    weekly = daily.groupBy(*keys, week_start("usage_date").alias("week_start")).agg(
        (F.sum("daily_credits").cast("double") / F.count("daily_credits")).alias("avg_daily_credits")
    )
    return weekly.orderBy(*[F.asc_nulls_first(k) for k in keys], "week_start")


def daily_service_credits(metering: DataFrame) -> DataFrame:
    """Credits and metered intervals per service and calendar day over the whole history."""
    return (
        metering.groupBy("service_type", F.to_date("start_time").alias("usage_date"))
        .agg(
            F.sum("credits_used").alias("credits_used"),
            F.sum("credits_used_cloud_services").alias("credits_used_cloud_services"),
            F.count(F.lit(1)).alias("intervals"),
        )
        .orderBy(F.asc_nulls_first("service_type"), "usage_date")
    )


def warehouse_daily_usage(metering: DataFrame, queries: DataFrame) -> DataFrame:
    """Per warehouse and day: metered credits beside the queries run and bytes scanned.

    Both sides are aggregated to one row per (warehouse, day) before the full
    outer join, so the join sees two small, already hash-partitioned inputs.
    """
    credits = (
        metering.where(F.col("service_type") == F.lit(SERVICE_TYPES["warehouse"]))
        .groupBy(F.col("name").alias("warehouse_name"), F.to_date("start_time").alias("usage_date"))
        .agg(F.sum("credits_used").alias("credits_used"))
    )
    work = (
        queries.where(F.col("warehouse_name").isNotNull())
        .groupBy("warehouse_name", F.to_date("start_time").alias("usage_date"))
        .agg(F.count(F.lit(1)).alias("query_count"), F.sum("bytes_scanned").alias("bytes_scanned"))
    )
    return (
        credits.join(work, ["warehouse_name", "usage_date"], "full")
        .select(
            "warehouse_name",
            "usage_date",
            "credits_used",
            F.coalesce(F.col("query_count"), F.lit(0)).alias("query_count"),
            F.coalesce(F.col("bytes_scanned"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
        )
        .orderBy(F.asc_nulls_first("warehouse_name"), "usage_date")
    )


QUANTILE_SIZE = 800
"""Size of the quantile sketches; their ranks are then off by less than half a percent."""


def daily_execution_times(queries: DataFrame) -> DataFrame:
    """One summary per warehouse and day: (warehouse_name, usage_date, query_count, times), the latter a mergeable sketch."""
    rows = queries.where("warehouse_name is not null and start_time is not null")
    return rows.groupBy("warehouse_name", F.to_date("start_time").alias("usage_date")).agg(
        F.count("*").alias("query_count"), F.kll_sketch_agg_bigint("execution_time", QUANTILE_SIZE).alias("times")
    )


def rolling_execution_times(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Queries, median and 95th percentile execution time of the last days, for each warehouse and day with a summary.

    Every summary is sent to the days whose window holds it, at most ``days`` of them, and merged there.
    """
    keys = ["warehouse_name", "usage_date"]
    sent = summaries.withColumn("usage_date", F.explode(F.sequence("usage_date", F.date_add("usage_date", days - 1))))
    windows = sent.join(summaries.select(*keys), keys, "left_semi").groupBy(*keys)
    merged = windows.agg(F.sum("query_count").alias("query_count"), F.kll_merge_agg_bigint("times", QUANTILE_SIZE).alias("times"))
    quantiles = {"median_ms": 0.5, "p95_ms": 0.95}
    return merged.select(*keys, "query_count", *(F.kll_sketch_get_quantile_bigint("times", F.lit(q)).alias(c) for c, q in quantiles.items()))
