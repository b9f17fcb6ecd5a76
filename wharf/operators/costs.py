"""Where credits and execution time go: spikes, pipes, roles and statement patterns.

Every report first sums a history to one row per day, pipe or role, so joins and
windows work on rows whose number does not follow the number of events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.time import at_or_after, month_before, parse_as_of
from wharf.operators.workload import SERVICE_TYPES, cache_usage, queued_days

CREDITS = "decimal(38,9)"

# Room for a product with a number of days without losing places.
DAY_CREDITS = "decimal(28,9)"

TERABYTE = 1024**4

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7


def credit_spikes(metering: DataFrame, factor: float = 3.0) -> DataFrame:
    """Days on which a service used far more credits than on the days with usage in the four weeks before.

    A day counts as a spike when it exceeds the mean of at least seven earlier days by more than ``factor``
    sample standard deviations. The distance is compared as an exact sum, so a steady service never spikes.
    """
    daily = metering.groupBy("service_type", F.to_date("start_time").alias("usage_date")).agg(
        F.sum(F.coalesce("credits_used", F.lit(0).cast(CREDITS))).cast(CREDITS).alias("credits_used")
    )
    before = Window.partitionBy("service_type").orderBy(F.unix_date("usage_date")).rangeBetween(-BASELINE_DAYS, -1)
    own = F.col("credits_used").cast(DAY_CREDITS)
    figures = daily.select(
        "*",
        F.count("*").over(before).alias("baseline_days"),
        F.sum("credits_used").over(before).cast(DAY_CREDITS).alias("baseline_sum"),
        F.stddev_samp(F.col("credits_used").cast("double")).over(before).alias("deviation"),
    )
    above = own * F.col("baseline_days").cast("decimal(3,0)") - F.col("baseline_sum")
    spikes = figures.where(
        (F.col("baseline_days") >= MIN_BASELINE_DAYS)
        & (above.cast("double") > factor * F.col("baseline_days") * F.col("deviation"))
    )
    return spikes.select(
        "service_type",
        "usage_date",
        "credits_used",
        "baseline_days",
        (F.col("baseline_sum").cast("double") / F.col("baseline_days")).alias("baseline_credits"),
    ).orderBy("service_type", "usage_date")


def ingest_credits_per_tb(copies: DataFrame, metering: DataFrame) -> DataFrame:
    """Credits of each continuous ingest pipe per terabyte it loaded, dearest first.

    Pipes that only loaded or were only metered stay in the report, with no ratio.
    """
    loads = (
        copies.where(F.col("pipe_name").isNotNull() & (F.col("status") != "Load failed"))
        .groupBy("pipe_name")
        .agg(F.count("*").alias("file_loads"), F.sum("file_size").alias("total_file_size_bytes"))
    )
    credits = (
        metering.where(F.col("service_type") == SERVICE_TYPES["pipe"])
        .groupBy(F.col("name").alias("pipe_name"))
        .agg(F.sum("credits_used").cast(CREDITS).alias("credits_used"))
    )
    size = F.col("total_file_size_bytes")
    per_tb = F.when(size != 0, F.col("credits_used").cast("double") / (size / TERABYTE))
    return (
        loads.join(credits, "pipe_name", "full")
        .select(
            "pipe_name",
            F.coalesce("file_loads", F.lit(0)).cast("bigint").alias("file_loads"),
            "total_file_size_bytes",
            "credits_used",
            per_tb.alias("credits_per_tb"),
        )
        .orderBy(F.desc_nulls_last("credits_per_tb"), "pipe_name")
    )


def role_credit_chargeback(metering: DataFrame, queries: DataFrame) -> DataFrame:
    """Monthly credits of each warehouse, split over the roles that used it by their share of each day's execution time.

    Credits of days without execution time are reported as idle, so the report adds up to all metered credits.
    """
    day = F.to_date("start_time").alias("usage_date")
    credits = (
        metering.where(F.col("service_type") == SERVICE_TYPES["warehouse"])
        .groupBy(F.col("name").alias("warehouse_name"), day)
        .agg(F.sum(F.coalesce("credits_used", F.lit(0).cast(CREDITS))).cast("double").alias("day_credits"))
    )
    use = queries.groupBy("warehouse_name", day, "role_name").agg(F.sum("execution_time").alias("role_time"))
    everyone = Window.partitionBy("warehouse_name", "usage_date")
    use = use.withColumn("day_time", F.sum("role_time").over(everyone)).where("day_time > 0")
    idle = F.col("day_time").isNull()
    share = F.when(idle, F.col("day_credits")).otherwise(
        F.col("day_credits") * F.coalesce("role_time", F.lit(0)) / F.col("day_time")
    )
    return (
        credits.join(use, ["warehouse_name", "usage_date"], "left")
        .groupBy(F.trunc("usage_date", "month").alias("month"), "warehouse_name", "role_name", idle.alias("idle"))
        .agg(F.sum(share).alias("credits_used"))
        .orderBy("month", "warehouse_name", "idle", F.asc_nulls_first("role_name"))
    )


# Parts of a statement, read from the left: texts in quotes, and comments. Either may be left open at the end.
_QUOTED = r"'[^']*+(?:''[^']*+)*+(?:'|\z)"
_COMMENT = r"--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
_MARK = "\x00"


def statement_pattern(text: Column) -> Column:
    """A statement without its values, comments, letter case and spacing.

    Quoted texts and numbers become ``?``, and lists of them a single one.
    """
    # One pass finds quotes and comments, whichever starts first; a mark ends each, and tells them apart afterwards.
    text = F.regexp_replace(text, f"({_QUOTED})|{_COMMENT}", f"$1{_MARK}")
    text = F.regexp_replace(text, f"'[^{_MARK}]*+{_MARK}", "?")
    text = F.translate(text, _MARK, " ")
    text = F.regexp_replace(text, r"(?<![A-Za-z0-9_])[0-9]+(?![A-Za-z0-9_])", "?")
    text = F.regexp_replace(text, r"\?[?, \t\n\r]*\?", "?")
    text = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    text = F.regexp_replace(text, r"[ \t\n\r]+", " ")
    return F.regexp_replace(text, r"\A[ ;]+|[ ;]+\z", "")


def query_pattern_costs(queries: DataFrame) -> DataFrame:
    """Runs, users, execution time and bytes scanned of each statement pattern, the longest-running first."""
    return (
        queries.select(statement_pattern(F.col("query_text")).alias("pattern"), "user_name", "execution_time", "bytes_scanned")
        .groupBy("pattern")
        .agg(
            F.count("*").alias("query_count"),
            F.count_distinct("user_name").alias("user_count"),
            F.sum("execution_time").alias("execution_time"),
            F.sum("bytes_scanned").alias("bytes_scanned"),
        )
        .orderBy(F.desc("execution_time"), "pattern")
    )


def warehouse_tuning_report(
    objects: DataFrame, queries: DataFrame, load: DataFrame, metering: DataFrame, as_of: datetime | str | None = None
) -> DataFrame:
    """One row per warehouse for the last month: cost, use, cache share, queueing and spilling.

    ``scale_out`` marks warehouses where queries queued (more clusters help), ``scale_up`` those where queries
    spilled over twice what they scanned (a larger size helps).
    """
    m = month_before(parse_as_of(as_of))
    warehouses = objects.where("object_kind = 'WAREHOUSE' and deleted_on is null").select(
        "object_id", F.col("object_name").alias("warehouse_name"), F.col("size").alias("warehouse_size")
    )
    credits = (
        metering.where(at_or_after("start_time", m) & (F.col("service_type") == SERVICE_TYPES["warehouse"]))
        .groupBy(F.col("name").alias("warehouse_name"))
        .agg(F.sum("credits_used").cast(CREDITS).alias("credits_used"))
    )
    spilled = F.col("bytes_spilled_to_remote_storage") > 2 * F.col("bytes_scanned")
    use = queries.where(at_or_after("start_time", m)).groupBy("warehouse_name").agg(
        F.count("*").alias("query_count"), F.count_if(spilled).alias("spilling_queries")
    )
    cached = cache_usage(queries, as_of).select("warehouse_name", "percent_scanned_from_cache")
    queued = queued_days(load, as_of).groupBy("warehouse_name").agg(F.count("*").alias("queued_days"))
    report = warehouses
    for figures in (credits, use, cached, queued):
        report = report.join(figures, "warehouse_name", "left")
    return (
        report.fillna(0, ["query_count", "spilling_queries", "queued_days"])
        .withColumns({"scale_out": F.col("queued_days") > 0, "scale_up": F.col("spilling_queries") > 0})
        .select(
            "object_id", "warehouse_name", "warehouse_size", "credits_used", "query_count", "spilling_queries",
            "percent_scanned_from_cache", "queued_days", "scale_out", "scale_up",
        )
    )
