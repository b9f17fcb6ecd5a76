"""Structured Streaming jobs that keep report tables current as rows arrive.

All jobs read a folder of Parquet files as a stream (new files are picked up
once each, tracked in the query's checkpoint), never drop a row for lateness
(no watermark) and can be stopped and restarted at any point: progress lives in
the checkpoint folder, and every micro-batch's output is written so that a
replayed batch is counted once (Spark's exactly-once file sink, or
:mod:`wharf.streaming.batch_log`). After the input is drained the result equals
the same report run as a batch.

Jobs run with ``trigger(availableNow=True)``: they process everything present
and stop, which suits scheduled incremental runs. A continuously running
deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.money import MONEY
from wharf.operators.sales import location_geography
from wharf.operators.workload import COPY_METHOD, PIPE_METHOD, with_size_units
from wharf.sources.hr_files import loaded_rows, parse_staged_lines, quarantined_lines
from wharf.streaming.batch_log import read_log, write_batch


def _run(writer, trigger: dict | None) -> None:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Daily revenue and orders per (day, country)

REVENUE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("totals", T.LongType()),
    ]
)
ORDERS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("new_orders", T.LongType()),
    ]
)


def _enriched_stream(orders: DataFrame, geography: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_ts", "location_id", "order_total").join(
        geography.select("location_id", "country"), "location_id"
    ).select(F.to_date("order_ts").alias("order_date"), "country", "order_id", "order_total")


def run_daily_revenue_stream(
    orders: DataFrame,
    location: DataFrame,
    city: DataFrame,
    country: DataFrame,
    state_dir: str,
    trigger: dict | None = None,
) -> None:
    """Fold newly arrived order headers into the daily revenue logs under ``state_dir``.

    ``orders`` is a streaming DataFrame of order headers; the dimensions are
    static. Two queries share the source: one logs each batch's revenue per
    (day, country) -- sums are additive, so no state is needed -- and one
    drops repeated (day, country, order id) keys with Spark's state store and
    logs how many keys are new. The dedup state holds every key seen, spread
    over the shuffle partitions; that is the price of exact distinct counts
    with no bound on lateness.
    """
    geo = location_geography(location, city, country)
    enriched = _enriched_stream(orders, geo)

    def log_revenue(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("order_date", "country").agg(
            F.sum("order_total").cast(MONEY).alias("revenue"), F.count("order_total").alias("totals")
        )
        write_batch(rows, f"{state_dir}/revenue_log", batch_id)

    def log_orders(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("order_date", "country").agg(F.count(F.lit(1)).alias("new_orders"))
        write_batch(rows, f"{state_dir}/orders_log", batch_id)

    _run(
        enriched.writeStream.foreachBatch(log_revenue).option("checkpointLocation", f"{state_dir}/revenue_checkpoint"),
        trigger,
    )
    keys = enriched.where(F.col("order_id").isNotNull()).select("order_date", "country", "order_id")
    _run(
        keys.dropDuplicates(["order_date", "country", "order_id"])
        .writeStream.foreachBatch(log_orders)
        .option("checkpointLocation", f"{state_dir}/orders_checkpoint"),
        trigger,
    )


def daily_revenue_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current revenue and distinct orders per (order_date, country) from the logs."""
    revenue = (
        read_log(spark, f"{state_dir}/revenue_log", REVENUE_LOG_SCHEMA)
        .groupBy("order_date", "country")
        .agg(F.sum("revenue").alias("revenue"), F.sum("totals").alias("totals"))
    )
    orders = (
        read_log(spark, f"{state_dir}/orders_log", ORDERS_LOG_SCHEMA)
        .groupBy("order_date", "country")
        .agg(F.sum("new_orders").alias("daily_orders"))
    )
    return (
        revenue.join(orders, ["order_date", "country"], "full")
        .select(
            "order_date",
            "country",
            F.when(F.col("totals") > 0, F.round(F.col("revenue"), 2)).cast(MONEY).alias("daily_revenue"),
            F.coalesce(F.col("daily_orders"), F.lit(0)).cast("bigint").alias("daily_orders"),
        )
        .orderBy("order_date", F.asc_nulls_first("country"))
    )


# ---------------------------------------------------------------------------
# Daily ingest summary

INGEST_KEYS = ["load_date", "status", "database_name", "schema_name", "table_name", "ingest_method"]
INGEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("ingest_method", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("row_count_n", T.LongType()),
        T.StructField("rows_parsed", T.LongType()),
        T.StructField("rows_parsed_n", T.LongType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("file_size_n", T.LongType()),
    ]
)


def run_ingest_summary_stream(copies: DataFrame, state_dir: str, trigger: dict | None = None) -> None:
    """Fold newly arrived file-load records into the ingest summary log under ``state_dir``.

    Each batch is reduced to additive partial sums and non-NULL counts per
    group; the summary is their total, so no streaming state is kept.
    """
    keyed = copies.select(
        F.to_date("last_load_time").alias("load_date"),
        "status",
        F.col("table_catalog_name").alias("database_name"),
        F.col("table_schema_name").alias("schema_name"),
        "table_name",
        F.when(F.col("pipe_name").isNull(), F.lit(COPY_METHOD)).otherwise(F.lit(PIPE_METHOD)).alias("ingest_method"),
        "row_count",
        "row_parsed",
        "file_size",
    )

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*INGEST_KEYS).agg(
            F.sum("row_count").alias("row_count"),
            F.count("row_count").alias("row_count_n"),
            F.sum("row_parsed").alias("rows_parsed"),
            F.count("row_parsed").alias("rows_parsed_n"),
            F.sum("file_size").alias("file_size"),
            F.count("file_size").alias("file_size_n"),
        )
        write_batch(rows, f"{state_dir}/ingest_log", batch_id)

    _run(keyed.writeStream.foreachBatch(log_batch).option("checkpointLocation", f"{state_dir}/checkpoint"), trigger)


def ingest_summary_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ingest summary from the log; equals the batch ingest summary over all records seen."""
    parts = read_log(spark, f"{state_dir}/ingest_log", INGEST_LOG_SCHEMA)
    totals = parts.groupBy(*INGEST_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("row_count", "row_count_n", "rows_parsed", "rows_parsed_n", "file_size", "file_size_n")]
    )
    summary = totals.select(
        *INGEST_KEYS,
        F.when(F.col("row_count_n") > 0, F.col("row_count")).cast("bigint").alias("row_count"),
        F.when(F.col("rows_parsed_n") > 0, F.col("rows_parsed")).cast("bigint").alias("rows_parsed"),
        F.when(F.col("file_size_n") > 0, F.col("file_size").cast("double") / F.col("file_size_n")).alias(
            "avg_file_size_bytes"
        ),
        F.when(F.col("file_size_n") > 0, F.col("file_size")).cast("bigint").alias("total_file_size_bytes"),
    )
    return with_size_units(summary).orderBy(
        *[F.asc_nulls_first(c) for c in ("database_name", "schema_name", "table_name", "load_date", "status")]
    )


# ---------------------------------------------------------------------------
# Incremental HR file load


def run_hr_incremental_load(
    lines: DataFrame, target_dir: str, quarantine_dir: str, state_dir: str, trigger: dict | None = None
) -> None:
    """Append each newly staged HR file's rows to ``target_dir`` once; bad lines go to quarantine.

    ``lines`` is a streaming DataFrame of staged lines. A line of a file that was
    sent before is dropped; for that the stream remembers file names and line
    numbers. Both outputs use Spark's file sink, whose commit log makes each
    micro-batch appear exactly once even when a batch is retried after a restart.
    """
    parsed = parse_staged_lines(lines.dropDuplicates(["file_name", "line_number"]))
    _run(
        loaded_rows(parsed)
        .writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", f"{state_dir}/loaded_checkpoint"),
        trigger,
    )
    _run(
        quarantined_lines(parsed)
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{state_dir}/quarantine_checkpoint"),
        trigger,
    )
