"""Ready-to-run sales reports: each reads one data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults are
the dashboard's: the last 30 days before midnight of ``as_of`` and no location
filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wharf.operators import members, orders, sales, sales_partials
from wharf.operators.export import export_csv, read_csv
from wharf.operators.tables import name_tables
from wharf.session import run_folder
from wharf.sources.tables import SALES_TABLES, read_table

RECENT_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("order_channel", T.StringType()),
        T.StructField("order_total", T.DecimalType(18, 2)),
        T.StructField("customer_name", T.StringType()),
    ]
)


def _base(
    spark: SparkSession,
    data_dir: str,
    period: str = sales.DEFAULT_PERIOD,
    as_of: datetime | str | None = None,
    city: str | None = None,
    country: str | None = None,
) -> DataFrame:
    return sales.base_rows(
        read_table(spark, data_dir, "order_header"),
        read_table(spark, data_dir, "location_dim"),
        read_table(spark, data_dir, "city_dim"),
        read_table(spark, data_dir, "country_dim"),
        period=period,
        as_of=as_of,
        city_name=city,
        country_name=country,
    )


def enriched_orders(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The filtered order fact every sales report starts from."""
    return _base(spark, data_dir, **params)


def location_options(spark: SparkSession, data_dir: str, period: str = sales.DEFAULT_PERIOD, as_of=None) -> DataFrame:
    """City and country choices for the location filter; ignores any chosen location."""
    return sales.location_options(_base(spark, data_dir, period, as_of))


def sales_kpis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sales.sales_kpis(_base(spark, data_dir, **params))


def approx_sales_kpis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sales.approx_sales_kpis(_base(spark, data_dir, **params))


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_daily_unique_customers(read_table(spark, data_dir, "order_header"))


def daily_revenue(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sales.daily_revenue(_base(spark, data_dir, **params))


def top_menu_items(spark: SparkSession, data_dir: str, n: int = 10, **params) -> DataFrame:
    return sales.top_menu_items(
        _base(spark, data_dir, **params),
        read_table(spark, data_dir, "order_detail"),
        read_table(spark, data_dir, "menu_item_dim"),
        n=n,
    )


def revenue_by_country(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sales.revenue_by_country(_base(spark, data_dir, **params))


def top_cities(spark: SparkSession, data_dir: str, n: int = 10, **params) -> DataFrame:
    return sales.top_cities(_base(spark, data_dir, **params), n=n)


def orders_by_hour(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sales.orders_by_hour(_base(spark, data_dir, **params))


def orders_by_channel(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sales.orders_by_channel(_base(spark, data_dir, **params))


def recent_orders(spark: SparkSession, data_dir: str, n: int = 100, **params) -> DataFrame:
    return sales.recent_orders(_base(spark, data_dir, **params), read_table(spark, data_dir, "customer_dim"), n=n)


def country_revenue_share(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sales.country_revenue_share(revenue_by_country(spark, data_dir, **params))


def channel_order_share(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sales.channel_order_share(orders_by_channel(spark, data_dir, **params))


def order_feed_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, conflicting and orphaned orders of the point-of-sale feed."""
    return orders.order_feed_issues(*(read_table(spark, data_dir, t) for t in ("order_header", "order_detail", "location_dim")))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items that sell together, over the whole order history."""
    return orders.items_bought_together(read_table(spark, data_dir, "order_detail"), read_table(spark, data_dir, "menu_item_dim"))


def orders_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 100, as_of=None, **params
) -> DataFrame:
    """Write the recent-orders report to ``orders_YYYYMMDD.csv`` and read it back."""
    output_dir = output_dir or run_folder(spark, "orders-csv-export")
    path = export_csv(recent_orders(spark, data_dir, n=n, as_of=as_of, **params), output_dir, as_of)
    return read_csv(spark, path, RECENT_ORDERS_SCHEMA)


def sales_dashboard_run(
    spark: SparkSession,
    data_dir: str,
    period: str = sales.DEFAULT_PERIOD,
    as_of: datetime | str | None = None,
    city: str | None = None,
    country: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """One dashboard page run: every report for one period and location, written as Parquet.

    The filtered base rows are shared by all reports, so they are persisted
    (memory, spilling to disk) for the run; a lost executor's blocks are
    recomputed from the lineage. Returns a manifest: report name and rows written.
    """
    output_dir = output_dir or run_folder(spark, "sales-dashboard")
    base = _base(spark, data_dir, period, as_of, city, country).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Location options ignore the location filter; without one they share the persisted base.
        unfiltered = base if city is None and country is None else _base(spark, data_dir, period, as_of)
        by_country = sales.revenue_by_country(base)
        by_channel = sales.orders_by_channel(base)
        reports = {
            "location_options": sales.location_options(unfiltered),
            "sales_kpis": sales.sales_kpis(base),
            "daily_revenue": sales.daily_revenue(base),
            "top_menu_items": sales.top_menu_items(
                base, read_table(spark, data_dir, "order_detail"), read_table(spark, data_dir, "menu_item_dim")
            ),
            "revenue_by_country": by_country,
            "country_revenue_share": sales.country_revenue_share(by_country),
            "top_cities": sales.top_cities(base),
            "orders_by_hour": sales.orders_by_hour(base),
            "orders_by_channel": by_channel,
            "channel_order_share": sales.channel_order_share(by_channel),
            "recent_orders": sales.recent_orders(base, read_table(spark, data_dir, "customer_dim")),
        }
        counts = []
        for name, report in reports.items():
            path = f"{output_dir}/{name}"
            report.write.mode("errorifexists").parquet(path)
            counts.append((name, spark.read.parquet(path).count()))
        csv_path = export_csv(spark.read.parquet(f"{output_dir}/recent_orders"), output_dir, as_of)
        counts.append(("orders_csv", read_csv(spark, csv_path, RECENT_ORDERS_SCHEMA).count()))
    finally:
        base.unpersist()
    return spark.createDataFrame(counts, "report string, rows bigint")


def store_sales_partials(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the daily partial results of all orders, one folder per day."""
    partials = sales_partials.daily_partials(_base(spark, data_dir, period="all"))
    partials.repartition("order_date").write.partitionBy("order_date").parquet(output_dir)


def sales_period_partials(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Headline figures of every period and location, from daily results that are stored first."""
    output_dir = output_dir or run_folder(spark, "sales-partials")
    store_sales_partials(spark, data_dir, output_dir)
    return sales_partials.period_figures(spark.read.schema(sales_partials.SCHEMA).parquet(output_dir), as_of)


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many loyalty members order again in the months after their first order, and what they spend."""
    return members.member_retention(read_table(spark, data_dir, "order_header"))


def named_table_kpis(spark: SparkSession, data_dir: str, schema: str = "wharf_sales", **params) -> DataFrame:
    """Headline figures read by table name, after the folder's sales tables were given names in a schema."""
    return sales_kpis(spark, name_tables(spark, data_dir, SALES_TABLES, schema), **params)
