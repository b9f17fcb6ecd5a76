"""Sales reports over the food-truck star schema.

Every report starts from the same *base rows*: order headers joined to their
location, the location's city and the location's country (inner joins, so an
order whose location, city or country is unknown drops out), restricted to a
period and optionally to one city and country.

Plan shape, chosen for a very large order fact and small dimensions:

* The three dimensions are flattened into one location geography first
  (450 x 70 x 14 rows here) and joined to the fact once; the planner
  broadcasts it by its measured size.
* The period cutoff is a folded ``timestamp_ntz`` literal on ``order_ts``, so
  it reaches the Parquet scan as a pushed filter.
* Aggregations are partial-then-final ``HashAggregate``; the busy location and
  the hot menu item are absorbed by the map-side partial aggregate instead of
  landing in one reducer.
* Distinct order counts go through Spark's two-phase distinct aggregation keyed
  on (group, order_id), which spreads a hot group over many reducers.

Money sums are exact decimals rounded half up to 2 places; "orders" always
means distinct non-NULL ``order_id``; repeated rows are kept.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.money import MONEY, money_mean, money_sum
from wharf.functions.time import DEFAULT_AS_OF, add_months, at_or_after, midnight, parse_as_of

# Period choices of the dashboard and how far back each reaches from midnight of as_of.
PERIODS = ("7d", "30d", "90d", "1y", "all")
DEFAULT_PERIOD = "30d"

BASE_COLUMNS = (
    "order_id",
    "order_ts",
    "location_id",
    "truck_id",
    "customer_id",
    "order_channel",
    "order_total",
    "city_id",
    "city",
    "country_id",
    "country",
)


def period_start(period: str = DEFAULT_PERIOD, as_of: datetime | str | None = None) -> datetime | None:
    """First included instant of a period: midnight of as_of's date minus the period; None for all."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    start = midnight(parse_as_of(as_of, DEFAULT_AS_OF))
    if period == "all":
        return None
    if period == "1y":
        return add_months(start, -12)
    return start - timedelta(days=int(period[:-1]))


def location_geography(location: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """One row per location with its city and country names (inner joins on the location's own ids)."""
    geo = (
        location.select("location_id", "city_id", "country_id")
        .join(city.select("city_id", "city"), "city_id")
        .join(country.select("country_id", "country"), "country_id")
    )
    return geo.select("location_id", "city_id", "city", "country_id", "country")


def filter_period(header: DataFrame, period: str = DEFAULT_PERIOD, as_of: datetime | str | None = None) -> DataFrame:
    """Keep orders at or after the period start; no upper bound."""
    start = period_start(period, as_of)
    return header if start is None else header.where(at_or_after("order_ts", start))


def filter_location(base: DataFrame, city: str | None = None, country: str | None = None) -> DataFrame:
    """Optional exact-text filter on city and country; a name that is not given does not restrict."""
    for column, name in (("city", city), ("country", country)):
        if name is not None:
            base = base.where(F.col(column) == F.lit(name))
    return base


def enrich_orders(header: DataFrame, geography: DataFrame) -> DataFrame:
    """Join order headers to the location geography; unmatched orders drop out."""
    orders = header.select(
        "order_id", "order_ts", "location_id", "truck_id", "customer_id", "order_channel", "order_total"
    )
    return orders.join(geography, "location_id").select(*BASE_COLUMNS)


def base_rows(
    header: DataFrame,
    location: DataFrame,
    city: DataFrame,
    country: DataFrame,
    period: str = DEFAULT_PERIOD,
    as_of: datetime | str | None = None,
    city_name: str | None = None,
    country_name: str | None = None,
) -> DataFrame:
    """The filtered order fact every sales report starts from."""
    geo = location_geography(location, city, country)
    enriched = enrich_orders(filter_period(header, period, as_of), geo)
    return filter_location(enriched, city_name, country_name)


def _label(a: str, b: str):
    # concat propagates NULL, so a missing part gives a NULL label.
    return F.concat(F.col(a), F.lit(", "), F.col(b))


def location_options(base: DataFrame) -> DataFrame:
    """Distinct (city, country) pairs with a ``"city, country"`` label, by country then city."""
    return (
        base.select("city", "country")
        .distinct()
        .withColumn("label", _label("city", "country"))
        .orderBy(F.asc_nulls_first("country"), F.asc_nulls_first("city"))
    )


def sales_kpis(base: DataFrame) -> DataFrame:
    """One row of headline figures; exact distinct counts."""
    return base.agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("order_total").alias("total_revenue"),
        money_mean("order_total").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("location_id").alias("active_locations"),
        F.count_distinct("truck_id").alias("active_trucks"),
    )


# Size of the HyperLogLog sketches (log2 of the register count). 2^16 registers
# give a relative standard error of about 0.4 %, so a 2 % error budget is five
# standard errors; small counts are kept exactly by the sketch's sparse mode.
# A sketch is one binary aggregation buffer of at most 64 KiB per group.
HLL_LG_K = 16


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Approximate count of distinct non-NULL values from a mergeable HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_sales_kpis(base: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Headline figures with sketch-based distinct counts: one pass, no per-distinct row expansion.

    Exact distinct counts make Spark copy every row once per distinct column
    (``Expand``) and shuffle on (column, value); the sketches instead merge
    fixed-size partial states, so the shuffle carries one sketch per task.
    """
    return base.agg(
        approx_distinct("order_id", lg_k).alias("total_orders"),
        money_sum("order_total").alias("total_revenue"),
        money_mean("order_total").alias("avg_order_value"),
        approx_distinct("customer_id", lg_k).alias("unique_customers"),
        approx_distinct("location_id", lg_k).alias("active_locations"),
        approx_distinct("truck_id", lg_k).alias("active_trucks"),
    )


def approx_daily_unique_customers(header: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct loyalty customers per order date over the whole history."""
    return (
        header.select(F.to_date("order_ts").alias("order_date"), "customer_id")
        .groupBy("order_date")
        .agg(approx_distinct("customer_id", lg_k).alias("unique_customers"))
        .orderBy("order_date")
    )


def daily_revenue(base: DataFrame) -> DataFrame:
    """Revenue and orders per calendar day, oldest first; empty days are absent."""
    return (
        base.groupBy(F.to_date("order_ts").alias("order_date"))
        .agg(money_sum("order_total").alias("daily_revenue"), F.count_distinct("order_id").alias("daily_orders"))
        .orderBy("order_date")
    )


def top_menu_items(base: DataFrame, detail: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` menu item names with the highest line revenue.

    Each order line pairs with every base row of its order, so repeated header
    rows multiply the line. Instead of materialising those pairs, the base rows
    are first counted per order (a partial aggregate, partitioned on
    ``order_id``), and each line is weighted by that count. Only the line table
    shuffles for the fact-to-fact join; the menu items are a bounded broadcast.
    """
    per_order = base.groupBy("order_id").agg(F.count(F.lit(1)).alias("header_rows"))
    lines = detail.select("order_id", "menu_item_id", "quantity", "total_revenue_usd").join(per_order, "order_id")
    named = lines.join(items.select("menu_item_id", "menu_item_name"), "menu_item_id")
    weighted = named.select(
        "menu_item_name",
        (F.col("total_revenue_usd") * F.col("header_rows")).alias("revenue"),
        (F.col("quantity") * F.col("header_rows")).alias("quantity"),
    )
    return (
        weighted.groupBy("menu_item_name")
        .agg(money_sum("revenue").alias("total_revenue"), F.sum("quantity").alias("total_quantity"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("menu_item_name"))
        .limit(n)
    )


def revenue_by_country(base: DataFrame) -> DataFrame:
    """Revenue and orders per country, highest revenue first."""
    return (
        base.groupBy("country")
        .agg(money_sum("order_total").alias("total_revenue"), F.count_distinct("order_id").alias("total_orders"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("country"))
    )


def top_cities(base: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (city, country) pairs with the highest revenue, with a display label."""
    return (
        base.groupBy("city", "country")
        .agg(money_sum("order_total").alias("total_revenue"), F.count_distinct("order_id").alias("total_orders"))
        .withColumn("location", _label("city", "country"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("country"), F.asc_nulls_first("city"))
        .limit(n)
    )


def orders_by_hour(base: DataFrame) -> DataFrame:
    """Orders and average order value per hour of day; hours without orders are absent."""
    return (
        base.groupBy(F.hour("order_ts").alias("hour_of_day"))
        .agg(F.count_distinct("order_id").alias("order_count"), money_mean("order_total").alias("avg_order_value"))
        .orderBy("hour_of_day")
    )


def orders_by_channel(base: DataFrame) -> DataFrame:
    """Orders and revenue per channel; NULL channels count as ``Unknown``."""
    return (
        base.groupBy(F.coalesce(F.col("order_channel"), F.lit("Unknown")).alias("channel"))
        .agg(F.count_distinct("order_id").alias("order_count"), money_sum("order_total").alias("total_revenue"))
        .orderBy(F.desc("order_count"), F.asc_nulls_first("channel"))
    )


def recent_orders(base: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest base rows with the customer's name (NULL if unknown or incomplete).

    ``TakeOrderedAndProject`` keeps a bounded heap per task instead of sorting
    the fact. The ``n`` customer ids are then broadcast to the customer table,
    so it is filtered where it lies and never shuffled. All columns break ties,
    so both uses of the newest rows see the same ones.
    """
    newest = base.select("order_id", "order_ts", "city", "country", "order_channel", "order_total", "customer_id")
    ties = ("customer_id", "order_total", "order_channel", "city", "country")
    newest = newest.orderBy(F.desc("order_ts"), F.asc("order_id"), *ties).limit(n)
    buyers = customers.join(F.broadcast(newest.select("customer_id")), "customer_id", "left_semi")
    names = buyers.select(
        "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name")
    )
    return (
        newest.join(F.broadcast(names), "customer_id", "left")
        .select("order_id", "order_ts", "city", "country", "order_channel", "order_total", "customer_name")
        .orderBy(F.desc("order_ts"), F.asc("order_id"))
    )


def share_of_total(df: DataFrame, value: str, share: str = "share") -> DataFrame:
    """Add each row's fraction of the column total (NULL when the total is 0 or NULL).

    Runs on already aggregated report rows (one per country or channel), so the
    global window sees a handful of rows.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(share, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def country_revenue_share(by_country: DataFrame) -> DataFrame:
    return share_of_total(by_country.select("country", "total_revenue"), "total_revenue").orderBy(
        F.desc_nulls_first("total_revenue"), F.asc_nulls_first("country")
    )


def channel_order_share(by_channel: DataFrame) -> DataFrame:
    return share_of_total(by_channel.select("channel", "order_count"), "order_count").orderBy(
        F.desc("order_count"), F.asc_nulls_first("channel")
    )


__all__ = [
    "MONEY",
    "PERIODS",
    "approx_daily_unique_customers",
    "approx_sales_kpis",
    "base_rows",
    "channel_order_share",
    "country_revenue_share",
    "daily_revenue",
    "enrich_orders",
    "filter_location",
    "filter_period",
    "location_geography",
    "location_options",
    "orders_by_channel",
    "orders_by_hour",
    "period_start",
    "recent_orders",
    "revenue_by_country",
    "sales_kpis",
    "share_of_total",
    "top_cities",
    "top_menu_items",
]
