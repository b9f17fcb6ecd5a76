"""Sales results per day, stored once, that answer any period exactly.

Sums add up over days, distinct counts do not: a customer seen on two days
counts once. So each day keeps, per location and kind of id, the set of ids
seen as bitmaps of 32,768 ids each. Merging days is a bitwise OR, and the bits
are counted only at the end. A period's figures then cost as much as its days have
different ids, not orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.money import MONEY, rounded_quotient
from wharf.functions.time import date_lit
from wharf.operators.sales import period_start

PERIODS = {"Last 7 Days": "7d", "Last 30 Days": "30d", "Last 90 Days": "90d", "Last Year": "1y", "All Time": "all"}

COUNTED = {"total_orders": "order_id", "unique_customers": "customer_id", "active_locations": "location_id", "active_trucks": "truck_id"}
"""Each distinct count of the headline figures, and the id it counts."""

SCHEMA = (
    "city string, country string, figure string, id_range long, ids binary, revenue decimal(28,2), n_totals long, order_date date"
)
"""Columns of the stored results; the date comes last because it names their folders."""


def daily_partials(base: DataFrame) -> DataFrame:
    """Partial results of the sales base rows, one row per day, city, country, count and range of ids.

    ``ids`` holds the ids seen, ``revenue`` and ``n_totals`` the sum and number of order totals.
    """
    ids = F.array(*(F.struct(F.lit(name).alias("figure"), F.col(c).cast("long").alias("id")) for name, c in COUNTED.items()))
    rows = base.select(F.to_date("order_ts").alias("order_date"), "city", "country", "order_total", F.inline(ids))
    total = F.when(F.col("figure") == "total_orders", F.col("order_total"))
    return rows.groupBy("order_date", "city", "country", "figure", F.bitmap_bucket_number("id").alias("id_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"), F.sum(total).alias("revenue"), F.count(total).alias("n_totals")
    )


def period_figures(partials: DataFrame, as_of: datetime | str | None = None, periods: dict[str, str] | None = None) -> DataFrame:
    """Headline figures per period: one row for all locations, with city and country NULL, and one per city and country.

    Rows without a city count only in the row for all locations, which is there for every period.
    """
    periods = PERIODS if periods is None else periods
    starts = {name: period_start(period, as_of) for name, period in periods.items()}
    reached = F.array(
        *(F.when(F.lit(True) if start is None else F.col("order_date") >= date_lit(start.date()), F.lit(name)) for name, start in starts.items())
    )
    place = F.array(
        F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("country")),
        F.when(F.col("city").isNotNull(), F.struct(F.lit(False).alias("overall"), "city", "country")),
    )
    rows = partials.select("figure", "id_range", "ids", "revenue", "n_totals", F.explode(F.array_compact(reached)).alias("period"), place.alias("places"))
    rows = rows.withColumn("place", F.explode(F.array_compact("places"))).drop("places")
    keys = ["period", "place"]
    merged = rows.groupBy(*keys, "figure", "id_range").agg(
        F.bitmap_count(F.bitmap_or_agg("ids")).alias("n"), F.sum("revenue").alias("revenue"), F.sum("n_totals").alias("n_totals")
    )
    figures = merged.groupBy(*keys).agg(
        *(F.sum(F.when(F.col("figure") == name, F.col("n"))).alias(name) for name in COUNTED),
        F.sum("revenue").alias("revenue"),
        F.sum("n_totals").alias("n_totals"),
    )
    names = partials.sparkSession.createDataFrame([(name,) for name in periods], "period string")
    count = {name: F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTED}
    return names.join(figures, "period", "left").select(
        "period",
        "place.city",
        "place.country",
        count["total_orders"],
        F.round("revenue", 2).cast(MONEY).alias("total_revenue"),
        rounded_quotient(F.col("revenue"), F.coalesce("n_totals", F.lit(0))).alias("avg_order_value"),
        count["unique_customers"],
        count["active_locations"],
        count["active_trucks"],
    )
