"""How long loyalty members keep ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def member_retention(header: DataFrame) -> DataFrame:
    """Per cohort_month and months_after: cohort_size, active_members, retention and revenue.

    A cohort is all members whose first order fell in that calendar month. Orders are first summed per member and
    month, so neither a busy member nor a large cohort is gathered in one place.
    """
    month = F.trunc(F.to_date("order_ts"), "month")
    months = header.where("customer_id is not null").groupBy("customer_id", month.alias("month")).agg(F.sum("order_total").alias("revenue"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    after = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", after.alias("months_after")).agg(
        F.count("*").alias("active_members"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    # Every member orders in the first month, so no later one has more of them.
    size = F.max("active_members").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_members", (F.col("active_members") / F.col("cohort_size")).alias("retention"), "revenue"
    )
