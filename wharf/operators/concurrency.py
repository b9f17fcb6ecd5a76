"""How many statements run at the same time on each warehouse.

Every run adds one at its start and takes one away at its end. Runs are split
at midnight, so each day stands alone. The changes are first summed per
instant, then per hour; running totals over a day's 24 hours give the level each
hour begins with, and the instants of an hour are gone through on that level. So
even a warehouse with most of the statements is sorted an hour at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_runs(queries: DataFrame) -> DataFrame:
    """(warehouse_name, usage_date, started, ended): each statement's running time on each date it touches.

    A statement without an end runs for its elapsed time. Copies of a row count once.
    """
    elapsed = F.make_dt_interval(secs=(F.col("total_elapsed_time").cast("decimal(20,0)") / 1000).cast("decimal(18,6)"))
    runs = (
        queries.where("warehouse_name is not null")
        .select("query_id", "warehouse_name", "start_time", F.coalesce("end_time", F.col("start_time") + elapsed).alias("end_time"))
        .dropDuplicates(["query_id"])
        .where("end_time > start_time")
    )
    last = F.to_date(F.col("end_time") - F.expr("interval 1 microsecond"))
    runs = runs.withColumn("usage_date", F.explode(F.sequence(F.to_date("start_time"), last)))
    midnight = F.col("usage_date").cast("timestamp_ntz")
    return runs.select(
        "warehouse_name",
        "usage_date",
        F.greatest("start_time", midnight).alias("started"),
        F.least("end_time", midnight + F.expr("interval 1 day")).alias("ended"),
    )


def peak_concurrency(queries: DataFrame) -> DataFrame:
    """(warehouse_name, usage_date, peak_queries, peak_time): the most statements running at once, and the first instant with that many."""
    changes = F.array(
        F.struct(F.col("started").alias("instant"), F.lit(1).alias("change")), F.struct(F.col("ended").alias("instant"), F.lit(-1).alias("change"))
    )
    day = ["warehouse_name", "usage_date"]
    # What ends at midnight needs no change: the next day starts anew.
    instants = (
        daily_runs(queries)
        .select(*day, F.inline(changes))
        .where(F.to_date("instant") == F.col("usage_date"))
        .groupBy(*day, F.hour("instant").alias("hour"), "instant")
        .agg(F.sum("change").alias("change"))
    )
    before = Window.partitionBy(*day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy(*day, "hour").agg(F.sum("change").alias("change"))
    hours = hours.select(*day, "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy(*day, "hour").orderBy("instant"))
    levels = instants.withColumn("level", so_far).join(hours, [*day, "hour"])
    peak = F.min(F.struct((-F.col("level") - F.col("carried")).alias("queries"), "instant"))
    return levels.groupBy(*day).agg(peak.alias("peak")).select(
        *day, (-F.col("peak.queries")).cast("long").alias("peak_queries"), F.col("peak.instant").alias("peak_time")
    )
