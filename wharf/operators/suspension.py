"""What other auto-suspend timeouts would do to each warehouse.

A warehouse stays on between two runs if the pause between them is no longer
than its timeout, so its pauses answer every timeout at once. Runs are split at
full hours and each hour's pauses are found on their own. The pauses between hours
need one row per hour only. So even a warehouse with most of the statements is
sorted an hour at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.operators.concurrency import daily_runs

TIMEOUTS = (180, 300, 600, 3600)
"""Seconds a warehouse waits for the next statement before it suspends."""

HOUR = ["warehouse_name", "usage_date", "hour"]


def hourly_runs(queries: DataFrame) -> DataFrame:
    """(warehouse_name, usage_date, hour, started, ended): each statement's running time in each hour it touches."""
    runs = daily_runs(queries)
    last = F.hour(F.col("ended") - F.expr("interval 1 microsecond"))
    runs = runs.withColumn("hour", F.explode(F.sequence(F.hour("started"), last)))
    begin = F.col("usage_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return runs.select(*HOUR, F.greatest("started", begin).alias("started"), F.least("ended", begin + F.expr("interval 1 hour")).alias("ended"))


def _pause(since: Column, until: Column) -> Column:
    """The seconds from since to until; 0 if there is no earlier run or it is still going on."""
    return F.greatest((until - since).cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))


def auto_suspend_simulation(queries: DataFrame, timeouts: Sequence[int] = TIMEOUTS) -> DataFrame:
    """Per warehouse and timeout in seconds: running_seconds, idle_seconds and resumes.

    The warehouse runs from the start of each statement until the timeout after its end; idle is the part of it
    without any statement. Every stretch in which it runs begins with a resume, also the first.
    """
    pause = F.col("pause")
    timeouts = sorted(set(timeouts))
    totals = {"paused": F.sum(pause)}
    for t in timeouts:
        totals[f"waited_{t}"] = F.sum(F.least(pause, F.lit(t).cast("decimal(38,6)")))
        totals[f"stops_{t}"] = F.count_if(pause > t)
    ends_before = F.max("ended").over(Window.partitionBy(*HOUR).orderBy("started").rowsBetween(Window.unboundedPreceding, -1))
    hours = (
        hourly_runs(queries)
        .withColumn("pause", _pause(ends_before, F.col("started")))
        .groupBy(*HOUR)
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), *[total.alias(name) for name, total in totals.items()])
    )
    hour_before = F.lag("ended").over(Window.partitionBy("warehouse_name").orderBy("usage_date", "hour"))
    warehouses = (
        hours.withColumn("pause", _pause(hour_before, F.col("started")))
        .groupBy("warehouse_name")
        .agg(
            (F.max("ended") - F.min("started")).cast("decimal(38,6)").alias("span"),
            *[(F.sum(name) + total).alias(name) for name, total in totals.items()],
        )
    )
    answers = [
        F.struct(
            F.lit(t).alias("timeout_sec"),
            (F.col("span") - F.col("paused") + F.col(f"waited_{t}") + t).cast("decimal(38,6)").alias("running_seconds"),
            (F.col(f"waited_{t}") + t).cast("decimal(38,6)").alias("idle_seconds"),
            (F.col(f"stops_{t}") + 1).alias("resumes"),
        )
        for t in timeouts
    ]
    return warehouses.select("warehouse_name", F.inline(F.array(*answers)))
