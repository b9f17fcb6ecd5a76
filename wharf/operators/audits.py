"""Account hygiene audits over the account object listing and usage histories.

The listing (``account_objects``) holds one row per warehouse, user, role,
stream, task and other object; fields that do not apply to a kind are NULL.
The histories (``query_history``, ``metering_history``) grow with usage and are
the large inputs: every audit that touches them filters first, on folded
timestamp literals that reach the Parquet scan, and reduces them to distinct
names with a partial aggregate before any join, so a service account that runs
a tenth of all queries collapses to one row per task before the shuffle.

``M`` below is ``as_of`` minus one calendar month, keeping the time of day.
The comparison each audit uses at the cutoff differs and is kept as documented.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.time import (
    after,
    at_or_after,
    before,
    date_at_or_after,
    month_before,
    parse_as_of,
)

TIMEOUT_KEY = "STATEMENT_TIMEOUT_IN_SECONDS"


def objects_of_kind(objects: DataFrame, kind: str) -> DataFrame:
    return objects.where(F.col("object_kind") == F.lit(kind))


def _warehouse_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("object_name").alias("warehouse_name"), F.col("size").alias("warehouse_size"))


def warehouses_without_auto_resume(objects: DataFrame) -> DataFrame:
    """Warehouses whose auto_resume is exactly the text ``false`` (``FALSE`` and NULL do not match)."""
    return _warehouse_columns(objects_of_kind(objects, "WAREHOUSE").where(F.col("auto_resume") == F.lit("false")))


def warehouses_without_auto_suspend(objects: DataFrame) -> DataFrame:
    """Warehouses that never suspend: auto_suspend NULL or 0."""
    wh = objects_of_kind(objects, "WAREHOUSE").where(F.coalesce(F.col("auto_suspend"), F.lit(0)) == 0)
    return _warehouse_columns(wh)


def warehouse_suspend_timeouts(objects: DataFrame, min_seconds: int | None = None) -> DataFrame:
    """Every warehouse's auto-suspend in seconds and whole minutes (half up), longest first."""
    wh = objects_of_kind(objects, "WAREHOUSE")
    if min_seconds is not None:
        wh = wh.where(F.col("auto_suspend") > F.lit(min_seconds))
    minutes = F.round(F.col("auto_suspend").cast("decimal(20,0)") / F.lit(60), 0).cast("bigint")
    return wh.select(
        F.col("object_name").alias("warehouse_name"),
        F.col("size").alias("warehouse_size"),
        F.col("auto_suspend").alias("auto_suspend_sec"),
        minutes.alias("auto_suspend_min"),
    ).orderBy(F.desc_nulls_first("auto_suspend_sec"), F.asc_nulls_first("warehouse_name"))


def warehouses_without_resource_monitor(objects: DataFrame) -> DataFrame:
    """Warehouses whose monitor is the four-letter text ``null`` (a real NULL does not match)."""
    wh = objects_of_kind(objects, "WAREHOUSE").where(F.col("resource_monitor") == F.lit("null"))
    return wh.select(
        F.col("object_name").alias("warehouse_name"),
        F.col("size").alias("warehouse_size"),
        F.col("resource_monitor").alias("resource_monitor_name"),
    )


def shared_warehouses(queries: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Warehouses used by more than one role in the last month, per (warehouse, role).

    Rows count when their start date, read as midnight, is at or after M. The
    window that counts roles per warehouse runs over the grouped rows only.
    """
    m = month_before(parse_as_of(as_of))
    grouped = (
        queries.where(date_at_or_after("start_time", m))
        .groupBy("warehouse_name", "role_name")
        .agg(
            (F.sum("execution_time").cast("double") / F.count("execution_time")).alias("average_execution_time"),
            F.count(F.lit(1)).alias("count_of_queries"),
        )
    )
    roles = F.count("role_name").over(Window.partitionBy("warehouse_name"))
    return (
        grouped.withColumn("roles_per_warehouse", roles)
        .where(F.col("roles_per_warehouse") > 1)
        .orderBy(
            F.desc("roles_per_warehouse"), F.asc_nulls_first("warehouse_name"), F.asc_nulls_first("role_name")
        )
    )


def idle_users(objects: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Undeleted users whose last login is before M; users who never logged in are not included."""
    m = month_before(parse_as_of(as_of))
    users = objects_of_kind(objects, "USER")
    return users.where(F.col("deleted_on").isNull() & before("last_success_login", m))


def never_logged_in_users(objects: DataFrame) -> DataFrame:
    """Users with no login at all, deleted ones included."""
    return objects_of_kind(objects, "USER").where(F.col("last_success_login").isNull())


def idle_roles(objects: DataFrame, queries: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Undeleted roles that ran no query after M (a role used only at M or earlier is idle)."""
    m = month_before(parse_as_of(as_of))
    active = (
        queries.where(after("start_time", m) & F.col("role_name").isNotNull())
        .select(F.col("role_name").alias("object_name"))
        .distinct()
    )
    roles = objects_of_kind(objects, "ROLE").where(F.col("deleted_on").isNull())
    return roles.join(active, "object_name", "left_anti").select(*objects.columns)


def idle_warehouses(objects: DataFrame, metering: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Warehouses with no warehouse-metering interval starting after M; never-metered ones included."""
    m = month_before(parse_as_of(as_of))
    metered = (
        metering.where((F.col("service_type") == F.lit("WAREHOUSE_METERING")) & after("start_time", m))
        .select(F.col("name").alias("object_name"))
        .distinct()
    )
    return objects_of_kind(objects, "WAREHOUSE").join(metered, "object_name", "left_anti").select(*objects.columns)


def stale_streams(objects: DataFrame) -> DataFrame:
    """Change streams flagged stale (NULL and false do not match)."""
    return objects_of_kind(objects, "STREAM").where(F.col("stale") == F.lit(True))


def object_parameters(objects: DataFrame) -> DataFrame:
    """One row per parameter entry: the entry splits at its first ``=`` into key and value."""
    entries = objects.select("object_id", "object_kind", "object_name", F.explode("parameters").alias("entry"))
    eq = F.instr(F.col("entry"), "=")
    return entries.select(
        "object_id",
        "object_kind",
        "object_name",
        F.when(eq > 0, F.expr("substring(entry, 1, instr(entry, '=') - 1)")).otherwise(F.col("entry")).alias("key"),
        F.when(eq > 0, F.expr("substring(entry, instr(entry, '=') + 1)")).alias("value"),
    )


def parameter_search(
    objects: DataFrame, object_kind: str = "ACCOUNT", object_name: str | None = None, pattern: str = "%TIMEOUT%"
) -> DataFrame:
    """One object's settings whose key matches a case-sensitive LIKE pattern.

    Without a name, the default kind ``ACCOUNT`` matches the account row itself.
    """
    rows = objects_of_kind(objects, object_kind)
    if object_name is not None:
        rows = rows.where(F.col("object_name") == F.lit(object_name))
    return object_parameters(rows).where(F.col("key").like(pattern))


def _timeouts(objects: DataFrame, kind: str, alias: str) -> DataFrame:
    params = object_parameters(objects_of_kind(objects, kind)).where(F.col("key") == F.lit(TIMEOUT_KEY))
    return params.groupBy("object_name").agg(F.min(F.col("value").try_cast("bigint")).alias(alias))


def effective_statement_timeouts(queries: DataFrame, objects: DataFrame) -> DataFrame:
    """The statement timeout that applies to each (user, warehouse) pair seen in the history.

    The lower of the user's and the warehouse's non-zero values wins; with
    neither, the account value applies. The pairs are reduced to distinct values
    with a partial aggregate before the (small) parameter lookups join them.
    """
    pairs = (
        queries.where(F.col("user_name").isNotNull() & F.col("warehouse_name").isNotNull())
        .select("user_name", "warehouse_name")
        .distinct()
    )
    users = _timeouts(objects, "USER", "user_timeout").withColumnRenamed("object_name", "user_name")
    warehouses = _timeouts(objects, "WAREHOUSE", "warehouse_timeout").withColumnRenamed(
        "object_name", "warehouse_name"
    )
    account = _timeouts(objects, "ACCOUNT", "account_timeout").agg(F.min("account_timeout")).scalar()
    joined = pairs.join(users, "user_name", "left").join(warehouses, "warehouse_name", "left")
    lowest = F.least(F.nullif(F.col("user_timeout"), F.lit(0)), F.nullif(F.col("warehouse_timeout"), F.lit(0)))
    return joined.select(
        "user_name",
        "warehouse_name",
        "user_timeout",
        "warehouse_timeout",
        F.coalesce(lowest, account).alias("effective_timeout_sec"),
    )


# The audit checks gathered into one findings table, by check name.
FINDING_CHECKS = (
    "no_auto_resume",
    "no_auto_suspend",
    "no_resource_monitor",
    "idle_user",
    "never_logged_in",
    "idle_role",
    "idle_warehouse",
    "stale_stream",
)


def account_audit_findings(
    objects: DataFrame, queries: DataFrame, metering: DataFrame, as_of: datetime | str | None = None
) -> DataFrame:
    """All findings of one audit run: (check, object_id, object_kind, object_name), one row per pair."""
    wh = objects_of_kind(objects, "WAREHOUSE")
    checks = {
        "no_auto_resume": wh.where(F.col("auto_resume") == F.lit("false")),
        "no_auto_suspend": wh.where(F.coalesce(F.col("auto_suspend"), F.lit(0)) == 0),
        "no_resource_monitor": wh.where(F.col("resource_monitor") == F.lit("null")),
        "idle_user": idle_users(objects, as_of),
        "never_logged_in": never_logged_in_users(objects),
        "idle_role": idle_roles(objects, queries, as_of),
        "idle_warehouse": idle_warehouses(objects, metering, as_of),
        "stale_stream": stale_streams(objects),
    }
    parts = [
        df.select(F.lit(name).alias("check"), "object_id", "object_kind", "object_name").distinct()
        for name, df in checks.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def failed_tasks(tasks: DataFrame, as_of: datetime | str | None = None, days: int = 7) -> DataFrame:
    """Task runs in state FAILED that started within ``days`` before as_of, newest first."""
    start = parse_as_of(as_of) - timedelta(days=days)
    return (
        tasks.where((F.col("state") == F.lit("FAILED")) & at_or_after("query_start_time", start))
        .orderBy(F.desc_nulls_first("query_start_time"), F.asc_nulls_first("run_id"))
    )


def long_running_tasks(tasks: DataFrame, as_of: datetime | str | None = None, days: int = 7) -> DataFrame:
    """Succeeded task runs of the last ``days`` with their duration in whole seconds, longest first.

    Both times are cut down to the second first, so the duration counts the second boundaries between them.
    """
    start = parse_as_of(as_of) - timedelta(days=days)
    seconds = F.timestamp_diff(
        "SECOND", F.date_trunc("second", "query_start_time"), F.date_trunc("second", "completed_time")
    )
    runs = tasks.where((F.col("state") == F.lit("SUCCEEDED")) & at_or_after("query_start_time", start))
    return runs.select(seconds.alias("duration_seconds"), *tasks.columns).orderBy(
        F.desc_nulls_first("duration_seconds"), F.asc_nulls_first("run_id")
    )


def task_failure_streaks(tasks: DataFrame) -> DataFrame:
    """Streaks of failed runs per task: first run, first and last failure, number of failures and when a run succeeded again.

    A success ends a streak; runs that neither failed nor succeeded change nothing. Copies of a run count once.
    The number of successes before a run tells which streak it belongs to, and a streak's success carries the same number.
    """
    task = ["database_name", "schema_name", "name"]
    runs = tasks.where("state in ('FAILED', 'SUCCEEDED')").select(*task, "run_id", "state", "scheduled_time").dropDuplicates(["run_id"])
    earlier = Window.partitionBy(*task).orderBy("scheduled_time", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    failed = F.col("state") == "FAILED"
    runs = runs.withColumn("streak", F.coalesce(F.count(F.when(~failed, 1)).over(earlier), F.lit(0)))
    failure = F.when(failed, F.struct("scheduled_time", "run_id"))
    return (
        runs.groupBy(*task, "streak")
        .agg(
            F.min(failure).alias("first"),
            F.max(F.when(failed, F.col("scheduled_time"))).alias("last_failure"),
            F.count(failure).alias("failed_runs"),
            F.max(F.when(~failed, F.col("scheduled_time"))).alias("recovered_at"),
        )
        .where("failed_runs > 0")
        .select(
            *task, F.col("first.run_id").alias("first_run_id"), F.col("first.scheduled_time").alias("first_failure"),
            "last_failure", "failed_runs", "recovered_at",
        )
    )
