"""Replication groups, replica refresh, failover and sharing.

Replica comparison treats tables as multisets of whole rows with NULL equal to
NULL. Rows are first dealt into buckets by content, and each side sums up its buckets'
checksums where the data lies. Only rows of buckets that differ are then compared one by
one: after a small change that is a small part of the table. For that, both sides are tagged and counted in one aggregation keyed on every
column: the map-side partial aggregate collapses repeated rows before the
shuffle, so a row value repeated across a third of the table costs one entry
per task, not one shuffle record per copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.operators.access import qualified_name, role_closure
from wharf.operators.tables import REDATE_AS_OF, insert_rows, redate_latest_orders
from wharf.session import run_folder, written

DEFAULT_GROUP = "RG_PRIMARY"

BUCKETS = 4096
"""Parts in which tables are compared by checksum."""

# Tables that may be published to the share.
SHARE_ALLOW_LIST = ("customer", "lineitem", "nation")


def replication_group_members(objects: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Listing rows of one replication group (exact text), deleted objects included."""
    return objects.where(F.col("replication_group") == F.lit(group)).select(
        "object_id", "object_kind", "object_name", "container", qualified_name().alias("qualified_name")
    )


def dangling_references(objects: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Members that depend on an object outside the group, which would break on the replica.

    ``referent_listed`` tells whether the missing object is in the listing at all.
    """
    members = replication_group_members(objects, group)
    member_names = members.select(F.col("qualified_name").alias("referent")).distinct()
    refs = (
        objects.where(F.col("replication_group") == F.lit(group))
        .select(
            "object_id",
            "object_kind",
            qualified_name().alias("referrer"),
            F.explode(F.array_distinct("depends_on")).alias("referent"),
        )
        .join(member_names, "referent", "left_anti")
    )
    listed = objects.select(qualified_name().alias("referent")).distinct().withColumn("referent_listed", F.lit(True))
    return refs.join(listed, "referent", "left").select(
        "object_id", "object_kind", "referrer", "referent",
        F.coalesce(F.col("referent_listed"), F.lit(False)).alias("referent_listed"),
    )


def load_order(objects: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """The step in which each member of a replication group can be created: (object_id, object_kind, qualified_name, load_step, cycle_id).

    Every member comes after all members it depends on. Members that depend on each other share a step and a
    ``cycle_id``, their lowest object_id. Steps are raised until each is above those it depends on; that takes as
    many rounds as the longest chain of dependencies.
    """
    members = replication_group_members(objects, group)
    names = members.select(F.col("object_id").alias("granted"), F.col("qualified_name").alias("name"))
    depends = objects.where(F.col("replication_group") == F.lit(group)).select(F.col("object_id").alias("role"), F.explode("depends_on").alias("name"))
    edges = written(depends.join(names, "name").select("role", "granted").distinct(), "dependencies")
    reached = role_closure(edges).select("role", F.col("inherited_role").alias("granted"))
    back = reached.select(F.col("granted").alias("role"), F.col("role").alias("granted"))
    in_cycle = reached.join(back, ["role", "granted"], "left_semi").unionByName(edges.where("role = granted"))
    cycles = in_cycle.groupBy(F.col("role").alias("object_id")).agg(F.min(F.least("role", "granted")).alias("cycle_id"))
    units = written(
        members.select("object_id").join(cycles, "object_id", "left").select("object_id", "cycle_id", F.coalesce("cycle_id", "object_id").alias("unit")),
        "load-units",
    )
    of = {end: units.select(F.col("object_id").alias(end), F.col("unit").alias(unit)) for end, unit in (("role", "unit"), ("granted", "needs"))}
    needs = written(edges.join(of["role"], "role").join(of["granted"], "granted").where("unit <> needs").select("unit", "needs").distinct(), "load-needs")
    steps, total = needs.select("unit").distinct().withColumn("load_step", F.lit(2)), None
    while True:
        steps = written(steps, "load-steps")
        before, total = total, steps.agg(F.sum("load_step")).first()[0]
        if total == before:
            break
        below = needs.join(steps.withColumnRenamed("unit", "needs"), "needs", "left")
        steps = below.groupBy("unit").agg((F.max(F.coalesce("load_step", F.lit(1))) + 1).alias("load_step"))
    placed = units.join(steps, "unit", "left").select("object_id", F.coalesce("load_step", F.lit(1)).cast("int").alias("load_step"), "cycle_id")
    return members.select("object_id", "object_kind", "qualified_name").join(placed, "object_id")


def multiset_counts(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Per distinct row value: copies in the primary (``_a``) and in the replica (``_b``)."""
    cols = primary.columns
    tagged = primary.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        replica.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    return tagged.groupBy(*cols).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))


def failover_data_loss(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Per order_date and change: the orders a failover to the replica would change, and by how much revenue.

    An order is ``lost`` if only the primary has it, ``returning`` if only the replica has it, and ``reverted`` if
    their rows differ. Its date is that of its first row on the primary, or on the replica where it returns.
    """
    held, stale = F.col("_a") > 0, F.col("_b") > 0
    orders = multiset_counts(primary, replica).groupBy("order_id").agg(
        F.bool_or(held).alias("in_primary"),
        F.bool_or(stale).alias("in_replica"),
        F.min(F.when(held, F.col("order_ts"))).alias("primary_ts"),
        F.min(F.when(stale, F.col("order_ts"))).alias("replica_ts"),
        F.bool_or(F.col("_a") != F.col("_b")).alias("differs"),
        F.coalesce(F.sum(F.col("order_total") * (F.col("_b") - F.col("_a"))), F.lit(0)).alias("revenue_change"),
    )
    change = F.when(~F.col("in_replica"), "lost").when(~F.col("in_primary"), "returning").otherwise("reverted")
    first = F.when(F.col("in_primary"), F.col("primary_ts")).otherwise(F.col("replica_ts"))
    return (
        orders.where("differs")
        .groupBy(F.to_date(first).alias("order_date"), change.alias("change"))
        .agg(F.count("*").alias("order_count"), F.sum("revenue_change").cast("decimal(38,2)").alias("revenue_change"))
    )


def replica_diff_rows(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Row values held a different number of times, with the side holding extra copies."""
    counts = multiset_counts(primary, replica).where(F.col("_a") != F.col("_b"))
    return counts.select(
        *primary.columns,
        F.when(F.col("_a") > F.col("_b"), F.lit("primary_only")).otherwise(F.lit("replica_only")).alias("side"),
        F.abs(F.col("_a") - F.col("_b")).cast("bigint").alias("copies"),
    )


def _row_hash(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of the whole row. Spark's hash passes over NULLs, so which columns are NULL is hashed as well."""
    nested = (T.ArrayType, T.StructType)
    values = [F.to_json(f.name, {"ignoreNullFields": "false"}) if isinstance(f.dataType, nested) else F.col(f.name) for f in df.schema.fields]
    return F.xxhash64(F.lit(seed), *values, *(F.col(c).isNull() for c in df.columns))


def bucket_checksums(df: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n, low, high): rows per bucket and sums of both halves of their hashes, whatever the order of the rows."""
    hashed = df.select(F.pmod(_row_hash(df, 0), F.lit(buckets)).cast("int").alias("bucket"), _row_hash(df, 1).alias("hash"))
    low = F.col("hash").bitwiseAND(0xFFFFFFFF)
    return hashed.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(low).alias("low"), F.sum(F.shiftright("hash", 32)).alias("high"))


def differing_buckets(primary: DataFrame, replica: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """The buckets whose rows differ; at most ``buckets`` numbers."""
    both = bucket_checksums(primary, buckets).unionByName(bucket_checksums(replica, buckets))
    same = both.groupBy("bucket", "n", "low", "high").count().where("count = 1")
    return sorted(row["bucket"] for row in same.select("bucket").distinct().collect())


def diff_totals(primary: DataFrame, replica: DataFrame, buckets: int = BUCKETS) -> tuple[int, int]:
    """(rows_added, rows_removed) to turn the replica into the primary."""
    replica = replica.select(*primary.columns)
    differing = differing_buckets(primary, replica, buckets)
    if not differing:
        return 0, 0
    sides = [df.where(F.pmod(_row_hash(df, 0), F.lit(buckets)).isin(differing)) for df in (primary, replica)]
    row = multiset_counts(*sides).agg(
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), F.lit(0)).alias("removed"),
    ).first()
    return int(row["added"]), int(row["removed"])


def refresh_tables(primary: Mapping[str, DataFrame], replica: Mapping[str, str]) -> dict[str, tuple[int, int]]:
    """Make each named replica table hold exactly the primary's rows; rows added and removed per table.

    Missing tables are created, and only tables that differ are rewritten. Failback is
    the same call with the sides swapped.
    """
    report = {}
    for name, df in primary.items():
        spark, table = df.sparkSession, replica[name]
        if not spark.catalog.tableExists(table):
            df.write.option("path", f"{run_folder(spark, 'replica')}/{name}").saveAsTable(table)
            report[name] = spark.table(table).count(), 0
            continue
        report[name] = diff_totals(df, spark.table(table))
        if any(report[name]):
            insert_rows(df, table, overwrite=True)
    return report


def refresh_replica(spark: SparkSession, primary: Mapping[str, DataFrame], replica: Mapping[str, str]) -> DataFrame:
    """Refresh the replica tables; (table_name, rows_added, rows_removed). A second run reports zeros."""
    found = refresh_tables(primary, replica)
    return spark.createDataFrame([(n, *counts) for n, counts in found.items()], "table_name string, rows_added bigint, rows_removed bigint")


def failover_drill(
    spark: SparkSession, tables: Mapping[str, DataFrame], changed: str = "orders", as_of: datetime | str | None = REDATE_AS_OF
) -> DataFrame:
    """Rehearse a failover on copies of the tables: (phase, table_name, rows_added, rows_removed, in_sync).

    ``replicate`` fills an empty standby from the primary. ``failover`` promotes the standby and re-dates
    the latest rows of the table ``changed`` on it. ``failback`` makes the old primary equal to the promoted side, and
    ``verify`` compares both once more. Counts tell how the table written in a phase changed in it.
    The copies are named tables with a suffix of their own, in the shared checkpoint folder.
    """
    suffix = run_folder(spark, "drill").rsplit("-", 1)[-1]
    primary, standby = ({name: f"{side}_{name}_{suffix}" for name in tables} for side in ("primary", "standby"))
    refresh_tables(tables, primary)
    report = []

    def rows(side: Mapping[str, str]) -> dict[str, DataFrame]:
        return {name: spark.table(table) for name, table in side.items()}

    def note(phase: str, changes: Mapping[str, tuple[int, int]]) -> None:
        """Add a phase to the report, with what a fresh comparison of both sides says about each table."""
        ours, theirs = rows(primary), rows(standby)
        report.extend((phase, n, *changes[n], not differing_buckets(ours[n], theirs[n])) for n in tables)

    note("replicate", refresh_tables(rows(primary), standby))
    redate_latest_orders(spark, standby[changed], as_of)
    # Until now the standby held what the primary still holds.
    note("failover", {n: diff_totals(df, spark.table(primary[n])) for n, df in rows(standby).items()})
    note("failback", refresh_tables(rows(standby), primary))
    note("verify", {n: diff_totals(df, spark.table(standby[n])) for n, df in rows(primary).items()})
    return spark.createDataFrame(report, "phase string, table_name string, rows_added bigint, rows_removed bigint, in_sync boolean")


def publish_share(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    share_dir: str,
    allow_list: Iterable[str] = SHARE_ALLOW_LIST,
) -> DataFrame:
    """Write the allow-listed tables to the share folder; returns (table_name, row_count) written.

    Tables must already carry the consumer's row policies. Every publish takes a
    share folder of its own and fails if a table is already there, so consumers
    never see rows that an earlier, wider policy let through.
    """
    allowed = set(allow_list)
    manifest = []
    for name, df in tables.items():
        if name not in allowed:
            continue
        path = f"{share_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        manifest.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, "table_name string, row_count bigint")
