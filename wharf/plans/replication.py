"""Ready-to-run access, replication and sharing jobs over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.operators import access, governance, replication
from wharf.plans.governance import DEFAULT_SALES_ROLE
from wharf.session import run_folder
from wharf.sources.tables import ACCOUNT_OBJECT_COLUMNS, read_table


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_objects", ACCOUNT_OBJECT_COLUMNS)


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.role_closure(access.role_edges(_objects(spark, data_dir)))


def user_effective_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = _objects(spark, data_dir)
    return access.user_effective_roles(access.user_direct_roles(objects), access.role_closure(access.role_edges(objects)))


def replication_group_members(spark: SparkSession, data_dir: str, group: str = replication.DEFAULT_GROUP) -> DataFrame:
    return replication.replication_group_members(_objects(spark, data_dir), group)


def dangling_references(spark: SparkSession, data_dir: str, group: str = replication.DEFAULT_GROUP) -> DataFrame:
    return replication.dangling_references(_objects(spark, data_dir), group)


def governed_share_publish(
    spark: SparkSession, data_dir: str, role: str = DEFAULT_SALES_ROLE, share_dir: str | None = None
) -> DataFrame:
    """Publish customer (row-filtered for ``role``), lineitem and nation; returns the manifest."""
    share_dir = share_dir or run_folder(spark, "share")
    customers = governance.segment_row_filter(
        read_table(spark, data_dir, "customer"), role, governance.segment_mapping(spark)
    )
    tables = {
        "customer": customers,
        "lineitem": read_table(spark, data_dir, "lineitem"),
        "nation": read_table(spark, data_dir, "nation"),
    }
    return replication.publish_share(spark, tables, share_dir)


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who may do what with which object: grants expanded over containers and inherited roles."""
    objects = _objects(spark, data_dir)
    closure = access.role_closure(access.role_edges(objects))
    return access.effective_privileges(read_table(spark, data_dir, "grants"), objects, closure)


def protected_table_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who can read tables and views guarded by a masking or row policy."""
    objects = _objects(spark, data_dir)
    closure = access.role_closure(access.role_edges(objects))
    return access.protected_table_readers(
        objects,
        access.effective_privileges(read_table(spark, data_dir, "grants"), objects, closure),
        access.user_effective_roles(access.user_direct_roles(objects), closure),
    )


DRILL_TABLES = ("customer", "lineitem", "nation", "orders")


def failover_drill(spark: SparkSession, data_dir: str, as_of: str = "2001-08-03 12:00:00") -> DataFrame:
    """Rehearse failover and failback on copies of the sales tables."""
    return replication.failover_drill(spark, {name: read_table(spark, data_dir, name) for name in DRILL_TABLES}, as_of=as_of)


def replica_load_order(spark: SparkSession, data_dir: str, group: str = replication.DEFAULT_GROUP) -> DataFrame:
    """In which order the group's objects can be created on a replica."""
    return replication.load_order(_objects(spark, data_dir), group)


def redundant_role_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role grants that can be revoked without anyone losing a role."""
    objects = _objects(spark, data_dir)
    return access.redundant_role_grants(objects, access.role_closure(access.role_edges(objects)))


def failover_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a failover to the standby copy would cost now: orders lost, reverted or brought back."""
    return replication.failover_data_loss(read_table(spark, data_dir, "order_header"), read_table(spark, data_dir, "order_header_replica"))
