"""Ready-to-run table maintenance jobs over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.operators import tables
from wharf.session import run_folder
from wharf.sources.tables import read_table

# Source tables of the demo snapshot copy.
SNAPSHOT_TABLES = ("customer", "lineitem", "nation", "orders", "part", "region", "supplier")


def table_snapshot_copy(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Copy the seven source tables whole into ``target_dir``, leaving existing targets untouched."""
    target_dir = target_dir or run_folder(spark, "snapshot")
    sources = {name: read_table(spark, data_dir, name) for name in SNAPSHOT_TABLES}
    return tables.snapshot_tables(spark, sources, target_dir)


def loyalty_member_table(spark: SparkSession, data_dir: str, table: str = "members", location: str | None = None) -> DataFrame:
    """Bring the named loyalty member table up to date with the customers; a new one is placed in ``location``."""
    location = location or run_folder(spark, "members")
    return tables.load_members(read_table(spark, data_dir, "customer_dim"), table, location)
