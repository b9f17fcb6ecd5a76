"""Reading the warehouse tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a report needs, so the scan's ``ReadSchema``
stays narrow; filters written on the returned DataFrame reach the scan as
``PushedFilters``.

Tables and views of the catalogue are read by name: wherever a report takes a data
folder, ``schema:<name>`` stands for a schema that holds the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The sales star schema.
SALES_TABLES = (
    "order_header",
    "order_detail",
    "location_dim",
    "city_dim",
    "country_dim",
    "menu_item_dim",
    "customer_dim",
)

# Account usage histories and the account object listing.
ACCOUNT_TABLES = ("query_history", "copy_history", "metering_history", "account_objects")

# Columns of the account object listing, in listing order.
ACCOUNT_OBJECT_COLUMNS = (
    "object_id",
    "object_kind",
    "object_name",
    "container",
    "created_on",
    "deleted_on",
    "size",
    "auto_resume",
    "auto_suspend",
    "resource_monitor",
    "last_success_login",
    "stale",
    "granted_roles",
    "depends_on",
    "replication_group",
    "parameters",
)


SCHEMA_PREFIX = "schema:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir``, a folder or ``schema:<name>``, optionally projected to ``columns``."""
    if data_dir.startswith(SCHEMA_PREFIX):
        df = spark.table(f"{data_dir.removeprefix(SCHEMA_PREFIX)}.{name}")
    else:
        df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table of a folder, or None if there is no such folder."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
