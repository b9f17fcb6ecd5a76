"""Table maintenance jobs: snapshot copies, a conditional update and schema migrations.

Tables that change are named ones, so that every reader finds the current rows by
name. Rows computed from a table are written beside it before they replace its own:
Spark cannot overwrite what it still reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.time import midnight, parse_as_of, ts_lit
from wharf.session import run_folder
from wharf.sources.tables import SCHEMA_PREFIX, read_if_there, table_path

# Clock of the demo-data re-date.
REDATE_AS_OF = datetime(2001, 8, 2, 12, 0, 0)

HIDDEN = "*********"
"""What redacting views show in place of a value."""


def snapshot_tables(spark: SparkSession, sources: Mapping[str, DataFrame], target_dir: str) -> DataFrame:
    """Copy whole tables to ``target_dir/<name>``, leaving targets that already exist untouched.

    Returns (table_name, created, row_count after the run).
    """
    report = []
    for name, df in sources.items():
        table_dir = f"{target_dir.rstrip('/')}/{name}"
        created = read_if_there(spark, table_dir) is None
        if created:
            df.write.mode("errorifexists").parquet(table_dir)
        report.append((name, created, spark.read.parquet(table_dir).count()))
    return spark.createDataFrame(report, "table_name string, created boolean, row_count bigint")


def update_where(df: DataFrame, condition, assignments: dict) -> DataFrame:
    """Rows matching ``condition`` get the new values; every other row is unchanged.

    ``assignments`` maps a column to a Column or literal; values keep the column's type.
    """
    return df.withColumns(
        {
            c: F.when(condition, v if hasattr(v, "cast") and not isinstance(v, str) else F.lit(v))
            .otherwise(F.col(c))
            .cast(df.schema[c].dataType)
            for c, v in assignments.items()
        }
    )


def replace_rows(rows: DataFrame, table: str) -> DataFrame:
    """Make a named table hold exactly these rows, which may come from the table itself; returns its new content."""
    spark = rows.sparkSession
    path = run_folder(spark, "new-rows")
    rows.write.parquet(path)
    insert_rows(spark.read.schema(rows.schema).parquet(path), table, overwrite=True)
    return spark.table(table)


def query_inventory(snapshot: DataFrame, where=None, columns=None) -> DataFrame:
    """Filter and project an object listing snapshot (the listing is a table, not a command)."""
    rows = snapshot if where is None else snapshot.where(where)
    return rows if columns is None else rows.select(*columns)


def redate_latest(df: DataFrame, column: str, as_of: datetime | str | None = REDATE_AS_OF) -> DataFrame:
    """Move every row on the column's maximum value to midnight of as_of's date minus one day.

    The maximum is taken over all rows before the change, as a scalar subquery
    that Spark evaluates once; rows with other or NULL values are unchanged.
    """
    target = midnight(parse_as_of(as_of, REDATE_AS_OF)) - timedelta(days=1)
    latest = df.agg(F.max(column)).scalar()
    return update_where(df, F.col(column) == latest, {column: ts_lit(target)})


def redate_latest_orders(spark: SparkSession, table: str, as_of: datetime | str | None = REDATE_AS_OF) -> DataFrame:
    """Re-date the latest orders of a named orders table in place; returns its new content."""
    return replace_rows(redate_latest(spark.table(table), "o_orderdate", as_of), table)


def create_table(spark: SparkSession, table: str, schema: str, location: str | None = None) -> None:
    """Create an empty Parquet table by name, unless there is one; without a location the catalogue places it."""
    place = "" if location is None else f" LOCATION '{location}'"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet{place}")


def add_column(spark: SparkSession, table: str, column: str, kind: str) -> None:
    """Add a column at the end, unless the table has it; rows already there read it as NULL."""
    if column not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {kind})")


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append rows by column name, or replace all rows: omitted columns are NULL and values are cast to the table's types."""
    spark = df.sparkSession
    schema = spark.table(table).schema
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    aligned.write.insertInto(table, overwrite=overwrite)


def create_view(
    spark: SparkSession, view: str, source: str, columns: Sequence[str] | None = None, hidden: Mapping[str, str] | None = None, where: str | None = None
) -> DataFrame:
    """Create or replace a view of a named table or view; returns its rows.

    It shows the given columns, or all the source has now, and a fixed text in place of each ``hidden`` one. ``where``
    is a condition in SQL that its rows meet.
    """
    hidden = hidden or {}
    shown = columns or spark.sql(f"SELECT * FROM {source}").columns
    names = {c: f"`{c.replace('`', '``')}`" for c in shown}
    texts = {c: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "' AS " for c, text in hidden.items()}
    condition = "" if where is None else f" WHERE {where}"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(texts.get(c, '') + name for c, name in names.items())} FROM {source}{condition}")
    return spark.table(view)


def name_tables(spark: SparkSession, data_dir: str, names: Iterable[str], schema: str) -> str:
    """Offer tables of a data folder by name, as views in a schema; returns what reports take in place of the folder."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in names:
        create_view(spark, f"{schema}.{name}", f"parquet.`{table_path(data_dir, name)}`")
    return SCHEMA_PREFIX + schema


def apply_employee_migrations(
    spark: SparkSession, seed_rows: DataFrame, location: str, table: str = "employee", view: str = "employee_vw"
) -> DataFrame:
    """Create the employee table, insert seed rows, add ``created_at`` and define the redacting view.

    ``seed_rows`` carries ``id, name, dob, ssn, department`` (dates may be text).
    Returns the view's rows; rows inserted before the column was added read
    ``created_at`` as NULL in the table and the view never shows it. Every step
    is left out where it was done before, so a second run changes nothing.
    """
    create_table(spark, table, "id BIGINT, name STRING, dob DATE, ssn STRING, department STRING", location)
    insert_rows(seed_rows.join(spark.table(table).select("id"), "id", "left_anti"), table)
    add_column(spark, table, "created_at", "TIMESTAMP_NTZ")
    return create_view(spark, view, table, ["id", "name", "dob", "ssn", "department"], {"ssn": HIDDEN})


def load_members(customers: DataFrame, table: str = "members", location: str | None = None) -> DataFrame:
    """Make the named loyalty member table hold exactly the given customers; returns its rows.

    The table is created, and gets its column ``created_at``, only where that is missing; the load leaves the
    column empty. The view ``<table>_vw`` shows the members with their e-mail addresses hidden.
    """
    spark = customers.sparkSession
    create_table(spark, table, "customer_id BIGINT, first_name STRING, last_name STRING, e_mail STRING", location)
    add_column(spark, table, "created_at", "TIMESTAMP_NTZ")
    insert_rows(customers.select("customer_id", "first_name", "last_name", "e_mail"), table, overwrite=True)
    create_view(spark, f"{table}_vw", table, ["customer_id", "first_name", "last_name", "e_mail"], {"e_mail": HIDDEN})
    return spark.table(table)
