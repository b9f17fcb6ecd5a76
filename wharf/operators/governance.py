"""Governed views of sensitive tables: column masks, a row filter, redaction and tags.

Policies are applied as a projection or a semi join directly above the table
scan, so every later filter and aggregate sees governed values. They produce
governed extracts; they are not a security boundary against anyone who can
read the underlying files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.masks import REDACTED_SSN, UNMASKED_ROLES, mask_constant, mask_email, mask_number

# Masking policy bound to each employee column.
EMPLOYEE_MASKS = {"email": "email", "ssn": "constant", "iban": "constant", "cc": "constant", "salary": "number"}

# Role that sees every customer row regardless of segment.
ROW_FILTER_BYPASS_ROLE = "PRODUCT_MANAGER"

# Market segments each sales role may see.
SEGMENT_MAPPING = (
    ("SALES_ANALYST", "AUTOMOBILE"),
    ("SALES_ANALYST", "MACHINERY"),
    ("SALES_ADMIN", "AUTOMOBILE"),
    ("SALES_ADMIN", "MACHINERY"),
    ("SALES_ADMIN", "BUILDING"),
    ("SALES_ADMIN", "HOUSEHOLD"),
)

# Tags with their allowed values.
TAG_ALLOWED_VALUES = {
    "cost_center": ("accounting", "IT", "Marketing", "HR"),
    "security_classification": ("sensitive", "confidential", "public"),
}

# Tag assignments on the employee table: (column or None for the table, tag, value).
EMPLOYEE_TAGS = (
    (None, "cost_center", "HR"),
    ("email", "security_classification", "sensitive"),
    ("ssn", "security_classification", "confidential"),
    ("iban", "security_classification", "confidential"),
    ("salary", "security_classification", "sensitive"),
    ("cc", "security_classification", "confidential"),
    ("first_name", "security_classification", "sensitive"),
    ("last_name", "security_classification", "sensitive"),
)

TAG_SCHEMA = "table_name string, column_name string, tag string, value string"


def apply_masks(
    df: DataFrame,
    role: str,
    bindings: dict[str, str] | None = None,
    allowed: Iterable[str] = UNMASKED_ROLES,
) -> DataFrame:
    """Mask the bound columns for ``role``; other columns pass through unchanged."""
    bindings = EMPLOYEE_MASKS if bindings is None else bindings
    kinds: dict[str, Callable[[str], Column]] = {
        "email": lambda c: mask_email(F.col(c), role, allowed),
        "constant": lambda c: mask_constant(F.col(c), role, allowed),
        "number": lambda c: mask_number(F.col(c), role, df.schema[c].dataType, allowed),
    }
    masked = {c: kinds[kind](c) for c, kind in bindings.items() if c in df.columns}
    return df.withColumns(masked)


def email_mask(employees: DataFrame, role: str, allowed: Iterable[str] = UNMASKED_ROLES) -> DataFrame:
    """Each e-mail as loaded beside what ``role`` sees."""
    return employees.select("email", mask_email(F.col("email"), role, allowed).alias("masked_email"))


def redact(employees: DataFrame) -> DataFrame:
    """Role-independent view: every column unchanged except ``ssn``, a constant of nine asterisks."""
    return employees.withColumn("ssn", F.lit(REDACTED_SSN))


def segment_mapping(spark: SparkSession, rows: Iterable[tuple[str, str]] = SEGMENT_MAPPING) -> DataFrame:
    return spark.createDataFrame(list(rows), "sales_role string, market_segment string")


def segment_row_filter(
    customers: DataFrame, role: str, mapping: DataFrame, bypass_role: str = ROW_FILTER_BYPASS_ROLE
) -> DataFrame:
    """Customer rows ``role`` may see: all for the bypass role, else rows of its mapped segments.

    The role's segments are read from the mapping, a small policy table, and
    become a filter that reaches the scan; customers are not shuffled.
    """
    if role == bypass_role:
        return customers
    segments = mapping.where(F.col("sales_role") == F.lit(role)).select("market_segment").distinct().collect()
    return customers.where(F.col("c_mktsegment").isin([row["market_segment"] for row in segments]))


def accepted_tags(assignments: DataFrame, allowed: DataFrame) -> DataFrame:
    """Assignments whose value is in its tag's allowed list (exact text); others are rejected."""
    return assignments.join(allowed, ["tag", "value"], "left_semi").select("table_name", "column_name", "tag", "value")


def allowed_tag_values(spark: SparkSession, allowed: dict[str, Iterable[str]] = TAG_ALLOWED_VALUES) -> DataFrame:
    return spark.createDataFrame([(t, v) for t, vs in allowed.items() for v in vs], "tag string, value string")


def tag_assignments(spark: SparkSession, table: str, tags=EMPLOYEE_TAGS) -> DataFrame:
    return spark.createDataFrame([(table, c, t, v) for c, t, v in tags], TAG_SCHEMA)


def with_column_tags(df: DataFrame, column_tags: dict[str, dict[str, str]]) -> DataFrame:
    """Attach tags to columns as field metadata (kept in the Parquet schema on write)."""
    tagged = df
    for column, tags in column_tags.items():
        if column in df.columns:
            meta = dict(df.schema[column].metadata)
            meta["tags"] = {**meta.get("tags", {}), **tags}
            tagged = tagged.withMetadata(column, meta)
    return tagged


def tags_from_schema(schema: T.StructType, table: str) -> list[tuple[str, str, str, str]]:
    """Column tags read back from a table schema's field metadata."""
    return [
        (table, f.name, tag, value)
        for f in schema.fields
        for tag, value in sorted(f.metadata.get("tags", {}).items())
    ]


TAG_PROPERTY = "tag."


def tag_table(spark: SparkSession, table: str, tags: dict[str, str]) -> None:
    """Attach tags to a named table as properties of the table."""
    if tags:
        pairs = ", ".join(f"'{TAG_PROPERTY}{tag}' = '{value}'" for tag, value in tags.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({pairs})")


def tags_of_table(spark: SparkSession, table: str, name: str) -> list[tuple[str, str | None, str, str]]:
    """All tags of a named table and its columns, as the catalogue holds them; ``name`` is the table name to report."""
    own = [(r.key, r.value) for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key.startswith(TAG_PROPERTY)]
    return [(name, None, key.removeprefix(TAG_PROPERTY), value) for key, value in own] + tags_from_schema(spark.table(table).schema, name)
