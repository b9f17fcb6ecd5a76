"""Which tables and views statements use, directly or through views."""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.time import after, month_before, parse_as_of
from wharf.operators.access import qualified_name, role_closure
from wharf.session import written

NAME_BREAKS = "[^A-Za-z0-9_$.]+"
"""What separates names in the text of a statement."""


def tables_and_views(objects: DataFrame) -> DataFrame:
    """(object_id, object_kind, qualified_name, depends_on) of the tables and views that are not deleted."""
    return objects.where("object_kind in ('TABLE', 'VIEW') and deleted_on is null").select(
        "object_id", "object_kind", qualified_name().alias("qualified_name"), "depends_on"
    )


def used_objects(relations: DataFrame) -> DataFrame:
    """(name, object_id): for each upper-case name a statement may mention, all objects it then uses.

    A view uses what it depends on, through any number of further views; views may depend on each other.
    """
    names = relations.select(F.col("object_id").alias("granted"), "qualified_name")
    edges = (
        relations.where("object_kind = 'VIEW'")
        .select(F.col("object_id").alias("role"), F.explode("depends_on").alias("qualified_name"))
        .join(names, "qualified_name")
    )
    through = role_closure(edges.select("role", "granted")).select(F.col("role").alias("mentioned"), F.col("inherited_role").alias("object_id"))
    itself = relations.select(F.col("object_id").alias("mentioned"), "object_id")
    mentions = relations.select(F.col("object_id").alias("mentioned"), F.translate("qualified_name", ascii_lowercase, ascii_uppercase).alias("name"))
    return mentions.join(itself.unionByName(through), "mentioned").select("name", "object_id").distinct()


def table_usage(objects: DataFrame, queries: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Per table and view: query_count, user_count, last_used, and whether it was idle in the month before as_of.

    A statement mentions an object by its full name, in any letter case, anywhere in its text; comments and failed
    statements count. Uses are counted per statement, then per user, so an object that most statements use is
    never gathered in one place.
    """
    relations = tables_and_views(objects)
    used = written(used_objects(relations), "used-objects")
    parts = F.array_distinct(F.split(F.upper("query_text"), NAME_BREAKS))
    uses = (
        queries.select("query_id", "user_name", "start_time", F.explode(parts).alias("name"))
        .join(used, "name")
        .groupBy("object_id", "query_id", "user_name")
        .agg(F.max("start_time").alias("last_used"))
        .groupBy("object_id", "user_name")
        .agg(F.count("*").alias("query_count"), F.max("last_used").alias("last_used"))
        .groupBy("object_id")
        .agg(F.sum("query_count").alias("query_count"), F.count("user_name").alias("user_count"), F.max("last_used").alias("last_used"))
    )
    recent = after("last_used", month_before(parse_as_of(as_of)))
    return relations.join(uses, "object_id", "left").select(
        "object_id",
        "object_kind",
        "qualified_name",
        F.coalesce("query_count", F.lit(0)).alias("query_count"),
        F.coalesce("user_count", F.lit(0)).alias("user_count"),
        "last_used",
        (~F.coalesce(recent, F.lit(False))).alias("idle"),
    )
