"""Role graph expansion: inherited roles, users' effective roles and effective privileges.

The role graph comes from the account object listing: an undeleted ROLE row
``A`` whose ``granted_roles`` lists ``B`` means A inherits B (only when B is an
undeleted role too). Inheritance is transitive; diamonds and cycles occur.

The closure is a breadth-first search written as joins: each level joins the
newest pairs to the edge list, drops pairs already found (anti join) and keeps
the rest at depth + 1, so every pair is found first at its shortest depth and
the loop ends even on cycles. Each level is written as a table in the shared
checkpoint folder and read back, which bounds the lineage (and the plan size)
and lets a lost executor's work be re-read rather than recomputed from the
first level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import run_folder


def active_roles(objects: DataFrame) -> DataFrame:
    return objects.where((F.col("object_kind") == F.lit("ROLE")) & F.col("deleted_on").isNull())


def role_edges(objects: DataFrame) -> DataFrame:
    """Distinct (role, granted) edges between undeleted roles."""
    roles = active_roles(objects)
    names = roles.select(F.col("object_name").alias("granted")).distinct()
    edges = roles.select(F.col("object_name").alias("role"), F.explode("granted_roles").alias("granted"))
    return edges.join(names, "granted", "left_semi").select("role", "granted").distinct()


def role_closure(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Every (role, inherited_role) pair reachable by one or more edges, with the fewest edges.

    ``edges`` has columns ``role`` and ``granted``. A role in a cycle does not
    list itself. Each search level is written to ``work_dir/pairs/depth=<d>``
    (by default a fresh folder under the shared checkpoint folder) and read
    back, which cuts the lineage. The search runs until no new pair appears.
    """
    spark = edges.sparkSession
    work_dir = work_dir or run_folder(spark, "role-closure")
    edges_path = f"{work_dir}/edges"
    edges.select("role", "granted").distinct().write.mode("errorifexists").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    pairs = f"{work_dir}/pairs"
    first = edges.where(F.col("role") != F.col("granted")).select(
        "role", F.col("granted").alias("inherited_role")
    )
    first.write.mode("errorifexists").parquet(f"{pairs}/depth=1")
    depth = 1
    while True:
        frontier = spark.read.parquet(f"{pairs}/depth={depth}")
        found = spark.read.parquet(pairs).select("role", "inherited_role")
        step = (
            frontier.join(edges.withColumnRenamed("role", "inherited_role"), "inherited_role")
            .select("role", F.col("granted").alias("inherited_role"))
            .where(F.col("role") != F.col("inherited_role"))
            .distinct()
        )
        new = step.join(found, ["role", "inherited_role"], "left_anti")
        new.write.mode("errorifexists").parquet(f"{pairs}/depth={depth + 1}")
        if spark.read.parquet(f"{pairs}/depth={depth + 1}").isEmpty():
            break
        depth += 1
    return spark.read.parquet(pairs).select("role", "inherited_role", F.col("depth").cast("int").alias("depth"))


def user_direct_roles(objects: DataFrame) -> DataFrame:
    """(user_name, role) for undeleted users and the undeleted roles granted to them."""
    users = objects.where((F.col("object_kind") == F.lit("USER")) & F.col("deleted_on").isNull())
    names = active_roles(objects).select(F.col("object_name").alias("role")).distinct()
    grants = users.select(F.col("object_name").alias("user_name"), F.explode("granted_roles").alias("role"))
    return grants.join(names, "role", "left_semi").select("user_name", "role").distinct()


def user_effective_roles(direct: DataFrame, closure: DataFrame) -> DataFrame:
    """Direct roles at depth 1 and inherited ones at 1 + the fewest edges from a direct role."""
    inherited = (
        direct.join(closure, "role")
        .select("user_name", F.col("inherited_role").alias("role"), (F.col("depth") + 1).alias("depth"))
        .withColumn("direct", F.lit(False))
    )
    own = direct.select("user_name", "role", F.lit(1).alias("depth"), F.lit(True).alias("direct"))
    return (
        own.unionByName(inherited)
        .groupBy("user_name", "role")
        .agg(F.min("depth").cast("int").alias("depth"), F.bool_or("direct").alias("direct"))
    )


def qualified_name(container: str = "container", name: str = "object_name"):
    """``container.name``, or just the name for account-level objects."""
    return F.when(F.col(container).isNull(), F.col(name)).otherwise(F.concat(F.col(container), F.lit("."), F.col(name)))


def effective_privileges(grants: DataFrame, objects: DataFrame, closure: DataFrame) -> DataFrame:
    """Expand grants into distinct (role, privilege, object_id, object_kind, object_name) rows for live objects.

    ``grants``: ``role, privileges (list), scope, object_kind, target, granted_at``. Scope ``OBJECT`` names one
    object; ``ALL`` covers the kind's objects in the target container, or in any container below it,
    that existed at the grant, and ``FUTURE`` those created later. Roles that inherit the grantee hold its
    privileges too; deleted and unlisted roles hold and pass on nothing.
    """
    live = objects.where(F.col("deleted_on").isNull())
    securables = live.select("object_id", "object_kind", "container", "created_on", qualified_name().alias("object_name"))
    parts = F.split("container", r"\.")
    leading = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "."))
    places = securables.where("container is not null").withColumn("target", F.explode(leading))
    roles = active_roles(objects).select(F.col("object_name").alias("role")).distinct()
    given = (
        grants.join(roles, "role", "left_semi")
        .select("role", F.explode("privileges").alias("privilege"), "scope", "object_kind", "target", "granted_at")
        .where("privilege is not null")
        .distinct()
    )
    columns = ["role", "privilege", "object_id", "object_kind", "object_name"]
    single = given.where("scope = 'OBJECT'").withColumnRenamed("target", "object_name").join(securables, ["object_name", "object_kind"])
    timed = given.where("scope in ('ALL', 'FUTURE')").join(places, ["target", "object_kind"])
    timed = timed.where("(scope = 'ALL') = (created_on <= granted_at)")
    direct = single.select(*columns).unionByName(timed.select(*columns)).distinct()
    holders = closure.select(F.col("role").alias("holder"), F.col("inherited_role").alias("role"))
    inherited = direct.join(holders, "role").drop("role").withColumnRenamed("holder", "role")
    return direct.unionByName(inherited).distinct()


def protected_table_readers(objects: DataFrame, privileges: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Users who can read a table or view guarded by a policy, and through how many of their roles.

    ``privileges`` are the expanded grants and ``user_roles`` the users' roles, inherited ones included.
    """
    live = objects.where(F.col("deleted_on").isNull())
    policies = live.where("object_kind = 'POLICY'").select(qualified_name().alias("policy"))
    guarded = live.where("object_kind in ('TABLE', 'VIEW')").select("object_id", F.explode("depends_on").alias("policy"))
    guarded = guarded.join(policies, "policy", "left_semi").select("object_id")
    readers = privileges.where("privilege = 'SELECT'").join(guarded, "object_id", "left_semi")
    return (
        readers.join(user_roles.select("user_name", "role").distinct(), "role")
        .groupBy("user_name", "object_id", "object_name")
        .agg(F.count_distinct("role").alias("role_count"))
    )


def redundant_role_grants(objects: DataFrame, closure: DataFrame) -> DataFrame:
    """Grants of a role that its grantee also holds through another role: (grantee_kind, grantee, granted_role, via).

    ``via`` is the first such role by code points. Within a cycle of roles no grant counts as redundant, so all
    listed grants can be revoked together without anyone losing a role.
    """
    mutual = closure.select(F.col("inherited_role").alias("role"), F.col("role").alias("inherited_role"))
    strict = closure.select("role", "inherited_role").join(mutual, ["role", "inherited_role"], "left_anti")
    direct = user_direct_roles(objects)
    user, role = F.lit("USER").alias("grantee_kind"), F.lit("ROLE").alias("grantee_kind")
    grants = direct.select(user, F.col("user_name").alias("grantee"), F.col("role").alias("granted_role")).unionByName(
        role_edges(objects).select(role, F.col("role").alias("grantee"), F.col("granted").alias("granted_role"))
    )
    held = user_effective_roles(direct, closure).select(user, F.col("user_name").alias("grantee"), F.col("role").alias("via")).unionByName(
        strict.select(role, F.col("role").alias("grantee"), F.col("inherited_role").alias("via"))
    )
    passed_on = strict.select(F.col("role").alias("via"), F.col("inherited_role").alias("granted_role"))
    keys = ["grantee_kind", "grantee", "granted_role"]
    return grants.join(held, keys[:2]).join(passed_on, ["via", "granted_role"]).groupBy(*keys).agg(F.min("via").alias("via"))
