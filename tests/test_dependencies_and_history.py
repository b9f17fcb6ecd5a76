"""Load order, redundant grants, task streaks, execution times and staged files, against hand-made values and plain searches."""

import gzip
import random
from datetime import datetime, timedelta

import duckdb
import pytest

from wharf.operators import access, audits, replication, workload
from wharf.plans import replication as replication_jobs
from wharf.plans import workload as workload_jobs

OBJECTS = (
    "object_id long, object_kind string, object_name string, container string, deleted_on timestamp_ntz, created_on timestamp_ntz, "
    "granted_roles array<string>, depends_on array<string>, replication_group string"
)


def member(i, name, needs, group="RG_PRIMARY"):
    return i, "VIEW", name, "D.S", None, None, None, needs, group


def reachable(edges):
    """All nodes that each node leads to."""
    found = {a: set(b) for a, b in edges.items()}
    while True:
        more = {a: b | {z for y in b for z in found.get(y, ())} for a, b in found.items()}
        if more == found:
            return found
        found = more


def order_by_search(edges):
    """(load step, cycle id) of every node, by recursion over what it needs outside its cycle."""
    reach = reachable(edges)
    cycle = {a: {b for b in reach[a] if a in reach[b]} | {a} for a in edges}

    def step(a):
        outside = {b for m in cycle[a] for b in edges[m]} - cycle[a]
        return 1 + max((step(b) for b in outside), default=0)

    return {a: (step(a), min(cycle[a]) if a in reach[a] else None) for a in edges}


def test_load_order(spark):
    rows = [
        member(1, "A", None), member(2, "B", ["D.S.A", "D.S.A", None, "D.S.GONE"]), member(3, "C", ["D.S.B", "D.S.E"]), member(4, "D", ["D.S.C"]),
        member(5, "E", ["D.S.D"]), member(6, "F", ["D.S.F"]), member(7, "G", ["D.S.E", "D.S.X"]), member(8, "X", ["D.S.Y"], "OTHER"),
        member(9, "A", ["D.S.F"]), member(10, "a", ["d.s.b"]),
    ]  # two members are named A
    found = {r.object_id: (r.load_step, r.cycle_id) for r in replication.load_order(spark.createDataFrame(rows, OBJECTS)).collect()}
    assert found == {1: (1, None), 9: (2, None), 2: (3, None), 3: (4, 3), 4: (4, 3), 5: (4, 3), 6: (1, 6), 7: (5, None), 10: (1, None)}
    alone = spark.createDataFrame([member(1, "A", None)], OBJECTS)
    assert [r.load_step for r in replication.load_order(alone).collect()] == [1]
    assert replication.load_order(alone, "NONE").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_order_of_the_listing(spark, data_root, folder):
    rows = duckdb.sql(
        f"""select object_id, coalesce(container || '.', '') || object_name, depends_on from '{data_root}/{folder}/account_objects.parquet'
            where replication_group = 'RG_PRIMARY'"""
    ).fetchall()
    by_name = {}
    for i, name, _ in rows:
        by_name.setdefault(name, set()).add(i)
    edges = {i: {j for name in needs or [] for j in by_name.get(name, ())} for i, _, needs in rows}
    found = replication_jobs.replica_load_order(spark, f"{data_root}/{folder}").collect()
    assert {r.object_id: (r.load_step, r.cycle_id) for r in found} == order_by_search(edges)


def roles(edges, users):
    return [(i, kind, name, None, None, None, granted, None, None) for i, (kind, name, granted) in enumerate(
        [*(("ROLE", a, b) for a, b in edges.items()), *(("USER", a, b) for a, b in users.items())]
    )]


def pairs(spark, objects):
    closure = access.role_closure(access.role_edges(objects))
    held = access.user_effective_roles(access.user_direct_roles(objects), closure)
    return closure, {(r.role, r.inherited_role) for r in closure.collect()}, {(r.user_name, r.role) for r in held.collect()}


def test_redundant_grants(spark):
    edges = {"A": ["B", "C", "D", "A"], "B": ["D"], "C": ["D"], "D": [], "X": ["Y", "D"], "Y": ["X"], "Z": ["X", "Y"]}
    objects = spark.createDataFrame(roles(edges, {"A": ["B", "D"], "u": ["Z", "Y", None]}), OBJECTS)
    closure, _, _ = pairs(spark, objects)
    found = {tuple(r) for r in access.redundant_role_grants(objects, closure).collect()}
    assert found == {("ROLE", "A", "D", "B"), ("USER", "A", "D", "B"), ("USER", "u", "Y", "Z")}


def test_revoking_redundant_grants_takes_no_role_away(spark):
    rng = random.Random(5)
    names = [f"r{i}" for i in range(14)]
    edges = {a: rng.sample(names, rng.choice([0, 1, 2, 3])) for a in names}
    users = {f"u{i}": rng.sample(names, 4) for i in range(6)}
    objects = spark.createDataFrame(roles(edges, users), OBJECTS)
    closure, inherited, held = pairs(spark, objects)
    revoked = {(r.grantee, r.granted_role) for r in access.redundant_role_grants(objects, closure).collect()}
    assert revoked
    left = [{a: [b for b in granted if (a, b) not in revoked] for a, granted in x.items()} for x in (edges, users)]
    assert pairs(spark, spark.createDataFrame(roles(*left), OBJECTS))[1:] == (inherited, held)


def test_grants_on_any_enclosing_container(spark):
    day = datetime(2025, 1, 1)
    objects = spark.createDataFrame(
        [(1, "TABLE", "T", "D.S.X", None, day, None, None, None), (2, "TABLE", "T", "D.SX", None, day, None, None, None), (3, "ROLE", "R", None, None, day, [], None, None)],
        OBJECTS,
    )
    grants = spark.createDataFrame(
        [("R", [target], "ALL", "TABLE", target, day) for target in ("D", "D.S", "D.S.X", "D.S.X.T", "")],
        "role string, privileges array<string>, scope string, object_kind string, target string, granted_at timestamp_ntz",
    )
    found = access.effective_privileges(grants, objects, access.role_closure(access.role_edges(objects))).collect()
    assert {(r.privilege, r.object_id) for r in found} == {("D", 1), ("D", 2), ("D.S", 1), ("D.S.X", 1)}


def test_failure_streaks(spark):
    start = datetime(2025, 6, 1)
    states = ["FAILED", "SKIPPED", "FAILED", "SUCCEEDED", "SUCCEEDED", "FAILED", "SUCCEEDED", "CANCELLED", "FAILED", "FAILED_AND_AUTO_SUSPENDED"]
    rows = [("D", "S", "T", i, state, start + timedelta(hours=i)) for i, state in enumerate(states)]
    rows += [("D", "S", "t", 20, "SUCCEEDED", start), ("D", "S", "t", 21, "FAILED", start), ("D", "S", "t", 19, "FAILED", start)]
    tasks = spark.createDataFrame([*rows, *rows], "database_name string, schema_name string, name string, run_id long, state string, scheduled_time timestamp_ntz")
    found = {r.first_run_id: tuple(r)[4:] for r in audits.task_failure_streaks(tasks).collect()}
    at = [row[5] for row in rows]
    assert found == {
        0: (at[0], at[2], 2, at[3]), 5: (at[5], at[5], 1, at[6]), 8: (at[8], at[8], 1, None), 19: (start, start, 1, start), 21: (start, start, 1, None),
    }


def test_rolling_quantiles(spark, data_root):
    """Each quantile's rank among the rows of its window is at most one percent off."""
    times = {}
    query = f"select warehouse_name, start_time::date, execution_time from '{data_root}/sf0.01/query_history.parquet' where warehouse_name is not null"
    for warehouse, day, ms in duckdb.sql(query).fetchall():
        times.setdefault(warehouse, {}).setdefault(day, []).append(ms)
    rows = workload_jobs.execution_time_quantiles(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == sum(map(len, times.values()))
    for r in rows[::7]:
        window = [ms for day, found in times[r.warehouse_name].items() if 0 <= (r.usage_date - day).days < 30 for ms in found]
        assert r.query_count == len(window)
        for q, value in ((0.5, r.median_ms), (0.95, r.p95_ms)):
            assert sum(ms < value for ms in window) <= (q + 0.01) * len(window)
            assert sum(ms <= value for ms in window) >= (q - 0.01) * len(window)


def test_quantiles_weigh_every_row_alike(spark):
    rows = [("W", datetime(2025, 1, 1), 1)] * 900 + [("W", datetime(2025, 1, 2), 100)] * 100
    queries = spark.createDataFrame(rows, "warehouse_name string, start_time timestamp_ntz, execution_time long")
    found = workload.rolling_execution_times(workload.daily_execution_times(queries), 2).orderBy("usage_date").collect()
    assert [tuple(r)[2:] for r in found] == [(900, 1, 1), (1000, 1, 100)]
