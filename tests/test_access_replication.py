from collections import deque

from wharf.operators import access, replication


def _bfs(edges):
    graph = {}
    for a, b in edges:
        graph.setdefault(a, set()).add(b)
    out = {}
    for start in graph:
        seen, queue = {}, deque([(start, 0)])
        while queue:
            node, d = queue.popleft()
            for nxt in graph.get(node, ()):
                if nxt != start and nxt not in seen:
                    seen[nxt] = d + 1
                    queue.append((nxt, d + 1))
        out.update({(start, k): v for k, v in seen.items()})
    return out


def test_closure_matches_bfs_on_diamond_and_cycle(spark, scratch):
    edges = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("D", "E"), ("E", "B"), ("F", "F"), ("A", "B")]
    df = spark.createDataFrame(edges, "role string, granted string")
    got = {(r.role, r.inherited_role): r.depth for r in access.role_closure(df, work_dir=scratch).collect()}
    assert got == _bfs(edges)
    assert ("B", "B") not in got


def test_user_roles_take_shortest_depth(spark, scratch):
    closure = access.role_closure(spark.createDataFrame([("A", "B"), ("B", "C")], "role string, granted string"), scratch)
    direct = spark.createDataFrame([("u", "A"), ("u", "C")], "user_name string, role string")
    got = {(r.role, r.depth, r.direct) for r in access.user_effective_roles(direct, closure).collect()}
    assert got == {("A", 1, True), ("B", 2, False), ("C", 1, True)}


def test_replica_diff_is_a_multiset_difference(spark):
    schema = "k bigint, a string, b string"
    primary = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, None, "y"), (3, "z", "z")], schema)
    replica = spark.createDataFrame([(1, "x", None), (2, "y", None), (3, "z", "z"), (3, "z", "z")], schema)
    got = sorted((tuple(r) for r in replication.replica_diff_rows(primary, replica).collect()), key=repr)
    assert got == sorted([(1, "x", None, "primary_only", 1), (2, None, "y", "primary_only", 1),
                          (2, "y", None, "replica_only", 1), (3, "z", "z", "replica_only", 1)], key=repr)
    assert replication.diff_totals(primary, replica) == (2, 2)
