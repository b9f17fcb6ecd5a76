"""Replica comparison by checksums, refreshes of named tables, and the failover drill."""

import uuid
from collections import Counter
from datetime import datetime

import pytest

from wharf.operators import replication, tables

SCHEMA = "k bigint, a string, b string, x double"


def name():
    return f"t_{uuid.uuid4().hex[:8]}"


def content(rows):
    return Counter(map(tuple, rows.collect()))


@pytest.mark.parametrize(
    ("ours", "theirs", "totals"),
    [
        ([(1, "x", None, 1.0)], [(1, None, "x", 1.0)], (1, 1)),
        ([(1, "x", None, 1.0)] * 3, [(1, "x", None, 1.0)], (2, 0)),
        ([(1, "x", None, 0.0), (2, None, None, None)], [(2, None, None, None), (1, "x", None, -0.0)], (0, 0)),
        ([], [(1, "x", None, 1.0)], (0, 1)),
        ([], [], (0, 0)),
    ],
    ids=["nulls-in-other-columns", "copies", "order-and-zeros", "empty", "both-empty"],
)
@pytest.mark.parametrize("buckets", [1, 4096])
def test_differences_by_checksum(spark, ours, theirs, totals, buckets):
    assert replication.diff_totals(spark.createDataFrame(ours, SCHEMA), spark.createDataFrame(theirs, SCHEMA), buckets) == totals


def test_only_differing_buckets_are_compared(spark):
    ours = spark.range(10_000).selectExpr("id AS k", "'x' AS a", "NULL AS b", "1.0D AS x")
    theirs = ours.selectExpr("k", "if(k = 7, 'y', a) AS a", "b", "x")
    assert len(replication.differing_buckets(ours, theirs)) == 2
    assert replication.diff_totals(ours, theirs) == (1, 1)


def test_refresh_replaces_rows_in_place(spark):
    primary = {"new": spark.createDataFrame([(1, "a")], "k bigint, v string"), "old": spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string")}
    replica = {"new": name(), "old": name()}
    spark.createDataFrame([(1, "a"), (3, "c")], "k bigint, v string").write.saveAsTable(replica["old"])
    assert replication.refresh_tables(primary, replica) == {"new": (1, 0), "old": (2, 1)}
    assert [tuple(r) for r in replication.refresh_replica(spark, primary, replica).collect()] == [("new", 0, 0), ("old", 0, 0)]
    assert content(spark.table(replica["old"])) == {(1, "a"): 2, (2, None): 1}


def test_redate_in_place(spark):
    table = name()
    dates = [datetime(2001, 7, 1), datetime(2001, 8, 1, 5), None, datetime(2001, 8, 1, 5)]
    spark.createDataFrame(list(enumerate(dates)), "o_orderkey long, o_orderdate timestamp_ntz").write.saveAsTable(table)
    for _ in range(2):
        tables.redate_latest_orders(spark, table, "2001-08-03 12:00:00")
        moved = datetime(2001, 8, 2)
        assert content(spark.table(table)) == {(0, dates[0]): 1, (1, moved): 1, (2, None): 1, (3, moved): 1}


def test_drill(spark):
    orders = [(1, datetime(2001, 7, 1)), (2, datetime(2001, 8, 1)), (2, datetime(2001, 8, 1)), (3, None)]
    given = {
        "orders": spark.createDataFrame(orders, "o_orderkey long, o_orderdate timestamp_ntz"),
        "nation": spark.createDataFrame([("A",), (None,)], "n string"),
        "none": spark.createDataFrame([], "n string"),
    }
    report = {(r.phase, r.table_name): tuple(r)[2:] for r in replication.failover_drill(spark, given).collect()}
    assert report == {
        ("replicate", "orders"): (4, 0, True), ("replicate", "nation"): (2, 0, True), ("replicate", "none"): (0, 0, True),
        ("failover", "orders"): (0, 0, True), ("failover", "nation"): (0, 0, True), ("failover", "none"): (0, 0, True),
        ("failback", "orders"): (0, 0, True), ("failback", "nation"): (0, 0, True), ("failback", "none"): (0, 0, True),
        ("verify", "orders"): (0, 0, True), ("verify", "nation"): (0, 0, True), ("verify", "none"): (0, 0, True),
    }
    # A day later the latest orders do move.
    later = replication.failover_drill(spark, given, as_of="2001-08-03 12:00:00").where("table_name = 'orders'").collect()
    assert [tuple(r) for r in later] == [
        ("replicate", "orders", 4, 0, True), ("failover", "orders", 2, 2, False), ("failback", "orders", 2, 2, True), ("verify", "orders", 0, 0, True),
    ]
    assert content(given["orders"]) == Counter(orders)
