"""Expected values for auto-suspend timeouts, table usage, member retention and the cost of a failover."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from wharf.operators import lineage, members, replication, suspension

QUERIES = "query_id string, warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, total_elapsed_time long"


def test_pauses_decide_when_a_warehouse_stops(spark):
    noon = datetime(2025, 3, 1, 12)

    def run(name, start, end, warehouse="A"):
        return (name, warehouse, noon + timedelta(seconds=start), noon + timedelta(seconds=end), 0)

    rows = [
        run("a", 0, 100), run("b", 50, 60), run("c", 160, 200),  # a pause of exactly 60 seconds does not stop it
        run("c", 160, 200),
        run("d", 3500, 3700),  # over a full hour
        run("e", 43_100, 43_300), run("f", 43_361, 43_362),  # over midnight
        run("g", 5, 5), run("h", 0, 9, None),
        ("i", "B", noon, None, 1500),
    ]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in suspension.auto_suspend_simulation(spark.createDataFrame(rows, QUERIES), [60, 3300]).collect()}
    busy = 100 + 40 + 200 + 200 + 1
    assert found == {
        ("A", 60): (busy + 60 * 5, 60 * 5, 4),
        ("A", 3300): (busy + 60 + 3300 + 3300 + 61 + 3300, 60 + 3300 + 3300 + 61 + 3300, 2),
        ("B", 60): (Decimal("61.5"), 60, 1),
        ("B", 3300): (Decimal("3301.5"), 3300, 1),
    }
    assert suspension.auto_suspend_simulation(spark.createDataFrame([], QUERIES)).count() == 0


def test_views_pass_their_use_on(spark):
    objects = spark.createDataFrame(
        [
            (1, "TABLE", "DB.S", "T", None, None), (2, "VIEW", "DB.S", "V", None, ["DB.S.T", "DB.S.gone"]),
            (3, "VIEW", "DB.S", "W", None, ["DB.S.V", "DB.S.X"]), (4, "VIEW", "DB.S", "X", None, ["DB.S.W"]),
            (5, "TABLE", "DB.S", "unused", None, ["DB.S.T"]), (6, "TABLE", "DB.S", "gone", datetime(2025, 1, 1), None),
            (7, "STREAM", "DB.S", "T", None, None),
        ],
        "object_id long, object_kind string, container string, object_name string, deleted_on timestamp_ntz, depends_on array<string>",
    )
    month_ago = datetime(2025, 11, 30, 12)
    queries = spark.createDataFrame(
        [
            ("q1", "ann", "select * from db.s.t, DB.S.T", month_ago), ("q1", "ann", "select * from db.s.t, DB.S.T", month_ago),
            ("q2", "bob", "-- DB.S.V\nselect(1)", month_ago + timedelta(seconds=1)), ("q3", "bob", "drop view (db.s.x);", datetime(2025, 1, 1)),
            ("q4", "eve", "select DB.S.T.c, xDB.S.T, DB.S.T$ from ı", datetime(2025, 12, 1)), ("q5", "eve", "", datetime(2025, 12, 1)),
        ],
        "query_id string, user_name string, query_text string, start_time timestamp_ntz",
    )
    found = {r.qualified_name: tuple(r)[3:] for r in lineage.table_usage(objects, queries).collect()}
    assert found == {
        "DB.S.T": (3, 2, month_ago + timedelta(seconds=1), False),
        "DB.S.V": (2, 1, month_ago + timedelta(seconds=1), False),
        "DB.S.W": (1, 1, datetime(2025, 1, 1), True),
        "DB.S.X": (1, 1, datetime(2025, 1, 1), True),
        "DB.S.unused": (0, 0, None, True),
    }


def test_members_belong_to_the_month_of_their_first_order(spark):
    orders = spark.createDataFrame(
        [
            (1, datetime(2024, 12, 31, 23), Decimal("5.00")), (1, datetime(2024, 12, 1), Decimal("1.10")), (1, datetime(2025, 2, 1), None),
            (2, datetime(2024, 12, 5), Decimal("-2.00")), (3, datetime(2025, 2, 28), Decimal("7.00")), (3, datetime(2025, 2, 28), Decimal("7.00")),
            (None, datetime(2024, 1, 1), Decimal("9.00")),
        ],
        "customer_id long, order_ts timestamp_ntz, order_total decimal(18,2)",
    )
    assert {tuple(r) for r in members.member_retention(orders).collect()} == {
        (date(2024, 12, 1), 0, 2, 2, 1.0, Decimal("4.10")),
        (date(2024, 12, 1), 2, 2, 1, 0.5, None),
        (date(2025, 2, 1), 0, 1, 1, 1.0, Decimal("14.00")),
    }


def test_a_failover_loses_reverts_and_brings_back_orders(spark):
    def table(*rows):
        return spark.createDataFrame([(i, datetime(2025, 5, d), None if t is None else Decimal(t)) for i, d, t in rows], "order_id long, order_ts timestamp_ntz, order_total decimal(18,2)")

    primary = table((1, 1, "10.00"), (2, 2, "5.00"), (2, 2, "5.00"), (3, 3, None), (4, 1, "1.00"), (4, 2, "2.00"))
    replica = table((1, 1, "10.00"), (2, 2, "5.00"), (3, 3, "4.00"), (4, 2, "2.00"), (4, 1, "1.00"), (5, 1, "8.00"))
    assert {tuple(r) for r in replication.failover_data_loss(primary, replica).collect()} == {
        (date(2025, 5, 2), "reverted", 1, Decimal("-5.00")),
        (date(2025, 5, 3), "reverted", 1, Decimal("4.00")),
        (date(2025, 5, 1), "returning", 1, Decimal("8.00")),
    }
    lost = replication.failover_data_loss(primary, primary.where("order_id <> 4")).collect()
    assert [tuple(r) for r in lost] == [(date(2025, 5, 1), "lost", 1, Decimal("-3.00"))]
    assert replication.failover_data_loss(primary, primary).count() == 0
