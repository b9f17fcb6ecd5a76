"""Cost reports, order feed checks and named tables on small rows with expected values written by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from wharf.operators import access, costs, orders, sales, tables
from wharf.operators.export import export_csv, read_csv

METERING = "service_type string, name string, start_time timestamp_ntz, credits_used decimal(38,9)"


def _metered(spark, rows):
    return spark.createDataFrame([(s, n, t, None if c is None else Decimal(c)) for s, n, t, c in rows], METERING)


def test_credit_spikes_need_a_baseline_and_a_distance(spark):
    first = datetime(2025, 1, 1, 5)
    rows = [("PIPE", "p", first + timedelta(days=d), "0.1") for d in range(9)]
    rows += [("PIPE", "p", first + timedelta(days=9), "0.3"), ("REPLICATION", "r", first, "1"), ("REPLICATION", "r", first + timedelta(days=1), "99")]
    found = costs.credit_spikes(_metered(spark, rows)).collect()
    assert [(r.service_type, r.usage_date, r.credits_used, r.baseline_days) for r in found] == [("PIPE", date(2025, 1, 10), Decimal("0.3"), 9)]
    assert found[0].baseline_credits == pytest.approx(0.1)


def test_ingest_credits_per_tb(spark):
    tb = 1024**4
    copies = spark.createDataFrame(
        [("a", "Loaded", tb), ("a", "Loaded", tb), ("a", "Load failed", tb), (None, "Loaded", tb), ("b", "Loaded", None)],
        "pipe_name string, status string, file_size long",
    )
    day = datetime(2025, 1, 1)
    metering = _metered(spark, [("PIPE", "a", day, "3"), ("PIPE", "a", day, None), ("PIPE", "c", day, "1"), ("REPLICATION", "a", day, "9")])
    found = [tuple(r) for r in costs.ingest_credits_per_tb(copies, metering).collect()]
    assert found == [("a", 2, 2 * tb, Decimal(3), 1.5), ("b", 1, None, None, None), ("c", 0, None, Decimal(1), None)]


def test_chargeback_adds_up_to_all_credits(spark):
    day, other = datetime(2025, 3, 4), datetime(2025, 3, 5)
    metering = _metered(spark, [("WAREHOUSE_METERING", "w", day, "8"), ("WAREHOUSE_METERING", "w", other, "5")])
    queries = spark.createDataFrame(
        [("w", day, "r", 300), ("w", day, None, 100), ("w", other, "r", 0), ("x", day, "r", 7)],
        "warehouse_name string, start_time timestamp_ntz, role_name string, execution_time long",
    )
    found = {(r.role_name, r.idle): r.credits_used for r in costs.role_credit_chargeback(metering, queries).collect()}
    assert found == {("r", False): 6.0, (None, False): 2.0, (None, True): 5.0}


@pytest.mark.parametrize(
    ("text", "pattern"),
    [
        ("SELECT * FROM t1 WHERE a = 'it''s -- x' AND b IN (1, 2,\n3);", "select * from t1 where a = ? and b in (?)"),
        ("select 1 -- don't\n , 'a'||'b'", "select ?||?"),
        ("/* 'x' */ SELECT 12a, 1.5 /* open", "select 12a, ?.?"),
        ("SELECT 'open -- /*", "select ?"),
        ("SELECT '" + "long ''text'' " * 3000 + "'", "select ?"),
        ("  ; ", ""),
    ],
)
def test_statement_patterns(spark, text, pattern):
    rows = spark.createDataFrame([(text, "u", 5, 7), (text, "v", 5, 7)], "query_text string, user_name string, execution_time long, bytes_scanned long")
    assert [tuple(r) for r in costs.query_pattern_costs(rows).collect()] == [(pattern, 2, 2, 10, 14)]


def test_order_feed_issues(spark):
    header = spark.createDataFrame([(1, 7, 5), (1, 7, 5), (2, 7, 5), (2, 7, None), (3, 8, 1), (4, 7, 1)], "order_id long, location_id long, total int")
    detail = spark.createDataFrame([(1,), (2,), (3,), (9,), (9,)], "order_id long")
    location = spark.createDataFrame([(7,)], "location_id long")
    found = {tuple(r) for r in orders.order_feed_issues(header, detail, location).collect()}
    assert found == {("repeated", 1, 2), ("conflicting", 2, 2), ("unknown_location", 3, 1), ("no_lines", 4, 1), ("no_header", 9, 2)}


def test_items_bought_together(spark):
    menu = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None)], "menu_item_id long, menu_item_name string")
    lines = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 4), (4, 4), (4, 5), (5, None)]
    detail = spark.createDataFrame(lines, "order_id long, menu_item_id long")
    found = [tuple(r) for r in orders.items_bought_together(detail, menu).collect()]
    assert found == [("a", "b", 2, 3, 2, pytest.approx(8 / 6)), ("a", "c", 1, 3, 2, pytest.approx(4 / 6))]


def test_readers_of_guarded_tables(spark):
    objects = spark.createDataFrame(
        [(1, "POLICY", "P", "D.S", None, None), (2, "TABLE", "T", "D.S", None, ["D.S.P", "D.S.P"]), (3, "TABLE", "U", "D.S", None, ["D.S.X"])],
        "object_id long, object_kind string, object_name string, container string, deleted_on timestamp_ntz, depends_on array<string>",
    )
    privileges = [("r", "SELECT", 2, "D.S.T"), ("q", "SELECT", 2, "D.S.T"), ("r", "INSERT", 2, "D.S.T"), ("r", "SELECT", 3, "D.S.U")]
    privileges = spark.createDataFrame(privileges, "role string, privilege string, object_id long, object_name string")
    roles = spark.createDataFrame([("ann", "r"), ("ann", "q"), ("bob", "s")], "user_name string, role string")
    assert [tuple(r) for r in access.protected_table_readers(objects, privileges, roles).collect()] == [("ann", 2, "D.S.T", 2)]


def test_csv_export_is_one_file_and_keeps_its_values(spark, scratch):
    rows = [("",), (None,), ("two\nlines",), ('say "x", y',), ("  padded ",), ("back\\slash",)]
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, name string")
    path = export_csv(texts, scratch, "2025-12-31")
    assert Path(path).is_file()
    assert [p.name for p in Path(scratch).iterdir() if not p.name.startswith(".")] == ["orders_20251231.csv"]
    assert [(r.name,) for r in read_csv(spark, path, texts.schema).orderBy("id").collect()] == rows
    with pytest.raises(FileExistsError):
        export_csv(texts, scratch, "2025-12-31")


def test_recent_orders_never_shuffle_the_customers(spark):
    base = spark.createDataFrame(
        [(i, datetime(2025, 1, i), "c", "k", "Web", Decimal(i), None if i == 3 else i) for i in range(1, 5)],
        "order_id long, order_ts timestamp_ntz, city string, country string, order_channel string, order_total decimal(18,2), customer_id long",
    )
    customers = spark.createDataFrame([(4, "A", "B"), (2, "C", None), (1, "D", "E")], "customer_id long, first_name string, last_name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = sales.recent_orders(base, customers, n=3)
        assert "hashpartitioning" not in report._jdf.queryExecution().executedPlan().toString()
        assert [(r.order_id, r.customer_name) for r in report.collect()] == [(4, "A B"), (3, None), (2, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_member_table_is_the_same_after_a_second_load(spark, scratch):
    schema = "customer_id long, first_name string, last_name string, e_mail string, gender string"
    old = spark.createDataFrame([(1, "A", None, "a@mail.example", "x"), (2, " B", "C", None, "x")], schema)
    new = old.where("customer_id = 2")
    tables.load_members(old, "members_test", f"{scratch}/members")
    for _ in range(2):
        assert [tuple(r) for r in tables.load_members(new, "members_test").collect()] == [(2, " B", "C", None, None)]
        assert [tuple(r) for r in spark.table("members_test_vw").collect()] == [(2, " B", "C", "*********")]


def test_employee_migrations_run_twice(spark, scratch):
    seed = spark.createDataFrame([(1, "Ann", "1990-01-02", "900-00-0000", "Ops")], "id long, name string, dob string, ssn string, department string")
    for _ in range(2):
        rows = tables.apply_employee_migrations(spark, seed, f"{scratch}/employee", "employee_twice", "employee_twice_vw").collect()
        assert [tuple(r) for r in rows] == [(1, "Ann", date(1990, 1, 2), "*********", "Ops")]
    assert spark.table("employee_twice").columns[-1] == "created_at"
