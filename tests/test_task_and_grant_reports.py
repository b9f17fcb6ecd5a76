"""Task audits, queued load and expanded grants on small rows with expected values written by hand."""

from datetime import datetime
from decimal import Decimal

from wharf.operators import access, audits, governance, sales, workload
from wharf.streaming.batch_log import read_log, write_batch

AS_OF = "2025-12-31 12:00:00"


def test_task_runs(spark):
    rows = [
        (1, "FAILED", datetime(2025, 12, 24, 12), datetime(2025, 12, 24, 13)),
        (2, "FAILED", datetime(2025, 12, 24, 11, 59), None),
        (3, "FAILED_AND_AUTO_SUSPENDED", datetime(2025, 12, 30), None),
        (4, "SUCCEEDED", datetime(2025, 12, 30, 10, 0, 0, 900_000), datetime(2025, 12, 30, 10, 0, 1, 100_000)),
        (5, "SUCCEEDED", datetime(2025, 12, 30), None),
        (6, "SUCCEEDED", None, datetime(2025, 12, 30)),
    ]
    tasks = spark.createDataFrame(rows, "run_id long, state string, query_start_time timestamp_ntz, completed_time timestamp_ntz")
    assert [r.run_id for r in audits.failed_tasks(tasks, AS_OF).collect()] == [1]
    assert [(r.run_id, r.duration_seconds) for r in audits.long_running_tasks(tasks, AS_OF).collect()] == [(5, None), (4, 1)]


def test_queued_days_need_a_queue(spark):
    rows = [
        (datetime(2025, 12, 1, 1), "A", "1.5", "0.25"),
        (datetime(2025, 12, 1, 2), "A", None, "0.25"),
        (datetime(2025, 12, 2, 2), "A", "9", "0"),
        (datetime(2025, 11, 30, 23), "A", "9", "9"),
    ]
    rows = [(t, w, *(None if x is None else Decimal(x) for x in loads)) for t, w, *loads in rows]
    load = spark.createDataFrame(rows, "start_time timestamp_ntz, warehouse_name string, avg_running decimal(38,9), avg_queued_load decimal(38,9)")
    found = [tuple(r) for r in workload.queued_days(load, AS_OF).collect()]
    assert found == [(datetime(2025, 12, 1).date(), "A", Decimal("1.5"), Decimal("0.5"))]


def test_effective_privileges(spark, scratch):
    early, grant, late = datetime(2024, 1, 1), datetime(2024, 6, 1), datetime(2024, 9, 1)
    objects = spark.createDataFrame(
        [
            (1, "ROLE", "BOSS", None, early, None, ["CLERK"]),
            (2, "ROLE", "CLERK", None, early, None, []),
            (3, "ROLE", "GONE", None, early, late, []),
            (10, "TABLE", "OLD", "DB.S", early, None, None),
            (11, "TABLE", "NEW", "DB.S", late, None, None),
            (12, "TABLE", "DROPPED", "DB.S", early, late, None),
            (13, "TABLE", "OTHER", "DB2.S", early, None, None),
        ],
        "object_id long, object_kind string, object_name string, container string, created_on timestamp_ntz, "
        "deleted_on timestamp_ntz, granted_roles array<string>",
    )
    grants = spark.createDataFrame(
        [
            ("CLERK", ["SELECT", "SELECT", None], "ALL", "TABLE", "DB", grant),
            ("CLERK", ["SELECT"], "OBJECT", "TABLE", "DB.S.OLD", grant),
            ("BOSS", ["INSERT"], "FUTURE", "TABLE", "DB.S", grant),
            ("GONE", ["SELECT"], "OBJECT", "TABLE", "DB.S.OLD", grant),
        ],
        "role string, privileges array<string>, scope string, object_kind string, target string, granted_at timestamp_ntz",
    )
    closure = access.role_closure(access.role_edges(objects), scratch)
    found = sorted((r.role, r.privilege, r.object_name) for r in access.effective_privileges(grants, objects, closure).collect())
    assert found == [("BOSS", "INSERT", "DB.S.NEW"), ("BOSS", "SELECT", "DB.S.OLD"), ("CLERK", "SELECT", "DB.S.OLD")]


def test_row_filter_reaches_the_scan_without_a_shuffle(spark):
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "c_custkey long, c_mktsegment string")
    mapping = spark.createDataFrame([("R", "A"), ("R", "A"), ("Q", "B")], "sales_role string, market_segment string")
    seen = governance.segment_row_filter(customers, "R", mapping)
    assert [r.c_custkey for r in seen.collect()] == [1]
    assert "Exchange" not in seen._jdf.queryExecution().executedPlan().toString()


def test_one_location_name_filters_alone(spark):
    base = spark.createDataFrame([("X", "P"), ("X", "Q"), ("Y", "P")], "city string, country string")
    assert sales.filter_location(base, city="X").count() == 2
    assert sales.filter_location(base, country="P").count() == 2
    assert sales.filter_location(base, "X", "P").count() == 1


def test_a_half_written_batch_never_counts(spark, scratch):
    whole, half = spark.range(5), spark.range(2)
    half.write.parquet(f"{scratch}/log/rows/batch_id=0/attempt=0000")  # as a lost run leaves it, without a note
    assert read_log(spark, f"{scratch}/log", whole.schema).count() == 0
    write_batch(whole, f"{scratch}/log", 0)
    write_batch(whole, f"{scratch}/log", 0)
    assert read_log(spark, f"{scratch}/log", whole.schema).count() == 5
