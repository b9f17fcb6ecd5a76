from datetime import datetime
from decimal import Decimal

from wharf.operators import audits, workload

OBJ = ("object_id bigint, object_kind string, object_name string, container string, created_on timestamp_ntz, "
       "deleted_on timestamp_ntz, size string, auto_resume string, auto_suspend int, resource_monitor string, "
       "last_success_login timestamp_ntz, stale boolean, granted_roles array<string>, depends_on array<string>, "
       "replication_group string, parameters array<string>")
T0 = datetime(2020, 1, 1)
AS_OF = "2024-03-31 10:00:00"  # M clamps to 2024-02-29 10:00


def obj(i, kind, name, **kw):
    row = dict(object_id=i, object_kind=kind, object_name=name, container=None, created_on=T0, deleted_on=None,
               size=None, auto_resume=None, auto_suspend=None, resource_monitor=None, last_success_login=None,
               stale=None, granted_roles=None, depends_on=None, replication_group=None, parameters=None)
    row.update(kw)
    return tuple(row.values())


def objects(spark):
    return spark.createDataFrame([
        obj(1, "WAREHOUSE", "WH_A", size="XS", auto_resume="false", auto_suspend=None, resource_monitor="null",
            parameters=["STATEMENT_TIMEOUT_IN_SECONDS=600"]),
        obj(2, "WAREHOUSE", "WH_B", size="S", auto_resume="FALSE", auto_suspend=90, resource_monitor=None,
            parameters=["STATEMENT_TIMEOUT_IN_SECONDS=0"]),
        obj(3, "WAREHOUSE", "WH_C", size="M", auto_resume="true", auto_suspend=0, resource_monitor="NULL"),
        obj(4, "USER", "U_OLD", last_success_login=datetime(2024, 2, 29, 9, 59)),
        obj(5, "USER", "U_EDGE", last_success_login=datetime(2024, 2, 29, 10, 0)),
        obj(6, "USER", "U_NEVER", deleted_on=T0),
        obj(7, "ROLE", "R_EDGE"),
        obj(8, "ROLE", "R_BUSY"),
        obj(9, "ROLE", "R_GONE", deleted_on=T0),
        obj(10, "STREAM", "S1", stale=True),
        obj(11, "STREAM", "S2", stale=None),
        obj(12, "ACCOUNT", "ACME", parameters=["STATEMENT_TIMEOUT_IN_SECONDS=3600", "TIMEZONE=UTC", "X_TIMEOUT=a=b"]),
        obj(13, "USER", "U_T", parameters=["STATEMENT_TIMEOUT_IN_SECONDS=300"]),
    ], OBJ)


Q = ("query_id string, query_type string, user_name string, role_name string, warehouse_name string, "
     "start_time timestamp_ntz, execution_time bigint, bytes_scanned bigint, bytes_spilled_to_remote_storage bigint, "
     "percentage_scanned_from_cache double, partitions_scanned bigint, partitions_total bigint, total_elapsed_time bigint, "
     "warehouse_size string, query_text string, end_time timestamp_ntz")


def queries(spark):
    rows = [
        ("q1", "SELECT", "U_T", "R_EDGE", "WH_A", datetime(2024, 2, 29, 10, 0), 100, 0, 10, None, 96, 100, 1000),
        ("q2", "SELECT", "U_T", "R_BUSY", "WH_A", datetime(2024, 3, 1, 0, 0), 300, 100, 0, 0.5, 95, 100, 2000),
        ("q3", "CREATE_TABLE", "U_T", None, "WH_A", datetime(2024, 3, 2), 200, 300, 700, 1.0, 10, 10, 3000),
        ("q4", None, "U_X", "R_BUSY", "WH_B", datetime(2024, 3, 2), 200, 100, 250, None, 1, 0, 1500),
        ("q4", None, "U_X", "R_BUSY", "WH_B", datetime(2024, 3, 2), 200, 100, 250, None, 1, 0, 1500),
    ]
    return spark.createDataFrame([r + ("XS", "select 1 -- é\n" * 8, None) for r in rows], Q)


def test_warehouse_settings(spark):
    o = objects(spark)
    assert [r.warehouse_name for r in audits.warehouses_without_auto_resume(o).collect()] == ["WH_A"]
    assert sorted(r.warehouse_name for r in audits.warehouses_without_auto_suspend(o).collect()) == ["WH_A", "WH_C"]
    assert [r.warehouse_name for r in audits.warehouses_without_resource_monitor(o).collect()] == ["WH_A"]
    t = audits.warehouse_suspend_timeouts(o).collect()
    assert [(r.warehouse_name, r.auto_suspend_min) for r in t] == [("WH_A", None), ("WH_B", 2), ("WH_C", 0)]


def test_login_and_role_cutoffs(spark):
    o, q = objects(spark), queries(spark)
    assert [r.object_name for r in audits.idle_users(o, AS_OF).collect()] == ["U_OLD"]
    assert [r.object_name for r in audits.never_logged_in_users(o).collect()] == ["U_NEVER", "U_T"]
    # R_EDGE ran only exactly at M, so it is idle; R_GONE is deleted.
    assert [r.object_name for r in audits.idle_roles(o, q, AS_OF).collect()] == ["R_EDGE"]
    assert [r.object_name for r in audits.stale_streams(o).collect()] == ["S1"]


def test_shared_warehouses_drop_boundary_day(spark):
    rows = audits.shared_warehouses(queries(spark), AS_OF).collect()
    # q1 starts on M's date, which reads as midnight before M: it drops out.
    assert [(r.warehouse_name, r.role_name, r.count_of_queries, r.roles_per_warehouse) for r in rows] == []
    rows = audits.shared_warehouses(queries(spark), "2024-03-31 00:00:00").collect()
    assert {(r.role_name, r.roles_per_warehouse) for r in rows} == {("R_EDGE", 2), ("R_BUSY", 2), (None, 2)}


def test_timeouts_and_parameter_search(spark):
    t = audits.effective_statement_timeouts(queries(spark), objects(spark)).collect()
    got = {(r.user_name, r.warehouse_name): (r.user_timeout, r.warehouse_timeout, r.effective_timeout_sec) for r in t}
    assert got == {("U_T", "WH_A"): (300, 600, 300), ("U_X", "WH_B"): (None, 0, 3600)}
    p = audits.parameter_search(objects(spark)).collect()
    assert {(r.key, r.value) for r in p} == {("STATEMENT_TIMEOUT_IN_SECONDS", "3600"), ("X_TIMEOUT", "a=b")}


def test_findings_have_one_row_per_check_and_object(spark):
    metering = spark.createDataFrame([("WAREHOUSE_METERING", "WH_B", datetime(2024, 3, 5), Decimal("1.0"))],
                                     "service_type string, name string, start_time timestamp_ntz, credits_used decimal(38,9)")
    f = audits.account_audit_findings(objects(spark), queries(spark), metering, AS_OF).collect()
    pairs = [(r.check, r.object_id) for r in f]
    assert len(pairs) == len(set(pairs))
    assert ("idle_warehouse", 1) in pairs and ("idle_warehouse", 2) not in pairs


def test_workload_filters(spark):
    q = queries(spark)
    spill = workload.spill_heavy_queries(q).collect()
    assert [(r.query_id, r.spilling_read_ratio) for r in spill] == [("q1", None), ("q4", 2.5), ("q4", 2.5), ("q3", 700 / 300)]
    users = workload.full_scan_users(q, AS_OF).collect()
    # q1 is exactly at M (kept), q2 is exactly 95 % (not more), q3 is a CREATE statement.
    assert [(r.user_name, r.count_of_queries) for r in users] == [("U_T", 1)]
    top = workload.top_remote_spillers(q, AS_OF, n=2).collect()
    assert [r.query_id for r in top] == ["q3", "q4"]
    assert len(top[0].partial_query_text) == 50 and top[0].total_elapsed_time == 3.0
    cache = {r.warehouse_name: r.percent_scanned_from_cache for r in workload.cache_usage(q, AS_OF).collect()}
    assert cache["WH_A"] == (100 * 0.5 + 300 * 1.0) / 400


def test_weekly_credits_divide_by_active_days(spark):
    m = spark.createDataFrame([
        ("PIPE", datetime(2024, 12, 30, 1), Decimal("1.0")),  # Monday of the week spanning New Year
        ("PIPE", datetime(2024, 12, 30, 5), Decimal("2.0")),
        ("PIPE", datetime(2025, 1, 2, 5), Decimal("5.0")),
        ("PIPE", datetime(2025, 1, 3, 5), None),
        ("REPLICATION", datetime(2025, 1, 3, 5), Decimal("9.0")),
    ], "service_type string, start_time timestamp_ntz, credits_used decimal(38,9)")
    rows = workload.weekly_credits(m, "PIPE", "2025-06-01 00:00:00").collect()
    assert [(str(r.week_start), r.avg_daily_credits) for r in rows] == [("2024-12-30", 4.0)]
    both = workload.weekly_credits(m, None, "2025-06-01 00:00:00").collect()
    assert [(r.service_type, r.avg_daily_credits) for r in both] == [("PIPE", 4.0), ("REPLICATION", 9.0)]
