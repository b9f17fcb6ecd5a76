"""Reports against values worked out by hand. All rows are made up for these tests."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from wharf.operators import costs, replication, sales, tables, workload

ORDERS = "order_id long, order_ts timestamp_ntz, order_total decimal(18,2), city string, country string"


def rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.fixture()
def orders(spark):
    first, second = datetime(2025, 5, 1, 9, 59), datetime(2025, 5, 2, 9)
    return spark.createDataFrame(
        [
            (1, first, D("10.00"), "Ayr", "A"), (1, first, D("10.00"), "Ayr", "A"), (2, second, D("5.01"), "Ayr", "B"),
            (3, datetime(2025, 5, 1, 0), None, None, "B"), (4, second, D("-1.00"), "Bo", "B"),
        ],
        ORDERS,
    )


def test_daily_revenue(orders):
    assert rows(sales.daily_revenue(orders)) == [(date(2025, 5, 1), D("20.00"), 2), (date(2025, 5, 2), D("4.01"), 2)]


def test_revenue_by_country(orders):
    assert rows(sales.revenue_by_country(orders)) == [("A", D("20.00"), 1), ("B", D("4.01"), 3)]


def test_top_cities(orders):
    # A city without any total sorts first: NULL counts as the largest value.
    assert rows(sales.top_cities(orders, 3)) == [
        (None, "B", None, 1, None), ("Ayr", "A", D("20.00"), 1, "Ayr, A"), ("Ayr", "B", D("5.01"), 1, "Ayr, B"),
    ]


def test_orders_by_hour(orders):
    assert rows(sales.orders_by_hour(orders)) == [(0, 1, None), (9, 3, D("6.00"))]


def test_ingest_summary(spark):
    day = datetime(2025, 5, 1, 23)
    copies = spark.createDataFrame(
        [
            (day, "Loaded", "D", "S", "T", None, 10, 11, 1024), (day, "Loaded", "D", "S", "T", None, None, 1, None),
            (day, "Loaded", "D", "S", "T", "P", 1, 1, 2048), (day, "Loaded", "D", "S", "T", None, 2, 2, 1024),
        ],
        "last_load_time timestamp_ntz, status string, table_catalog_name string, table_schema_name string, table_name string, "
        "pipe_name string, row_count long, row_parsed long, file_size long",
    )
    found = {r.ingest_method: r for r in workload.ingest_summary(copies).collect()}
    bulk, pipe = found[workload.COPY_METHOD], found[workload.PIPE_METHOD]
    assert (bulk.load_date, bulk.row_count, bulk.rows_parsed, bulk.avg_file_size_bytes) == (date(2025, 5, 1), 12, 14, 1024.0)
    assert (bulk.total_file_size_bytes, bulk.total_file_size_kb, bulk.total_file_size_mb) == (2048, 2.0, 2 / 1024)
    assert (pipe.row_count, pipe.total_file_size_kb) == (1, 2.0)


QUERIES = "query_id string, user_name string, warehouse_name string, query_type string, start_time timestamp_ntz, partitions_scanned long, partitions_total long"


def test_heavy_scanners(spark):
    now = datetime(2025, 12, 1)
    queries = spark.createDataFrame(
        [
            ("1", "u", "W", "SELECT", now, 1, 2), ("2", "u", "W", "SELECT", now, 5, 0), ("3", "u", None, "SELECT", now, 3, 4),
            ("4", "u", "W", "SELECT", datetime(2025, 11, 16, 23), 9, 9), ("5", "v", "W", "SELECT", datetime(2025, 11, 17), None, None),
        ],
        QUERIES,
    )
    assert rows(workload.heavy_scanners(queries)) == [("u", None, 0.75), ("u", "W", 0.25), ("v", "W", 0.0)]


def test_full_scan_queries(spark):
    now = datetime(2025, 12, 1)
    queries = spark.createDataFrame(
        [
            ("1", "u", "W", "SELECT", now, 95, 100), ("2", "u", "W", "SELECT", now, 96, 100), ("3", "u", "W", "CREATE_TABLE", now, 99, 99),
            ("4", "u", "W", None, now, 99, 99), ("5", "u", "W", "SELECT", datetime(2025, 11, 30, 11, 59), 99, 99), ("6", "u", "W", "INSERT", now, 960, 1000),
        ],
        QUERIES,
    )
    assert [r.query_id for r in workload.full_scan_queries(queries).collect()] == ["6", "2"]
    assert [r.query_id for r in workload.full_scan_queries(queries, n=1).collect()] == ["6"]


def test_dangling_references(spark):
    objects = spark.createDataFrame(
        [
            (1, "VIEW", "V", "D.S", ["D.S.T", "D.S.T", "D.S.GONE", "D.S.W"], "RG_PRIMARY"), (2, "TABLE", "T", "D.S", None, None),
            (3, "VIEW", "W", "D.S", ["D.S.V"], "RG_PRIMARY"), (4, "VIEW", "X", "D.S", ["D.S.T"], "OTHER"),
        ],
        "object_id long, object_kind string, object_name string, container string, depends_on array<string>, replication_group string",
    )
    assert sorted(rows(replication.dangling_references(objects))) == [(1, "VIEW", "D.S.V", "D.S.GONE", False), (1, "VIEW", "D.S.V", "D.S.T", True)]


def test_share_holds_only_listed_tables(spark, scratch):
    some = spark.createDataFrame([(1,), (2,)], "k long")
    assert rows(replication.publish_share(spark, {"nation": some, "orders": some}, f"{scratch}/share")) == [("nation", 2)]
    assert rows(spark.read.parquet(f"{scratch}/share/nation").orderBy("k")) == [(1,), (2,)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        replication.publish_share(spark, {"nation": some.limit(1)}, f"{scratch}/share")


def test_snapshot_leaves_existing_copies_alone(spark, scratch):
    old, new = spark.createDataFrame([(1,)], "k long"), spark.createDataFrame([(1,), (2,)], "k long")
    assert rows(tables.snapshot_tables(spark, {"a": old}, scratch)) == [("a", True, 1)]
    assert rows(tables.snapshot_tables(spark, {"a": new, "b": new}, scratch)) == [("a", False, 1), ("b", True, 2)]


METERED = "service_type string, name string, start_time timestamp_ntz, credits_used decimal(38,9), credits_used_cloud_services decimal(38,9)"
STATEMENTS = (
    "warehouse_name string, start_time timestamp_ntz, bytes_scanned long, bytes_spilled_to_remote_storage long, percentage_scanned_from_cache double"
)


@pytest.fixture()
def metered(spark):
    day, hour = datetime(2025, 12, 1), D("0.5")
    return spark.createDataFrame(
        [
            ("WAREHOUSE_METERING", "W", day, D("1.25"), hour), ("WAREHOUSE_METERING", "W", day, D("1.25"), hour),
            ("WAREHOUSE_METERING", "W", datetime(2025, 11, 2, 23, 59), None, hour), ("PIPE", "W", day, D("7"), D("0")),
        ],
        METERED,
    )


@pytest.fixture()
def statements(spark):
    day = datetime(2025, 12, 1, 8)
    return spark.createDataFrame(
        [("W", day, 100, 201, 0.5), ("W", day, 300, 600, 1.0), ("V", day, 0, 0, None), (None, day, 9, 99, 0.0), ("W", datetime(2025, 10, 1), 1, 9, 0.0)],
        STATEMENTS,
    )


def test_daily_service_credits(metered):
    assert rows(workload.daily_service_credits(metered)) == [
        ("PIPE", date(2025, 12, 1), D("7"), D("0"), 1),
        ("WAREHOUSE_METERING", date(2025, 11, 2), None, D("0.5"), 1),
        ("WAREHOUSE_METERING", date(2025, 12, 1), D("2.5"), D("1.0"), 2),
    ]


def test_warehouse_daily_usage(metered, statements):
    assert rows(workload.warehouse_daily_usage(metered, statements)) == [
        ("V", date(2025, 12, 1), None, 1, 0),
        ("W", date(2025, 10, 1), None, 1, 1),
        ("W", date(2025, 11, 2), None, 0, 0),
        ("W", date(2025, 12, 1), D("2.5"), 2, 400),
    ]


def test_warehouse_tuning_report(spark, metered, statements):
    objects = spark.createDataFrame(
        [(1, "WAREHOUSE", "W", None, "S"), (2, "WAREHOUSE", "idle", None, None), (3, "WAREHOUSE", "V", datetime(2025, 1, 1), "S"), (4, "USER", "W", None, None)],
        "object_id long, object_kind string, object_name string, deleted_on timestamp_ntz, size string",
    )
    load = spark.createDataFrame(
        [("W", datetime(2025, 12, d), datetime(2025, 12, d, 0, 5), D("1"), D(queued), D("0")) for d, queued in ((1, "0.5"), (2, "0.1"), (3, "0"))],
        "warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, avg_running decimal(38,9), avg_queued_load decimal(38,9), avg_blocked decimal(38,9)",
    )
    found = {r.object_id: tuple(r)[1:] for r in costs.warehouse_tuning_report(objects, statements, load, metered).collect()}
    assert found.keys() == {1, 2}
    assert found[1] == ("W", "S", D("2.5"), 2, 1, pytest.approx(0.875), 2, True, True)
    assert found[2] == ("idle", None, None, 0, 0, None, 0, False, False)


def test_approximate_customers_per_day(spark):
    first, second = datetime(2025, 5, 1, 23), datetime(2025, 5, 2)
    header = spark.createDataFrame([(first, 1), (first, 1), (first, 2), (first, None), (second, None)], "order_ts timestamp_ntz, customer_id long")
    assert rows(sales.approx_daily_unique_customers(header)) == [(date(2025, 5, 1), 2), (date(2025, 5, 2), 0)]
