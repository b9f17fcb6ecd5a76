from datetime import datetime
from decimal import Decimal

from wharf.operators import sales, workload
from wharf.streaming import jobs

HEADER = "order_id bigint, location_id bigint, order_ts timestamp_ntz, order_total decimal(18,2)"


def _rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_daily_revenue_stream_survives_restart_and_late_rows(spark, scratch):
    location = _rows(spark, [(1, 10, 100), (2, 10, 101)], "location_id bigint, city_id int, country_id int")
    city = _rows(spark, [(10, "C")], "city_id int, city string")
    country = _rows(spark, [(100, "A"), (101, "B")], "country_id int, country string")
    batches = [
        [(1, 1, datetime(2025, 1, 2, 9), Decimal("1.00")), (1, 1, datetime(2025, 1, 2, 9), Decimal("1.00"))],
        [(2, 2, datetime(2025, 1, 1, 9), None), (3, 9, datetime(2025, 1, 1, 9), Decimal("7.00"))],
        [(1, 1, datetime(2025, 1, 2, 9), Decimal("2.50")), (4, 1, datetime(2024, 12, 31, 23), Decimal("0.10"))],
    ]
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    schema = _rows(spark, batches[0], HEADER).schema
    for i, batch in enumerate(batches):
        _rows(spark, batch, HEADER).coalesce(1).write.parquet(f"{landing}/part={i}")
        stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
        jobs.run_daily_revenue_stream(stream, location, city, country, state)
    # A run with nothing new changes nothing.
    jobs.run_daily_revenue_stream(spark.readStream.schema(schema).parquet(f"{landing}/*"), location, city, country, state)
    got = sorted((tuple(r) for r in jobs.daily_revenue_table(spark, state).collect()), key=repr)
    everything = _rows(spark, [r for b in batches for r in b], HEADER)
    base = everything.join(sales.location_geography(location, city, country), "location_id")
    batch = base.groupBy(base.order_ts.cast("date").alias("d"), "country").agg(
        sales.money_sum("order_total"), sales.F.count_distinct("order_id"))
    assert got == sorted((tuple(r) for r in batch.collect()), key=repr)


def test_ingest_summary_stream_equals_batch(spark, scratch):
    schema = ("file_name string, last_load_time timestamp_ntz, status string, table_catalog_name string, "
              "table_schema_name string, table_name string, pipe_name string, row_count bigint, row_parsed bigint, "
              "file_size bigint")
    rows = [("f1", datetime(2025, 1, 1, 1), "Loaded", "D", "S", "T", None, 10, 10, 100),
            ("f1", datetime(2025, 1, 1, 1), "Loaded", "D", "S", "T", None, 10, 10, 100),
            ("f2", datetime(2025, 1, 1, 2), "Load failed", "D", "S", "T", "P", None, 3, None),
            ("f3", datetime(2024, 12, 31, 2), "Loaded", "D", "S", "T", "P", 5, 5, 7)]
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    for i, chunk in enumerate([rows[:2], rows[2:]]):
        _rows(spark, chunk, schema).coalesce(1).write.parquet(f"{landing}/part={i}")
        stream = spark.readStream.schema(_rows(spark, rows, schema).schema).parquet(f"{landing}/*")
        jobs.run_ingest_summary_stream(stream, state)
    got = [tuple(r) for r in jobs.ingest_summary_table(spark, state).collect()]
    assert got == [tuple(r) for r in workload.ingest_summary(_rows(spark, rows, schema)).collect()]


def test_a_file_sent_twice_loads_once(spark, scratch):
    """Made-up staged lines; the second delivery repeats a file and brings a new one."""
    fields = ",".join(["Ann", "Lee", *[""] * 19])

    def send(*names):
        lines = [(name, number, text) for name in names for number, text in enumerate(["header", fields, fields, "broken"], 1)]
        _rows(spark, lines, "file_name string, line_number long, line string").coalesce(1).write.mode("append").parquet(f"{scratch}/stage")

    def load():
        staged = spark.readStream.schema("file_name string, line_number long, line string").parquet(f"{scratch}/stage")
        jobs.run_hr_incremental_load(staged, f"{scratch}/loaded", f"{scratch}/bad", f"{scratch}/state")
        return spark.read.parquet(f"{scratch}/loaded").count(), spark.read.parquet(f"{scratch}/bad").count()

    send("a.csv")
    assert load() == (2, 1)
    send("a.csv", "b.csv")
    assert load() == (4, 2)
    assert load() == (4, 2)
