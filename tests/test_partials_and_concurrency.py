"""Stored daily sales results against the plain reports, and running statements against a count at every instant."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pytest

from wharf.operators import concurrency, sales_partials
from wharf.plans import sales, workload

BASE = "order_id long, order_ts timestamp_ntz, location_id long, truck_id long, customer_id long, order_total decimal(18,2), city string, country string"


def test_ids_seen_on_several_days_count_once(spark):
    day = datetime(2025, 12, 30)
    rows = [
        (1, day, 1, 9, 70_000, Decimal("10.00"), "Ayr", "A"), (1, day + timedelta(hours=30), 1, 9, 70_000, Decimal("5.01"), "Ayr", "A"),
        (2, day - timedelta(days=20), 2, 9, None, None, "Ayr", "A"), (3, day, 3, -9, 70_000, Decimal("1.00"), None, "A"),
        (None, day - timedelta(days=900), 4, 8, 0, Decimal("-2.00"), "Ayr", "B"),
    ]
    partials = sales_partials.daily_partials(spark.createDataFrame(rows, BASE))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sales_partials.period_figures(partials, "2025-12-31 12:00:00").collect()}
    week, ayr = (2, Decimal("16.01"), Decimal("5.34"), 1, 2, 2), (1, Decimal("15.01"), Decimal("7.51"), 1, 1, 1)
    assert found["Last 7 Days", None, None] == week
    assert found["Last 7 Days", "Ayr", "A"] == ayr
    assert found["Last 30 Days", "Ayr", "A"] == (2, *ayr[1:4], 2, 1)
    assert found["All Time", "Ayr", "B"] == (0, Decimal("-2.00"), Decimal("-2.00"), 1, 1, 1)
    assert found["All Time", None, None] == (3, Decimal("14.01"), Decimal("3.50"), 2, 4, 3)
    assert len(found) == 11
    later = sales_partials.period_figures(partials, "2035-01-01", {"week": "7d"}).collect()
    assert [tuple(r) for r in later] == [("week", None, None, 0, None, None, 0, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_period_equals_the_plain_report(spark, data_root, folder):
    folder = str(data_root / folder)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sales.sales_period_partials(spark, folder).collect()}
    for name, period in sales_partials.PERIODS.items():
        assert found[name, None, None] == tuple(sales.sales_kpis(spark, folder, period=period).first())
    places = [place for place in found if place[0] == "Last Year" and place[1]]
    assert len(places) > 10
    for name, city, country in places[:4]:
        assert found[name, city, country] == tuple(sales.sales_kpis(spark, folder, period="1y", city=city, country=country).first())


def peaks_by_count(runs):
    """The peak per warehouse and day, by counting the runs at every instant at which one starts."""
    found = {}
    for warehouse in {w for w, _, _ in runs}:
        own = [(a, b) for w, a, b in runs if w == warehouse and a < b]
        days = {(a + timedelta(days=k)).date() for a, b in own for k in range((b - a).days + 2)}
        for day in days:
            midnight = datetime.combine(day, datetime.min.time())
            instants = {midnight, *(a for a, _ in own if a.date() == day)}
            peak = min((-sum(a <= t < b for a, b in own), t) for t in instants)
            if peak[0]:
                found[warehouse, day] = (-peak[0], peak[1])
    return found


def test_peaks_against_a_count_at_every_instant(spark):
    rng = random.Random(3)
    start = datetime(2025, 3, 1)
    runs = []
    for _ in range(400):
        begun = start + timedelta(minutes=30 * rng.randrange(48 * 5))
        runs.append((rng.choice("AAAB"), begun, begun + timedelta(minutes=30 * rng.choice([0, 1, 1, 2, 5, 48, 100]))))
    rows = [(str(i), w, a, b if i % 3 else None, int((b - a).total_seconds() * 1000)) for i, (w, a, b) in enumerate(runs)]
    rows += [*rows[:50], ("x", None, start, None, 5)]
    queries = spark.createDataFrame(rows, "query_id string, warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, total_elapsed_time long")
    found = {(r.warehouse_name, r.usage_date): (r.peak_queries, r.peak_time) for r in concurrency.peak_concurrency(queries).collect()}
    assert found == peaks_by_count(runs)
    assert concurrency.peak_concurrency(queries.limit(0)).count() == 0


def test_peaks_of_the_query_history(spark, data_root):
    table = f"{data_root}/odd/query_history.parquet"
    runs = duckdb.sql(
        f"""select warehouse_name, start_time, coalesce(end_time, start_time + to_milliseconds(total_elapsed_time))
            from (select distinct on (query_id) * from '{table}') where warehouse_name is not null and start_time is not null"""
    ).fetchall()
    rows = workload.peak_warehouse_concurrency(spark, f"{data_root}/odd").collect()
    assert Counter((r.warehouse_name, r.usage_date, r.peak_queries, r.peak_time) for r in rows) == Counter(
        (*key, *value) for key, value in peaks_by_count([r for r in runs if r[2] is not None]).items()
    )
