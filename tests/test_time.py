from datetime import date, datetime

from wharf.functions import time as t


def test_month_before_keeps_time_and_clamps():
    assert t.month_before(datetime(2025, 12, 31, 12, 0)) == datetime(2025, 11, 30, 12, 0)
    assert t.month_before(datetime(2024, 3, 31, 8, 30)) == datetime(2024, 2, 29, 8, 30)
    assert t.month_before(datetime(2025, 1, 15)) == datetime(2024, 12, 15)
    assert t.year_before(datetime(2024, 2, 29, 1)) == datetime(2023, 2, 28, 1)


def test_next_midnight():
    assert t.next_midnight_at_or_after(datetime(2025, 11, 30, 12)) == datetime(2025, 12, 1)
    assert t.next_midnight_at_or_after(datetime(2025, 11, 30)) == datetime(2025, 11, 30)


def test_date_cutoffs_match_date_semantics(spark):
    rows = [(datetime(2025, 11, 29, 23, 59, 59),), (datetime(2025, 11, 30, 12),), (datetime(2025, 12, 1),),
            (datetime(2025, 11, 17),), (datetime(2025, 11, 16, 23),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    m = datetime(2025, 11, 30, 12)
    got = {r.ts for r in df.where(t.date_at_or_after("ts", m)).collect()}
    assert got == {datetime(2025, 12, 1)}
    got = {r.ts for r in df.where(t.date_after("ts", date(2025, 11, 16))).collect()}
    assert datetime(2025, 11, 16, 23) not in got and datetime(2025, 11, 17) in got
