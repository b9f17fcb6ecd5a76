from collections import Counter
from datetime import datetime
from decimal import Decimal

from wharf.operators import sales

HEADER = ("order_id bigint, truck_id bigint, location_id bigint, customer_id bigint, order_channel string, "
          "order_ts timestamp_ntz, order_total decimal(18,2)")


def _dims(spark):
    location = spark.createDataFrame([(1, 10, 100), (2, 11, 100), (3, None, 101), (4, 12, 999)],
                                     "location_id bigint, city_id int, country_id int")
    # City names with a comma, an apostrophe and one name in two countries are made up for the test.
    city = spark.createDataFrame([(10, "Port Ash, North"), (11, "O'Vale"), (12, "Twin")], "city_id int, city string")
    country = spark.createDataFrame([(100, "Aland"), (101, "Borea")], "country_id int, country string")
    return location, city, country


def _header(spark, rows):
    return spark.createDataFrame(rows, HEADER)


def _base(spark, rows, **kw):
    location, city, country = _dims(spark)
    return sales.base_rows(_header(spark, rows), location, city, country, as_of="2025-12-31 12:00:00", **kw)


ROWS = [
    (1, 7, 1, 50, "Web", datetime(2025, 12, 30, 9), Decimal("10.00")),
    (1, 7, 1, 50, "Web", datetime(2025, 12, 30, 9), Decimal("10.00")),  # exact repeat
    (2, 7, 2, None, None, datetime(2025, 12, 1, 0), Decimal("0.01")),  # first instant of the period
    (3, 8, 2, 51, "Unknown", datetime(2025, 12, 2, 9), None),
    (4, 8, 1, 52, "web", datetime(2025, 11, 30, 23, 59), Decimal("99.00")),  # just before the period
    (5, 9, 3, 53, "Web", datetime(2025, 12, 5, 1), Decimal("5.00")),  # location without a city
    (6, 9, 4, 53, "Web", datetime(2025, 12, 5, 1), Decimal("5.00")),  # unknown country
    (7, 9, 1, 54, "web", datetime(2025, 12, 31, 23), Decimal("-3.00")),  # refund, after as_of
]


def test_base_rows_apply_period_and_inner_joins(spark):
    got = Counter(r.order_id for r in _base(spark, ROWS).collect())
    assert got == Counter({1: 2, 2: 1, 3: 1, 7: 1})


def test_kpis_count_distinct_and_exact_mean(spark):
    row = sales.sales_kpis(_base(spark, ROWS)).first()
    assert row.total_orders == 4
    assert row.total_revenue == Decimal("17.01")
    # 17.01 over 4 non-NULL totals is 4.2525, which rounds half up to 4.25.
    assert row.avg_order_value == Decimal("4.25")
    assert (row.unique_customers, row.active_locations, row.active_trucks) == (3, 2, 3)


def test_kpis_on_empty_input(spark):
    row = sales.sales_kpis(_base(spark, ROWS[:1], period="7d").where("false")).first()
    assert row.total_orders == 0 and row.total_revenue is None and row.avg_order_value is None


def test_rounded_mean_half_up_both_signs(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),), (Decimal("-0.03"),), (Decimal("-0.02"),)],
                               "v decimal(18,2)")
    assert df.limit(2).agg(sales.money_mean("v")).first()[0] == Decimal("0.01")  # 0.005 -> 0.01
    assert df.where(F.col("v") < 0).agg(sales.money_mean("v")).first()[0] == Decimal("-0.03")  # -0.025 -> -0.03


def test_channels_merge_null_with_unknown_and_keep_case(spark):
    got = {r.channel: r.order_count for r in sales.orders_by_channel(_base(spark, ROWS)).collect()}
    assert got == {"Web": 1, "Unknown": 2, "web": 1}
    shares = sales.channel_order_share(sales.orders_by_channel(_base(spark, ROWS))).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12


def test_location_filter_and_labels(spark):
    base = _base(spark, ROWS, city_name="Port Ash, North", country_name="Aland")
    assert Counter(r.order_id for r in base.collect()) == Counter({1: 2, 7: 1})
    options = sales.location_options(_base(spark, ROWS)).collect()
    assert [(r.city, r.country, r.label) for r in options] == [
        ("O'Vale", "Aland", "O'Vale, Aland"), ("Port Ash, North", "Aland", "Port Ash, North, Aland")]


def test_top_items_weight_lines_by_repeated_headers(spark):
    base = _base(spark, ROWS)
    detail = spark.createDataFrame(
        [(1, 500, 2, Decimal("4.00")), (1, 501, 1, Decimal("6.00")), (3, 500, 1, None), (99, 500, 5, Decimal("1.00"))],
        "order_id bigint, menu_item_id bigint, quantity bigint, total_revenue_usd decimal(18,2)")
    items = spark.createDataFrame([(500, "Taco"), (501, "Taco"), (502, None)], "menu_item_id bigint, menu_item_name string")
    got = sales.top_menu_items(base, detail, items).collect()
    # Brute force: every (line, base row) pair of the same order counts once.
    pairs = [(d, b) for d in detail.collect() for b in base.collect() if d.order_id == b.order_id]
    revenue = sum((d.total_revenue_usd or 0) for d, _ in pairs)
    quantity = sum(d.quantity for d, _ in pairs)
    assert [(r.menu_item_name, r.total_revenue, r.total_quantity) for r in got] == [("Taco", revenue, quantity)]


def test_recent_orders_names_and_order(spark):
    # Customer names are made up for the test; the padding is kept as stored.
    customers = spark.createDataFrame([(50, " Ann", "Lee "), (51, None, "Kim")],
                                      "customer_id bigint, first_name string, last_name string")
    got = sales.recent_orders(_base(spark, ROWS), customers, n=3).collect()
    assert [r.order_id for r in got] == [7, 1, 1]
    assert got[1].customer_name == " Ann Lee "
    assert got[0].customer_name is None


def test_approx_counts_within_two_percent(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 50000).select(
        F.col("id").alias("order_id"), (F.col("id") % 997).alias("customer_id"), (F.col("id") % 13).alias("location_id"),
        (F.col("id") % 7).alias("truck_id"), F.lit(Decimal("1.00")).cast("decimal(18,2)").alias("order_total"))
    row = sales.approx_sales_kpis(df).first()
    for got, exact in [(row.total_orders, 50000), (row.unique_customers, 997), (row.active_locations, 13), (row.active_trucks, 7)]:
        assert abs(got - exact) <= 0.02 * exact
    empty = sales.approx_sales_kpis(df.where("false")).first()
    assert empty.total_orders == 0 and empty.unique_customers == 0
