"""Reports on single orders: faults of the point-of-sale feed, and items that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_feed_issues(header: DataFrame, detail: DataFrame, location: DataFrame) -> DataFrame:
    """One row per issue and order: repeated, conflicting, unknown_location, no_lines or no_header.

    ``row_count`` is the order's rows in the headers, or in the lines where it has no header. Equal header rows
    are counted before they meet by order, so an order that is sent over and over stays small.
    """
    known = location.select("location_id").distinct().withColumn("known", F.lit(True))
    rows = header.groupBy(*header.columns).agg(F.count("*").alias("copies")).join(known, "location_id", "left")
    orders = rows.groupBy("order_id").agg(
        F.sum("copies").alias("header_rows"),
        (F.max("copies") > 1).alias("repeated"),
        (F.count("*") > 1).alias("conflicting"),
        F.max(F.col("location_id").isNotNull() & F.col("known").isNull()).alias("unknown_location"),
    )
    lines = detail.groupBy("order_id").agg(F.count("*").alias("line_rows"))
    issues = {
        "repeated": F.col("repeated"),
        "conflicting": F.col("conflicting"),
        "unknown_location": F.col("unknown_location"),
        "no_lines": F.col("line_rows").isNull(),
        "no_header": F.col("header_rows").isNull(),
    }
    found = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in issues.items())))
    return orders.join(lines, "order_id", "full").select(
        F.explode(found).alias("issue"), "order_id", F.coalesce("header_rows", "line_rows").alias("row_count")
    )


def items_bought_together(detail: DataFrame, menu: DataFrame) -> DataFrame:
    """Every pair of menu item names found in one order: how many orders hold both, each, and the lift over chance.

    Orders with the same items are counted first, and pairs are made once per distinct set of items. A set is
    never larger than the menu.
    """
    names = menu.where("menu_item_name is not null").select("menu_item_id", "menu_item_name")
    orders = detail.join(names, "menu_item_id").groupBy("order_id").agg(F.array_sort(F.collect_set("menu_item_name")).alias("items"))
    baskets = orders.groupBy("items").agg(F.count("*").alias("n"))
    # Each item is paired with itself too, which counts the orders that hold it.
    pairs = F.flatten(
        F.transform(
            "items",
            lambda a, i: F.transform(F.slice("items", i + 1, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))),
        )
    )
    counted = baskets.select(F.explode(pairs).alias("pair"), "n").groupBy("pair.item_a", "pair.item_b").agg(F.sum("n").alias("orders_together"))
    single = counted.where("item_a = item_b")
    total = baskets.agg(F.sum("n")).scalar()
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        counted.where("item_a <> item_b")
        .join(single.select("item_a", F.col("orders_together").alias("orders_a")), "item_a")
        .join(single.select("item_b", F.col("orders_together").alias("orders_b")), "item_b")
        .select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
        .orderBy(F.desc("orders_together"), "item_a", "item_b")
    )
