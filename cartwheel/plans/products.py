"""Product analyses over the sold item lines of purchase events.

Item lines are unnested from the export (the raw table keeps no items), with
the same validity rule and category folding as the product mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import month_start, parse_day
from cartwheel.functions.categories import valid_line
from cartwheel.functions.money import money, money_share_pct, pct, round_money, safe_mean
from cartwheel.operators.items import explode_items, sold_lines
from cartwheel.operators.ranking import rank_by
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START
from cartwheel.plans.marts import top_products
from cartwheel.session import shared_dir
from cartwheel.sources.export import read_export, shard_range

ORDER = ["user_pseudo_id", "event_timestamp"]


def item_lines(
    export: DataFrame, start_day: str | None = DEFAULT_START, end_day: str | None = DEFAULT_END
) -> DataFrame:
    """Valid sold lines with their event context and 1-based position in the item list."""
    events = shard_range(export, start_day, end_day).where(F.col("event_name") == F.lit("purchase"))
    events = events.select(
        "event_date", "event_timestamp", "user_pseudo_id",
        F.col("ecommerce.transaction_id").alias("transaction_id"), "items",
    )
    lines = sold_lines(events, keep=["event_date", "event_timestamp", "user_pseudo_id", "transaction_id"], position=True)
    return lines.select(
        parse_day("event_date").alias("event_date"),
        "event_timestamp",
        "user_pseudo_id",
        F.nullif(F.col("transaction_id"), F.lit("(not set)")).alias("transaction_id"),
        "line_no",
        "item_id",
        "item_name",
        "item_category",
        "price",
        "quantity",
        "item_revenue",
    )


def top_products_by_category(products: DataFrame, k: int = 5) -> DataFrame:
    """The top ``k`` products of each exact category by revenue, ties kept."""
    ranked = rank_by(products, "total_revenue", "category_rank", descending=True, groups=["item_category"])
    totals = products.groupBy("item_category").agg(
        round_money(F.sum(F.col("total_revenue").cast("decimal(28,10)"))).alias("category_revenue")
    )
    top = ranked.where(F.col("category_rank") <= k)
    return top.join(totals, top["item_category"].eqNullSafe(totals["item_category"])).select(
        top["item_category"],
        "item_id",
        "item_name",
        "total_revenue",
        "total_quantity_sold",
        "category_rank",
        "category_revenue",
    )


def product_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of distinct items bought in the same order, with support and lift.

    An order is a (user, timestamp) pair; its distinct items are paired with
    each other, so work per order grows with the square of the distinct items
    on that one purchase event, never with the size of a user or a day. Items in
    fewer than ``min_orders`` orders can't be in a pair and are left out before.
    """
    shared_dir(lines.sparkSession)
    # Stored once: the order total and the pair counts both read it.
    baskets = lines.where(F.col("user_pseudo_id").isNotNull()).select(*ORDER, "item_id").distinct().checkpoint(eager=True)
    total_orders = baskets.select(*ORDER).distinct().count()
    per_item = baskets.groupBy("item_id").agg(F.count(F.lit(1)).cast("long").alias("_orders"))
    common = baskets.join(per_item.where(F.col("_orders") >= min_orders), "item_id", "left_semi")
    a = common.select(*ORDER, F.col("item_id").alias("item_a"))
    b = common.select(*ORDER, F.col("item_id").alias("item_b"))
    pairs = (
        a.join(b, ORDER)
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).cast("long").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    oa = per_item.select(F.col("item_id").alias("item_a"), F.col("_orders").alias("orders_a"))
    ob = per_item.select(F.col("item_id").alias("item_b"), F.col("_orders").alias("orders_b"))
    return pairs.join(oa, "item_a").join(ob, "item_b").select(
        "item_a",
        "item_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together") * F.lit(float(total_orders)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


def _order_of_line():
    return F.when(F.col("user_pseudo_id").isNotNull(), F.struct(*ORDER))


def product_daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue, units, lines and orders per product id and day."""
    return lines.groupBy("event_date", "item_id").agg(
        round_money(F.sum(money("item_revenue"))).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct(_order_of_line()).cast("long").alias("orders"),
    )


def category_revenue_share(lines: DataFrame) -> DataFrame:
    """Monthly revenue per category and its share of the month's item revenue."""
    per = lines.groupBy(month_start("event_date").alias("month"), "item_category").agg(
        F.sum(money("item_revenue")).alias("_rev"), F.count(F.lit(1)).cast("long").alias("lines")
    )
    # Categories per month: a small table.
    month_total = F.sum("_rev").over(Window.partitionBy("month"))
    return per.select(
        "month",
        "item_category",
        round_money("_rev").alias("revenue"),
        "lines",
        money_share_pct("_rev", month_total).alias("share_pct"),
    )


def basket_size(lines: DataFrame) -> DataFrame:
    """Daily orders with lines, and average and largest lines and units per order."""
    orders = (
        lines.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("event_date", *ORDER)
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"))
    )
    per = orders.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("_lines").cast("long").alias("lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        F.max("_lines").cast("long").alias("max_lines_in_order"),
    )
    return per.select(
        "event_date",
        "orders",
        "lines",
        "units",
        safe_mean("lines", "orders").alias("avg_lines_per_order"),
        safe_mean("units", "orders").alias("avg_units_per_order"),
        "max_lines_in_order",
    )


def view_to_purchase_rate(export: DataFrame, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END) -> DataFrame:
    """Per product viewed: views, cart adds, valid purchased lines and the two rates."""
    events = shard_range(export, start_day, end_day).where(
        F.col("event_name").isin("view_item", "add_to_cart", "purchase")
    )
    lines = explode_items(events, ["item_id", "item_name", "item_revenue"], keep=["event_name"])
    lines = lines.where(F.col("item_id").isNotNull())
    per = lines.groupBy("item_id").agg(
        F.count_if(F.col("event_name") == "view_item").cast("long").alias("views"),
        F.count_if(F.col("event_name") == "add_to_cart").cast("long").alias("carts"),
        F.count_if((F.col("event_name") == "purchase") & valid_line()).cast("long").alias("purchases"),
    )

    return per.where(F.col("views") > 0).select(
        "item_id",
        "views",
        "carts",
        "purchases",
        pct("carts", "views").alias("view_to_cart_pct"),
        pct("purchases", "views").alias("view_to_purchase_pct"),
    )


def coupon_usage(export: DataFrame, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END) -> DataFrame:
    """Lines, revenue and orders per item coupon code (taken verbatim)."""
    events = shard_range(export, start_day, end_day).where(F.col("event_name") == F.lit("purchase"))
    lines = sold_lines(events, keep=ORDER, fields=["item_id", "item_name", "item_revenue", "coupon"])
    per = lines.groupBy("coupon").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(money("item_revenue")).alias("_rev"),
        F.count_distinct(_order_of_line()).cast("long").alias("orders"),
    )
    return per.select(
        "coupon",
        "lines",
        round_money("_rev").alias("revenue"),
        "orders",
        safe_mean("_rev", "lines").alias("avg_line_revenue"),
    )


def product_identity_changes(lines: DataFrame) -> DataFrame:
    """Product ids seen with two or more names or categories."""
    per = lines.groupBy("item_id").agg(
        F.array_sort(F.collect_set("item_name")).alias("names"),
        F.array_sort(F.collect_set("item_category")).alias("categories"),
        F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
    return per.where((F.size("names") >= 2) | (F.size("categories") >= 2))


# ---------------------------------------------------------------- jobs


def item_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_lines(read_export(spark, source_dir))


def top_products_by_category_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return top_products_by_category(top_products(read_export(spark, source_dir)), k)


def product_pairs_job(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    return product_pairs(item_lines(read_export(spark, source_dir)), min_orders)


def product_daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_daily_sales(item_lines(read_export(spark, source_dir)))


def category_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_revenue_share(item_lines(read_export(spark, source_dir)))


def basket_size_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_size(item_lines(read_export(spark, source_dir)))


def view_to_purchase_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_to_purchase_rate(read_export(spark, source_dir))


def coupon_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return coupon_usage(read_export(spark, source_dir))


def product_identity_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_identity_changes(item_lines(read_export(spark, source_dir)))
