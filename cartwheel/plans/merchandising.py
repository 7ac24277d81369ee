"""Margins, effects of new prices, forgotten carts, and why product and order revenue differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import month_start, parse_day
from cartwheel.functions.categories import valid_line
from cartwheel.functions.money import money, money_share_pct, round_money
from cartwheel.operators.items import explode_items
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START
from cartwheel.plans.products import item_lines
from cartwheel.sources.export import read_export, read_prices, shard_range

# Whole units times a price stays exact in 37 digits.
_UNITS, _PRICE = "decimal(14,0)", "decimal(22,10)"


def product_margins(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly revenue, list value, cost, discount and margin per product.

    Each sale uses the price entry valid on its day; a later entry for the
    same day corrects an earlier one. Sales without a quantity, list price or
    cost are shown as ``unpriced_revenue`` only. Lines are summed per product
    and day before they meet the prices.
    """
    newest = prices.groupBy("item_id", "valid_from").agg(F.max(F.struct("price_id", "list_price", "unit_cost")).alias("p"))
    following = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
    valid = newest.select(
        F.col("item_id").alias("priced_item"),
        "valid_from",
        following.alias("valid_to"),
        F.col("p.list_price").cast(_PRICE).alias("list_price"),
        F.col("p.unit_cost").cast(_PRICE).alias("unit_cost"),
    )
    days = lines.groupBy("item_id", "event_date", F.col("quantity").isNotNull().alias("counted")).agg(
        F.sum("quantity").cast(_UNITS).alias("units"), F.sum(money("item_revenue")).alias("amount")
    )
    on = (
        (F.col("item_id") == F.col("priced_item"))
        & (F.col("event_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("event_date") < F.col("valid_to")))
    )
    priced = F.col("counted") & F.col("list_price").isNotNull() & F.col("unit_cost").isNotNull()
    total = lambda value, rows: F.coalesce(F.sum(F.when(rows, value)), F.lit(0)).cast("decimal(28,10)")
    sums = (
        days.join(valid, on, "left")
        .groupBy(month_start("event_date").alias("month"), "item_id")
        .agg(
            total(F.col("amount"), priced).alias("revenue"),
            total(F.col("units") * F.col("list_price"), priced).alias("list_value"),
            total(F.col("units") * F.col("unit_cost"), priced).alias("cost"),
            total(F.col("amount"), ~priced).alias("unpriced"),
        )
    )
    return sums.select(
        "month",
        "item_id",
        round_money("revenue").alias("revenue"),
        round_money("list_value").alias("list_value"),
        round_money("cost").alias("cost"),
        money_share_pct(F.col("list_value") - F.col("revenue"), "list_value").alias("discount_pct"),
        money_share_pct(F.col("revenue") - F.col("cost"), "revenue").alias("margin_pct"),
        round_money("unpriced").alias("unpriced_revenue"),
    )


def price_change_effect(
    lines: DataFrame, prices: DataFrame, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END
) -> DataFrame:
    """Days, units and revenue of each product before and after every change of its list price.

    The old price counts from the change before, the new one until the next.
    Only days of the range count, and a change needs some on both sides. Each
    sale belongs to one price period, whose totals serve both as "after" its
    own change and as "before" the next one.
    """
    by_date = Window.partitionBy("item_id").orderBy("valid_from")
    entries = prices.groupBy("item_id", "valid_from").agg(F.max(F.struct("price_id", "list_price"))["list_price"].alias("price"))
    last = F.lag("price").over(by_date)
    day = lambda text: parse_day(F.lit(text))
    end = F.date_add(day(end_day), 1)
    periods = (
        entries.withColumn("last", last)
        .where("last is null or last <> price")
        .withColumn("until", F.least(F.coalesce(F.lead("valid_from").over(by_date), end), end))
        .withColumn("since", F.greatest("valid_from", day(start_day)))
    )
    sales = (
        lines.groupBy(F.col("item_id").alias("sold_item"), "event_date")
        .agg(F.sum("quantity").alias("quantity"), F.sum(money("item_revenue")).alias("amount"))
        .where(F.col("event_date").between(day(start_day), day(end_day)))
    )
    inside = (F.col("item_id") == F.col("sold_item")) & (F.col("event_date") >= F.col("since")) & (F.col("event_date") < F.col("until"))
    totals = (
        periods.join(sales, inside, "left")
        .groupBy("item_id", "valid_from", "price", F.greatest(F.date_diff("until", "since"), F.lit(0)).cast("long").alias("days"))
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            F.coalesce(round_money(F.sum("amount")), F.lit(0.0)).alias("revenue"),
        )
    )
    before = lambda c: F.lag(c).over(by_date)
    return totals.select(
        "item_id",
        F.col("valid_from").alias("changed_on"),
        before("price").alias("old_price"),
        F.col("price").alias("new_price"),
        before("days").alias("days_before"),
        F.col("days").alias("days_after"),
        before("units").alias("units_before"),
        F.col("units").alias("units_after"),
        before("revenue").alias("revenue_before"),
        F.col("revenue").alias("revenue_after"),
    ).where("days_before > 0 and days_after > 0")


def abandoned_carts(export: DataFrame) -> DataFrame:
    """Devices that added products to the cart after their last purchase, with these products and their value.

    A product counts once, at its latest price.
    """
    known = export.where("user_pseudo_id is not null")
    added = (
        explode_items(
            known.where("event_name = 'add_to_cart'"), ["item_id", "price"], ["user_pseudo_id", "event_timestamp"]
        )
        .where("item_id is not null")
        .groupBy("user_pseudo_id", "item_id")
        .agg(F.max(F.struct("event_timestamp", F.coalesce("price", F.lit(0.0)).alias("price"))).alias("last"))
    )
    bought = (
        known.where("event_name = 'purchase'").groupBy("user_pseudo_id").agg(F.max("event_timestamp").alias("bought_at"))
    )
    return (
        added.join(bought, "user_pseudo_id", "left")
        .where("bought_at is null or last.event_timestamp > bought_at")
        .groupBy("user_pseudo_id")
        .agg(
            F.max("last.event_timestamp").alias("last_added_us"),
            # At most one entry for each product of the catalogue.
            F.array_sort(F.collect_list("item_id")).alias("item_ids"),
            round_money(F.sum(money("last.price"))).alias("cart_value"),
        )
    )


def revenue_reconciliation(
    export: DataFrame, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END
) -> DataFrame:
    """Daily order revenue against product revenue, with the difference split by cause.

    The causes are purchases without a valid product line, purchases without
    an order amount, and all others (tax, shipping, discounts, refunds).
    """
    purchases = shard_range(export, start_day, end_day).where("event_name = 'purchase'")
    fields = ("item_id", "item_name", "item_revenue")
    items = F.arrays_zip(*(F.col(f"items.{f}").alias(f) for f in fields))
    valid = F.filter(items, lambda line: valid_line(*(line[f] for f in fields)))
    add = lambda total, line: (total + money(line["item_revenue"])).cast("decimal(28,10)")
    item_amount = F.coalesce(F.aggregate(valid, F.lit(0).cast("decimal(28,10)"), add), F.lit(0).cast("decimal(28,10)"))
    amount = F.col("ecommerce.purchase_revenue")
    rows = purchases.select(
        parse_day("event_date").alias("event_date"),
        money(F.coalesce(amount, F.lit(0.0))).alias("order_amount"),
        item_amount.alias("item_amount"),
        F.when(F.coalesce(F.size(valid), F.lit(0)) <= 0, "no_items")
        .when(amount.isNull(), "no_amount")
        .otherwise("other")
        .alias("cause"),
    ).withColumn("gap", F.col("order_amount") - F.col("item_amount"))
    by_cause = (
        F.coalesce(round_money(F.sum(F.when(F.col("cause") == cause, F.col("gap")))), F.lit(0.0)).alias(cause)
        for cause in ("no_items", "no_amount", "other")
    )
    return rows.groupBy("event_date").agg(
        round_money(F.sum("order_amount")).alias("order_revenue"),
        round_money(F.sum("item_amount")).alias("item_revenue"),
        round_money(F.sum("gap")).alias("difference"),
        *by_cause,
    )


def product_margins_job(
    spark: SparkSession, source_dir: str, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END
) -> DataFrame:
    return product_margins(item_lines(read_export(spark, source_dir), start_day, end_day), read_prices(spark, source_dir))


def price_change_effect_job(
    spark: SparkSession, source_dir: str, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END
) -> DataFrame:
    lines = item_lines(read_export(spark, source_dir), start_day, end_day)
    return price_change_effect(lines, read_prices(spark, source_dir), start_day, end_day)


def abandoned_carts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return abandoned_carts(read_export(spark, source_dir))


def revenue_reconciliation_job(
    spark: SparkSession, source_dir: str, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END
) -> DataFrame:
    return revenue_reconciliation(read_export(spark, source_dir), start_day, end_day)
