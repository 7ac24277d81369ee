"""The KPI marts: daily, weekly (calendar or ISO year), monthly, and products.

Money is summed exactly in decimal and rounded half away from zero once.
Orders are distinct (user, timestamp) keys, so a repeated purchase row adds
revenue twice but one order. Sessions are distinct (user, session id) pairs on
'session_start' rows. "New" buyers are relative to the first purchase over
all input, computed before any period grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import calendar_year, iso_week, iso_year, month_start, week_end, week_start
from cartwheel.functions.keys import session_pair
from cartwheel.functions.money import money, pct, round_money, safe_mean
from cartwheel.operators.items import sold_lines
from cartwheel.operators.ranking import rank_by
from cartwheel.operators.staging import purchases
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START
from cartwheel.plans.inputs import staged_from_source
from cartwheel.schemas import DAILY_COLUMNS, PRODUCT_COLUMNS, WEEKLY_COLUMNS
from cartwheel.session import shared_dir
from cartwheel.sources.export import read_export, shard_range

SESSION_START = "session_start"


def buyers(staged: DataFrame) -> DataFrame:
    """Purchase rows of identified buyers."""
    return purchases(staged).where(F.col("user_pseudo_id").isNotNull())


def first_purchase_date(staged: DataFrame) -> DataFrame:
    """Each buyer's first purchase day and number of purchase days."""
    return buyers(staged).groupBy("user_pseudo_id").agg(
        F.min("event_date").alias("first_purchase_date"),
        F.count_distinct("event_date").cast("long").alias("purchase_days"),
    )


def _sessions(staged: DataFrame, keys: list[Column]) -> DataFrame:
    starts = staged.where(F.col("event_name") == F.lit(SESSION_START))
    return starts.groupBy(*keys).agg(F.count_distinct(session_pair()).alias("total_sessions"))


def daily_metrics(staged: DataFrame) -> DataFrame:
    """One row per day with a purchase row.

    Purchases are reduced once to one row per (day, buyer) holding the day's
    sums and distinct orders of that buyer (order keys include the buyer, so
    these add up to the day's distinct orders); each buyer's first purchase
    day is a window over that buyer's few rows; one more aggregation gives the
    day. NULL buyers keep their revenue but add no order or customer.

    Sessions are NULL on a day without 'session_start' rows and 0 when those
    rows all lack a key; new and returning are NULL on a day without an
    identified buyer, while unique customers is then 0.
    """
    per_buyer = purchases(staged).groupBy("event_date", "user_pseudo_id").agg(
        F.sum(money("purchase_revenue")).alias("_g"),
        F.sum(money("refund_value")).alias("_r"),
        F.count_distinct("order_key").alias("_o"),
    )
    first = F.min("event_date").over(Window.partitionBy("user_pseudo_id"))
    known = F.col("user_pseudo_id").isNotNull()
    rev = (
        per_buyer.withColumn("_first", first)
        .groupBy("event_date")
        .agg(
            F.sum("_g").alias("_gross"),
            F.sum("_r").alias("_refund"),
            F.sum("_o").alias("total_orders"),
            F.count_if(known).alias("unique_customers"),
            F.count_if(known & (F.col("event_date") == F.col("_first"))).alias("_new"),
            F.count_if(known & (F.col("event_date") > F.col("_first"))).alias("_returning"),
        )
    )
    sess = _sessions(staged, [F.col("event_date")])
    out = rev.join(sess, "event_date", "left")
    has_buyer = F.col("unique_customers") > 0
    return out.select(
        "event_date",
        round_money("_gross").alias("gross_revenue"),
        round_money("_refund").alias("refund_amount"),
        round_money(F.col("_gross") - F.col("_refund")).alias("net_revenue"),
        F.col("total_orders").cast("long"),
        safe_mean("_gross", "total_orders").alias("avg_order_value"),
        F.col("unique_customers").cast("long"),
        F.when(has_buyer, F.col("_new")).cast("long").alias("new_customers"),
        F.when(has_buyer, F.col("_returning")).cast("long").alias("returning_customers"),
        F.col("total_sessions").cast("long"),
        pct("total_orders", "total_sessions").alias("conversion_rate_pct"),
    ).select(*DAILY_COLUMNS)


def _period_mart(staged: DataFrame, keys: dict[str, Column], period_name: str) -> DataFrame:
    """Revenue, orders, sessions and buyers per period: the weekly and monthly marts.

    ``keys`` holds the period column (``period_name``) and possibly a year
    splitting it. Every period with any event appears; revenue and sessions
    are 0 where there were none. Buyer counts cover the whole period, so each
    year row of a split week carries the week's counts.

    Purchases are reduced once to one row per (keys, buyer); each buyer's
    first period is a window over that buyer's few rows, and one row per
    (period, buyer) is marked to count buyers across a year split.
    """
    key_cols = [c.alias(k) for k, c in keys.items()]
    names = list(keys)
    # Every period with any event, with its sessions (0 when none), in one pass.
    starts = F.when(F.col("event_name") == F.lit(SESSION_START), session_pair())
    periods = staged.groupBy(*key_cols).agg(F.count_distinct(starts).alias("total_sessions"))
    per_buyer = purchases(staged).groupBy(*key_cols, "user_pseudo_id").agg(
        F.sum(money("purchase_revenue")).alias("_g"),
        F.sum(money("refund_value")).alias("_r"),
        F.count_distinct("order_key").alias("_o"),
    )
    first = F.min(period_name).over(Window.partitionBy("user_pseudo_id"))
    # A buyer's rows in one period: one per year at most, so two at a New-Year split.
    counted_once = F.row_number().over(Window.partitionBy(period_name, "user_pseudo_id").orderBy(*names)) == 1
    known = F.col("user_pseudo_id").isNotNull() & counted_once
    rev = (
        per_buyer.withColumn("_first", first)
        .withColumn("_known", known)
        .groupBy(*names)
        .agg(
            F.sum("_g").alias("_gross"),
            F.sum("_r").alias("_refund"),
            F.sum("_o").alias("total_orders"),
            F.count_if("_known").alias("_u"),
            F.count_if(F.col("_known") & (F.col(period_name) == F.col("_first"))).alias("_n"),
            F.count_if(F.col("_known") & (F.col(period_name) > F.col("_first"))).alias("_ret"),
        )
    )
    # At most two rows per period (the year split). Both carry the period's buyer counts, also a row without purchases.
    whole = Window.partitionBy(period_name)
    spread = {c: F.sum(c).over(whole) for c in ("_u", "_n", "_ret")}
    out = periods.join(rev, names, "left").withColumns(spread)
    has_buyer = F.coalesce(F.col("_u"), F.lit(0)) > 0
    gross = F.coalesce(F.col("_gross"), F.lit(0).cast("decimal(38,10)"))
    refund = F.coalesce(F.col("_refund"), F.lit(0).cast("decimal(38,10)"))
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    sessions = F.coalesce(F.col("total_sessions"), F.lit(0)).cast("long")
    return out.select(
        *names,
        round_money(gross).alias("gross_revenue"),
        round_money(refund).alias("refund_amount"),
        round_money(gross - refund).alias("net_revenue"),
        orders.alias("total_orders"),
        safe_mean(F.round(gross, 2), orders).alias("avg_order_value"),
        F.when(has_buyer, F.col("_u")).cast("long").alias("unique_customers"),
        F.when(has_buyer, F.col("_n")).cast("long").alias("new_customers"),
        F.when(has_buyer, F.col("_ret")).cast("long").alias("returning_customers"),
        sessions.alias("total_sessions"),
        pct(orders, sessions).alias("conversion_rate_pct"),
    )


def weekly_metrics(staged: DataFrame, iso_year_label: bool = False) -> DataFrame:
    """One row per Monday week and calendar year (a New-Year week gives two rows).

    With ``iso_year_label`` one row per Monday week, labelled with its ISO
    week-numbering year. Buyer counts always cover the whole Monday week.
    """
    d = F.col("event_date")
    keys = {"week_start_date": week_start(d)}
    if not iso_year_label:
        keys["year"] = calendar_year(d)
    mart = _period_mart(staged, keys, "week_start_date")
    if iso_year_label:
        mart = mart.withColumn("year", iso_year("week_start_date"))
    return mart.select(
        "week_start_date",
        week_end("week_start_date").alias("week_end_date"),
        iso_week("week_start_date").alias("iso_week_number"),
        "year",
        *WEEKLY_COLUMNS[4:],
    )


def monthly_metrics(staged: DataFrame) -> DataFrame:
    """The weekly mart's measures per calendar month."""
    month = month_start(F.col("event_date"))
    return _period_mart(staged, {"month": month}, "month")


def top_products(
    export: DataFrame, start_day: str | None = DEFAULT_START, end_day: str | None = DEFAULT_END
) -> DataFrame:
    """Revenue, quantity, lines and mean price per (id, name, category), with two ranks.

    Read straight from the export's purchase events in the range; None leaves a side of it open. Ranks are
    SQL ``rank()``: revenue after rounding, quantity with NULL totals last.
    """
    events = shard_range(export, start_day, end_day).where(F.col("event_name") == F.lit("purchase"))
    lines = sold_lines(events, keep=[])
    products = lines.groupBy("item_id", "item_name", "item_category").agg(
        round_money(F.sum(money("item_revenue"))).alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        safe_mean(F.sum(money("price")), F.count("price")).alias("avg_price"),
    )
    return ranked_products(products)


def ranked_products(products: DataFrame) -> DataFrame:
    """The product mart from one row of measures per product."""
    # Stored once, so the two ranks do not rescan the events.
    shared_dir(products.sparkSession)
    products = products.checkpoint(eager=True)
    ranked = rank_by(products, "total_revenue", "revenue_rank", descending=True)
    ranked = rank_by(ranked, "total_quantity_sold", "quantity_rank", descending=True)
    return ranked.select(*PRODUCT_COLUMNS)


# Sort order of each stored mart; later columns only break ties.
MART_ORDER = {
    "daily_metrics": ["event_date"],
    "weekly_metrics": ["week_start_date", "year"],
    "top_products": ["revenue_rank", "item_id", "item_name", "item_category"],
}


def sorted_mart(name: str, mart: DataFrame) -> DataFrame:
    """A mart in its stored order (by day, week start or revenue rank)."""
    return mart.orderBy(*MART_ORDER[name])


# ---------------------------------------------------------------- jobs


def daily_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_metrics(staged_from_source(spark, source_dir))


def weekly_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_metrics(staged_from_source(spark, source_dir))


def weekly_metrics_iso_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_metrics(staged_from_source(spark, source_dir), iso_year_label=True)


def monthly_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_metrics(staged_from_source(spark, source_dir))


def first_purchase_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_purchase_date(staged_from_source(spark, source_dir))


def top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products(read_export(spark, source_dir))
