"""Buyer-level analyses: summaries, cohorts, retention, RFM, identity.

A buyer is a non-NULL ``user_pseudo_id`` with a purchase row. Per-buyer work
is first reduced to one row per (buyer, period) so that a device holding a
large share of all rows still yields a bounded window per buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import day_of_micros, month_start, week_start
from cartwheel.functions.money import money, pct, round_money, safe_mean
from cartwheel.operators.graph import connected_components
from cartwheel.operators.ranking import count_before
from cartwheel.operators.staging import purchases
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START
from cartwheel.plans.inputs import staged_from_source
from cartwheel.plans.marts import buyers
from cartwheel.session import shared_dir
from cartwheel.sources.export import read_export, shard_range

MICROS_PER_DAY = 86_400_000_000


def customer_summary(staged: DataFrame) -> DataFrame:
    """One row per buyer: purchase span, orders, days, money, average order, repeat flag."""
    per = buyers(staged).groupBy("user_pseudo_id").agg(
        F.min("event_date").alias("first_purchase_date"),
        F.max("event_date").alias("last_purchase_date"),
        F.count_distinct("order_key").cast("long").alias("orders"),
        F.count_distinct("event_date").cast("long").alias("purchase_days"),
        F.sum(money("purchase_revenue")).alias("_gross"),
        F.sum(money("refund_value")).alias("_refund"),
    )
    return per.select(
        "user_pseudo_id",
        "first_purchase_date",
        "last_purchase_date",
        "orders",
        "purchase_days",
        round_money("_gross").alias("gross_revenue"),
        round_money("_refund").alias("refund_amount"),
        safe_mean("_gross", "orders").alias("avg_order_value"),
        (F.col("purchase_days") > 1).alias("is_repeat"),
    )


def _first_over_buyer(df: DataFrame, period: str, out: str) -> DataFrame:
    return df.withColumn(out, F.min(period).over(Window.partitionBy("user_pseudo_id")))


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Share of each first-purchase month's buyers who bought in each later month."""
    pairs = buyers(staged).select("user_pseudo_id", month_start("event_date").alias("month")).distinct()
    pairs = _first_over_buyer(pairs, "month", "cohort_month")
    cells = pairs.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).cast("long").alias("active_buyers"))
    # Every cohort member buys in the cohort month, so month 0 holds the cohort size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size.cast("long")).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        pct("active_buyers", "cohort_size").alias("retention_pct"),
    )


def repeat_purchase_rate(staged: DataFrame) -> DataFrame:
    """Per first-purchase week: new buyers and those with two or more distinct orders."""
    per = buyers(staged).groupBy("user_pseudo_id").agg(
        F.min("event_date").alias("_first"), F.count_distinct("order_key").alias("_orders")
    )
    return (
        per.groupBy(week_start("_first").alias("week_start_date"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("new_buyers"),
            F.count_if(F.col("_orders") >= 2).cast("long").alias("repeat_buyers"),
        )
        .withColumn("repeat_rate_pct", pct("repeat_buyers", "new_buyers"))
    )


def rfm_scores(staged: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per buyer from strict-count quintiles.

    A score is 1 + floor(5 * k / N), capped at 5, where k counts the buyers
    strictly worse on that measure (longer recency, fewer orders, less money);
    ties share a score. Counts come from the distributed rank helper, so no
    single task sorts all buyers.
    """
    # One row per buyer: stored once so the three scores do not rescan the events.
    shared_dir(staged.sparkSession)
    summary = customer_summary(staged).checkpoint(eager=True)
    last_day = staged.agg(F.max("event_date")).first()[0]
    n = summary.count()
    if last_day is None or n == 0:
        return summary.select(
            "user_pseudo_id",
            F.lit(None).cast("int").alias("recency_days"),
            F.col("orders").alias("frequency"),
            F.col("gross_revenue").alias("monetary"),
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score", "rfm")],
        ).limit(0)
    as_of = F.date_add(F.lit(last_day), 1)
    base = summary.select(
        "user_pseudo_id",
        F.datediff(as_of, "last_purchase_date").cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("gross_revenue").alias("monetary"),
    )
    scored = count_before(base, "recency_days", "_kr", descending=True)
    scored = count_before(scored, "frequency", "_kf", descending=False)
    scored = count_before(scored, "monetary", "_km", descending=False)

    def score(k: str):
        return F.least(F.lit(5), F.lit(1) + F.floor(F.col(k) * F.lit(5) / F.lit(n))).cast("int")

    return scored.select(
        "user_pseudo_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_kr").alias("r_score"),
        score("_kf").alias("f_score"),
        score("_km").alias("m_score"),
    ).withColumn("rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def cohort_revenue(staged: DataFrame) -> DataFrame:
    """Cumulative revenue per first-purchase-week cohort by weeks since the cohort began.

    Every week from the cohort's first to the week of the latest purchase
    appears, so both cumulative columns never decrease.
    """
    weekly = (
        buyers(staged)
        .groupBy("user_pseudo_id", week_start("event_date").alias("week"))
        .agg(F.sum(money("purchase_revenue")).alias("_rev"))
    )
    weekly = _first_over_buyer(weekly, "week", "cohort_week")
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    cells = weekly.groupBy("cohort_week", weeks_since.alias("weeks_since")).agg(
        F.sum("_rev").alias("_rev"),
        F.count_if(F.col("week") == F.col("cohort_week")).alias("_members"),
    )
    last_week = buyers(staged).agg(week_start(F.max("event_date"))).first()[0]
    cohorts = cells.groupBy("cohort_week").agg(F.sum("_members").cast("long").alias("cohort_size"))
    # Cohorts times weeks: bounded by the calendar, not by the data volume.
    grid = cohorts.select(
        "cohort_week",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))).alias("weeks_since"),
    )
    filled = grid.join(cells.select("cohort_week", "weeks_since", "_rev"), ["cohort_week", "weeks_since"], "left")
    running = Window.partitionBy("cohort_week").orderBy("weeks_since").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(38,10)"))).over(running)
    return filled.withColumn("_cum", cum).select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        round_money("_cum").alias("cumulative_revenue"),
        safe_mean("_cum", "cohort_size").alias("revenue_per_buyer"),
    )


def new_vs_returning_monthly(staged: DataFrame) -> DataFrame:
    """Monthly buyers, orders and revenue of first-time, returning and unknown buyers."""
    p = purchases(staged)
    month = month_start("event_date").alias("month")
    per = (
        p.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id", month)
        .agg(F.count_distinct("order_key").alias("_o"), F.sum(money("purchase_revenue")).alias("_g"))
    )
    per = _first_over_buyer(per, "month", "_first")
    known = per.groupBy(
        "month", F.when(F.col("month") == F.col("_first"), "new").otherwise("returning").alias("buyer_type")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.sum("_o").cast("long").alias("orders"),
        F.sum("_g").alias("_g"),
    )
    unknown = (
        p.where(F.col("user_pseudo_id").isNull())
        .groupBy(month)
        .agg(F.count_distinct("order_key").cast("long").alias("orders"), F.sum(money("purchase_revenue")).alias("_g"))
        .select("month", F.lit("unknown").alias("buyer_type"), F.lit(0).cast("long").alias("buyers"), "orders", "_g")
    )
    return known.unionByName(unknown).select(
        "month", "buyer_type", "buyers", "orders", round_money("_g").alias("gross_revenue")
    )


def time_to_first_purchase(export: DataFrame, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END) -> DataFrame:
    """Per first-touch week: devices, and those buying within 1, 7 and 30 days of first touch."""
    rows = shard_range(export, start_day, end_day).where(F.col("user_pseudo_id").isNotNull())
    per = rows.groupBy("user_pseudo_id").agg(
        F.min("user_first_touch_timestamp").alias("_touch"),
        F.min(F.when(F.col("event_name") == F.lit("purchase"), F.col("event_timestamp"))).alias("_buy"),
    ).where(F.col("_touch").isNotNull())
    lag = F.col("_buy") - F.col("_touch")

    def within(days: int):
        return F.count_if((lag >= 0) & (lag <= F.lit(days * MICROS_PER_DAY))).cast("long")

    return per.groupBy(week_start(day_of_micros("_touch")).alias("week_start_date")).agg(
        F.count(F.lit(1)).cast("long").alias("visitors"),
        within(1).alias("buyers_1d"),
        within(7).alias("buyers_7d"),
        within(30).alias("buyers_30d"),
    )


def order_facts(staged: DataFrame) -> DataFrame:
    """One row per order key: its rows, revenue (repeats count twice) and transaction ids."""
    p = purchases(staged).where(F.col("order_key").isNotNull())
    return p.groupBy("order_key").agg(
        F.min("user_pseudo_id").alias("user_pseudo_id"),
        F.min("event_date").alias("event_date"),
        F.count(F.lit(1)).cast("long").alias("purchase_rows"),
        round_money(F.sum(money("purchase_revenue"))).alias("revenue"),
        round_money(F.sum(money("refund_value"))).alias("refund"),
        F.array_sort(F.collect_set("transaction_id")).alias("transaction_ids"),
    )


def identity_stitching(export: DataFrame) -> DataFrame:
    """Group devices that share a transaction id into persons (connected components)."""
    tid = F.col("ecommerce.transaction_id")
    pairs = export.where(
        F.col("event_name").isin("purchase", "refund")
        & F.col("user_pseudo_id").isNotNull()
        & tid.isNotNull()
        & (tid != F.lit("(not set)"))
    ).select(tid.alias("transaction_id"), "user_pseudo_id").distinct()
    comps = connected_components(pairs, "user_pseudo_id", "transaction_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    shared_tids = (
        pairs.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_devices")).where(F.col("_devices") >= 2)
    )
    shared = (
        pairs.join(shared_tids, "transaction_id", "left_semi")
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).cast("long").alias("shared_transactions"))
    )
    return (
        comps.join(sizes, "component")
        .where(F.col("component_size") >= 2)
        .join(shared, "user_pseudo_id", "left")
        .select(
            "user_pseudo_id",
            F.col("component").alias("person_id"),
            "component_size",
            F.coalesce(F.col("shared_transactions"), F.lit(0)).cast("long").alias("shared_transactions"),
        )
    )


# ---------------------------------------------------------------- jobs


def customer_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_summary(staged_from_source(spark, source_dir))


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(staged_from_source(spark, source_dir))


def repeat_purchase_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_rate(staged_from_source(spark, source_dir))


def rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores(staged_from_source(spark, source_dir))


def cohort_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_revenue(staged_from_source(spark, source_dir))


def new_vs_returning_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning_monthly(staged_from_source(spark, source_dir))


def time_to_first_purchase_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_to_first_purchase(read_export(spark, source_dir))


def order_facts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_facts(staged_from_source(spark, source_dir))


def identity_stitching_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity_stitching(read_export(spark, source_dir))
