"""Approximate and sampled answers, bounded in memory per group.

Distinct counts use HyperLogLog++ sketches (relative error set below the
allowed 5 %), quantiles use Greenwald-Khanna summaries with a rank error of
1/10,000, and the heavy-hitter list uses exact per-item counts (a map-side
combined aggregation, itself within any error bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.calendar import parse_day, week_start
from cartwheel.functions.keys import session_pair
from cartwheel.functions.money import money, round_money
from cartwheel.functions.params import param_int
from cartwheel.plans.customers import order_facts
from cartwheel.plans.inputs import staged_from_source
from cartwheel.plans.products import item_lines
from cartwheel.session import shared_dir
from cartwheel.sources.export import read_export

# HyperLogLog++ relative standard deviation: 1 % keeps estimates well inside 5 %.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(export: DataFrame) -> DataFrame:
    user = F.col("user_pseudo_id")
    return export.groupBy("event_date").agg(
        F.approx_count_distinct(user, DISTINCT_RSD).cast("double").alias("est_users"),
        F.approx_count_distinct(F.when(F.col("event_name") == "purchase", user), DISTINCT_RSD)
        .cast("double")
        .alias("est_buyers"),
        F.count(F.lit(1)).cast("long").alias("rows_in_day"),
    )


def approx_weekly_sessions(export: DataFrame) -> DataFrame:
    sessions = export.select(
        week_start(parse_day("event_date")).alias("week_start_date"),
        "user_pseudo_id",
        param_int("ga_session_id", unique=False).alias("session_id"),
    )
    return sessions.groupBy("week_start_date").agg(
        F.approx_count_distinct(session_pair(), DISTINCT_RSD).cast("double").alias("est_sessions"),
        F.approx_count_distinct("user_pseudo_id", DISTINCT_RSD).cast("double").alias("est_users"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = orders.groupBy(week_start("event_date").alias("week_start_date")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"), q.alias("_q")
    )
    return per.select(
        "week_start_date", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all lines, with their line counts."""
    shared_dir(lines.sparkSession)
    # Per-item counts are stored once; the total is their sum, so lines are read once.
    per = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    total = per.agg(F.sum("_n")).first()[0] or 0
    return per.where(F.col("_n") >= F.lit(share * total)).select(
        "item_id",
        F.col("_n").cast("double").alias("est_lines"),
        (F.col("_n") * F.lit(100.0) / F.lit(total)).alias("est_share_pct"),
        F.lit(total).cast("long").alias("total_lines"),
    )


def sampled_daily_revenue(staged: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Daily gross and orders estimated from a hash sample of orders.

    An order is in the sample when a seeded hash of its key falls below
    ``fraction``, so every row of a sampled order is kept and the sample is
    the same on every run. Estimates scale the sample by 1 / fraction.
    Purchases without a user are sampled by their time and add revenue only.
    A purchase day without any sampled order has estimates of 0.
    """
    p = staged.where(F.col("event_name") == "purchase")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("order_key", F.col("event_timestamp").cast("string"))), F.lit(1_000_000))
    sampled = bucket < F.lit(int(fraction * 1_000_000))
    per = p.groupBy("event_date").agg(
        F.coalesce(F.sum(F.when(sampled, money("purchase_revenue"))), F.lit(0)).alias("_g"),
        F.count_distinct(F.when(sampled, F.col("order_key"))).cast("long").alias("sampled_orders"),
    )
    return per.select(
        "event_date",
        "sampled_orders",
        (F.col("sampled_orders") / F.lit(fraction)).alias("est_total_orders"),
        round_money(F.col("_g") / F.lit(fraction).cast("decimal(10,6)")).alias("est_gross_revenue"),
    )


def approx_daily_active_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_active_users(read_export(spark, source_dir))


def approx_weekly_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_weekly_sessions(read_export(spark, source_dir))


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(order_facts(staged_from_source(spark, source_dir)))


def approx_top_items_job(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    return approx_top_items(item_lines(read_export(spark, source_dir)), share)


def sampled_daily_revenue_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return sampled_daily_revenue(staged_from_source(spark, source_dir, start_day, end_day))
