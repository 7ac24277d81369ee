"""Day and week trends on top of the marts: rolling sums, growth and anomalies.

These run on one row per calendar day or week, so ordered windows over the
whole result are small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import money, round_money, safe_mean
from cartwheel.operators.staging import purchases
from cartwheel.operators.trailing import day_spine_between, trailing_distinct
from cartwheel.plans.inputs import staged_from_source
from cartwheel.plans.marts import weekly_metrics


def daily_gross(staged: DataFrame) -> DataFrame:
    """Every calendar day between the first and last purchase day, with its exact gross
    (``_gross``, decimal) and the distinct orders of the trailing seven days."""
    p = purchases(staged)
    spine = day_spine_between(p, "event_date")
    sums = p.groupBy("event_date").agg(F.sum(money("purchase_revenue")).alias("_g"))
    orders = trailing_distinct(p, "order_key", "event_date", [7], spine)
    return orders.join(sums, "event_date", "left").select(
        "event_date",
        F.coalesce(F.col("_g"), F.lit(0).cast("decimal(38,10)")).alias("_gross"),
        F.col("d7").alias("orders_7d"),
    )


def rolling_7day_revenue(staged: DataFrame) -> DataFrame:
    """Day gross, trailing seven-day gross and orders, and the seven-day daily average."""
    days = daily_gross(staged)
    last7 = Window.orderBy("event_date").rowsBetween(-6, 0)
    g7 = F.sum("_gross").over(last7)
    return days.withColumn("_g7", g7).select(
        "event_date",
        round_money("_gross").alias("day_gross"),
        round_money("_g7").alias("gross_7d"),
        "orders_7d",
        safe_mean("_g7", F.lit(7)).alias("avg_daily_gross_7d"),
    )


def week_over_week_growth(weekly: DataFrame) -> DataFrame:
    """Change against the week exactly seven days earlier, from the one-row-per-week mart."""
    prev = weekly.select(
        F.date_add("week_start_date", 7).alias("week_start_date"),
        F.col("gross_revenue").alias("prev_gross_revenue"),
        F.col("total_orders").alias("_po"),
        F.col("total_sessions").alias("_ps"),
    )
    out = weekly.join(prev, "week_start_date", "left")
    g = F.col("gross_revenue").cast("decimal(20,2)")
    pg = F.col("prev_gross_revenue").cast("decimal(20,2)")
    return out.select(
        "week_start_date",
        "gross_revenue",
        "prev_gross_revenue",
        round_money(F.try_divide((g - pg) * F.lit(100), pg)).alias("gross_growth_pct"),
        "total_orders",
        (F.col("total_orders") - F.col("_po")).cast("long").alias("orders_change"),
        "total_sessions",
        (F.col("total_sessions") - F.col("_ps")).cast("long").alias("sessions_change"),
    )


def revenue_anomalies(staged: DataFrame, z_limit: float = 3.0, baseline_days: int = 28) -> DataFrame:
    """Days whose gross departs from the previous four weeks by more than ``z_limit`` deviations."""
    days = daily_gross(staged).withColumn("day_gross", F.col("_gross").cast("double"))
    base = Window.orderBy("event_date").rowsBetween(-baseline_days, -1)
    stats = days.select(
        "event_date",
        "day_gross",
        F.count("day_gross").over(base).alias("_k"),
        F.avg("day_gross").over(base).alias("baseline_mean"),
        F.stddev_pop("day_gross").over(base).alias("baseline_sd"),
    ).where(F.col("_k") == baseline_days)
    z = F.when(F.col("baseline_sd") != 0, (F.col("day_gross") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return (
        stats.withColumn("z", z)
        .where(F.abs("z") > F.lit(z_limit))
        .select(
            "event_date",
            "day_gross",
            "baseline_mean",
            "baseline_sd",
            "z",
            F.when(F.col("z") > 0, "high").otherwise("low").alias("direction"),
        )
    )


def rolling_7day_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7day_revenue(staged_from_source(spark, source_dir))


def week_over_week_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return week_over_week_growth(weekly_metrics(staged_from_source(spark, source_dir), iso_year_label=True))


def revenue_anomalies_job(spark: SparkSession, source_dir: str, z_limit: float = 3.0) -> DataFrame:
    return revenue_anomalies(staged_from_source(spark, source_dir), z_limit)
