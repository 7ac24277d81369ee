"""Visitors, sessions and order values of any range of days, from one small summary per day.

A day's summary holds sketches that can be merged: two that count distinct
visitors and sessions, so that one seen on several days counts once, and one of
its order values. Its size has a bound whatever the day's traffic. Answers read
the summaries only, never the events.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.calendar import format_day, parse_day
from cartwheel.functions.keys import session_pair
from cartwheel.functions.money import money, round_money
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START, day_list
from cartwheel.plans.inputs import staged_from_source
from cartwheel.session import fresh_dir
from cartwheel.sources.versioned import VersionedTable

# 2^13 registers: a standard error of 1.2 % of the count.
COUNT_BITS = 13
# Ranks of order values are off by 0.3 % at most in nearly all cases.
VALUE_ITEMS = 1000
SUMMARY = "users binary, sessions binary, order_values binary, orders long, day string"


def summarize_days(staged: DataFrame) -> DataFrame:
    """One row per day with its sketches and number of orders. An order is a day's purchases with one order key."""
    day = format_day("event_date").alias("day")
    session = F.when(session_pair().isNotNull(), F.xxhash64("user_pseudo_id", "session_id"))
    visits = staged.groupBy(day).agg(
        F.hll_sketch_agg("user_pseudo_id", COUNT_BITS).alias("users"), F.hll_sketch_agg(session, COUNT_BITS).alias("sessions")
    )
    bought = staged.where((F.col("event_name") == "purchase") & F.col("order_key").isNotNull())
    orders = bought.groupBy(day, "order_key").agg(round_money(F.sum(money("purchase_revenue"))).cast("double").alias("value"))
    values = orders.groupBy("day").agg(
        F.kll_sketch_agg_double("value", VALUE_ITEMS).alias("order_values"), F.count(F.lit(1)).alias("orders")
    )
    return visits.join(values, "day", "left").select("users", "sessions", "order_values", "orders", "day")


def merged(over: Window | None = None) -> list[Column]:
    """The measures of several days' summaries together, ``over`` a window or for a whole group."""
    together = (lambda column: column.over(over)) if over is not None else (lambda column: column)
    orders = F.coalesce(together(F.sum("orders")), F.lit(0).cast("long"))
    distinct = lambda name: F.coalesce(F.hll_sketch_estimate(together(F.hll_union_agg(name))), F.lit(0)).cast("double")
    values = together(F.kll_merge_agg_double("order_values", VALUE_ITEMS))
    return [
        distinct("users").alias("est_users"),
        distinct("sessions").alias("est_sessions"),
        orders.alias("orders"),
        F.when(orders > 0, F.kll_sketch_get_quantile_double(values, F.lit(0.5))).alias("median_order_value"),
    ]


class DaySummaries:
    """The stored summaries, one partition per day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.table = spark, VersionedTable(spark, path, T.StructType.fromDDL(SUMMARY), "day")

    def put_days(self, staged: DataFrame, days: Iterable[str]) -> None:
        """Summarize these days (YYYYMMDD) anew. Neither events nor summaries of other days are read or written."""
        days = list(days)
        rows = staged.where(format_day("event_date").isin(days))
        self.table.replace_parts(summarize_days(rows), days)

    def one_range(self, first_day: str, last_day: str) -> DataFrame:
        """The measures of one range, both days (YYYYMMDD) included, as a single row; reads only its days."""
        return self.table.read().where(F.col("day").between(first_day, last_day)).agg(*merged())

    def all_ranges(self) -> DataFrame:
        """The measures of every range between the first and the last day that has a summary.

        Each day's summary goes to all ranges' first days up to it. There, the
        sketches are merged day by day, and each step gives the answer of one
        more range. Without summaries there are no ranges.
        """
        days = sorted(self.table.version().parts)
        first, last = (parse_day(F.lit(day)) for day in (days[0], days[-1])) if days else (F.lit(None).cast("date"),) * 2
        calendar = self.spark.range(1).select(F.explode(F.sequence(first, last)).alias("last_day"))
        rows = calendar.join(self.table.read().withColumn("last_day", parse_day("day")), "last_day", "left")
        starts = rows.withColumn("first_day", F.explode(F.sequence(first, F.col("last_day"))))
        so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return starts.select("first_day", "last_day", *merged(so_far))


def date_range_summary_job(
    spark: SparkSession,
    source_dir: str,
    start_day: str = DEFAULT_START,
    end_day: str = DEFAULT_END,
    path: str | None = None,
) -> DataFrame:
    """Summarize all days but the last, then add that one, and answer every range of days."""
    summaries = DaySummaries(spark, path or fresh_dir(spark, "day-summaries"))
    days = day_list(start_day, end_day)
    for part in (days[:-1], days[-1:]):
        if part:
            summaries.put_days(staged_from_source(spark, source_dir, part[0], part[-1]), part)
    return summaries.all_ranges()
