"""Event parameters as custom dimensions of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.keys import session_pair
from cartwheel.functions.money import money, round_money
from cartwheel.operators.flatten import flat_columns
from cartwheel.sources.export import read_export

SLOTS = ["string_value", "int_value", "double_value"]
DEFAULT_KEYS = ("page_title", "ga_session_number", "percent_scrolled", "session_engaged")


def parameter_breakdown(export: DataFrame, keys: tuple[str, ...] = DEFAULT_KEYS) -> DataFrame:
    """Events, users, sessions, orders and revenue for each value of the parameters named.

    A value is whatever its string, integer and double slots hold, so values of
    any type work alike, an empty one included. An event that repeats a
    parameter counts once for each of its different values.
    """
    named = F.filter("event_params", lambda p: p["key"].isin(*keys))
    value = lambda p: F.struct(p["key"].alias("param_key"), *[p["value"][slot].alias(slot) for slot in SLOTS])
    rows = export.select(F.array_distinct(F.transform(named, value)).alias("values"), *flat_columns())
    bought = F.col("event_name") == F.lit("purchase")
    order = F.when(bought & F.col("user_pseudo_id").isNotNull(), F.struct("user_pseudo_id", "event_timestamp"))
    measures = rows.select(
        F.inline("values"),
        "user_pseudo_id",
        session_pair().alias("session"),
        order.alias("order"),
        F.when(bought, money("purchase_revenue")).alias("revenue"),
    )
    return measures.groupBy("param_key", *SLOTS).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("session").alias("sessions"),
        F.count_distinct("order").alias("orders"),
        F.coalesce(round_money(F.sum("revenue")), F.lit(0.0)).alias("gross_revenue"),
    )


def parameter_breakdown_job(spark: SparkSession, source_dir: str, keys: tuple[str, ...] = DEFAULT_KEYS) -> DataFrame:
    return parameter_breakdown(read_export(spark, source_dir), keys)
