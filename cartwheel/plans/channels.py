"""Where traffic and buyers come from: referring sites, campaign links, apps and shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import parse_day
from cartwheel.functions.money import money, round_money
from cartwheel.functions.params import param_int, param_string
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START
from cartwheel.session import shared_dir
from cartwheel.sources.export import OTHER_STREAMS_TABLE, read_export, shard_range

MICROS_PER_HOUR = 3_600_000_000


def _purchase() -> Column:
    return F.col("event_name") == "purchase"


def _amount() -> Column:
    """Order amount of purchases, a missing one as 0; NULL for other events."""
    return F.when(_purchase(), money(F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))))


def referrer_sources(export: DataFrame, own_hosts: tuple[str, ...] = ("shop.example",)) -> DataFrame:
    """Sessions, purchasing sessions and revenue per referring host.

    A session belongs to the host of its earliest event with an outside
    referrer; sessions without one are counted under NULL.
    """
    host = F.lower(F.regexp_extract(param_string("page_referrer"), r"://([^/?#]*)", 1))
    rows = export.select(
        "user_pseudo_id",
        param_int("ga_session_id", unique=False).alias("session_id"),
        "event_timestamp",
        F.when(~host.isin("", *own_hosts), host).alias("host"),
        _purchase().alias("purchase"),
        _amount().alias("amount"),
    ).where("user_pseudo_id is not null and session_id is not null")
    sessions = rows.groupBy("user_pseudo_id", "session_id").agg(
        F.min(F.when(F.col("host").isNotNull(), F.struct("event_timestamp", "host")))["host"].alias("referrer_host"),
        F.max("purchase").alias("purchase"),
        F.sum("amount").alias("amount"),
    )
    return sessions.groupBy("referrer_host").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("purchase").alias("purchasing_sessions"),
        F.coalesce(round_money(F.sum("amount")), F.lit(0.0)).alias("revenue"),
    )


def campaign_attribution(export: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per campaign that a device last followed before buying.

    Events are first reduced to one row per device and time. The last campaign
    is then looked up within the hour, and before that among one row per
    device and hour, so that a busy device's events are spread over many tasks.
    """
    query = F.regexp_extract(param_string("page_location"), r"^[^?]*\?([^#]*)", 1)
    campaign = F.nullif(F.regexp_extract(query, r"(?:^|&)utm_campaign=([^&]*)", 1), F.lit(""))
    shared_dir(export.sparkSession)
    moments = (
        export.select(
            "user_pseudo_id",
            "event_timestamp",
            campaign.alias("campaign"),
            _purchase().alias("purchase"),
            _amount().alias("amount"),
        )
        .where("purchase or (campaign is not null and user_pseudo_id is not null)")
        .groupBy("user_pseudo_id", "event_timestamp")
        .agg(F.min("campaign").alias("campaign"), F.max("purchase").alias("purchase"), F.sum("amount").alias("amount"))
        .withColumn("hour", F.floor(F.col("event_timestamp") / MICROS_PER_HOUR))
        .checkpoint(eager=True)
    )
    known = moments.where("user_pseudo_id is not null")
    hour = Window.partitionBy("user_pseudo_id", "hour").orderBy("event_timestamp")
    earlier = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        known.groupBy("user_pseudo_id", "hour")
        .agg(F.max(F.when(F.col("campaign").isNotNull(), F.struct("event_timestamp", "campaign")))["campaign"].alias("last"))
        .select("user_pseudo_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    )
    credited = (
        known.withColumn("campaign", F.last("campaign", ignorenulls=True).over(hour))
        .where("purchase")
        .join(hours, ["user_pseudo_id", "hour"])
        .select(F.coalesce("campaign", "before").alias("campaign"), "user_pseudo_id", "amount")
    )
    unknown = moments.where("user_pseudo_id is null").select(F.lit(None).cast("string").alias("campaign"), "user_pseudo_id", "amount")
    return (
        credited.unionByName(unknown)
        .groupBy("campaign", "user_pseudo_id")
        .agg(F.count("user_pseudo_id").alias("orders"), F.sum("amount").alias("amount"))
        .groupBy("campaign")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("user_pseudo_id").alias("buyers"),
            round_money(F.sum("amount")).alias("revenue"),
        )
    )


def daily_metrics_by_platform(events: DataFrame) -> DataFrame:
    """Daily revenue, orders and sessions per collection platform and stream, for every day with an event.

    One row per order or session is made first, so counting them needs no
    further copies of the events.
    """
    session_start = F.col("event_name") == "session_start"
    key = F.when(_purchase(), F.col("event_timestamp")).when(session_start, param_int("ga_session_id"))
    groups = ["event_date", "platform", "stream_id"]
    keyed = (
        events.select(
            *groups,
            _purchase().alias("purchase"),
            F.when(_purchase() | session_start, F.col("user_pseudo_id")).alias("user"),
            key.alias("key"),
            _amount().alias("amount"),
        )
        .groupBy(*groups, "purchase", "user", "key")
        .agg(F.sum("amount").alias("amount"))
    )
    whole = F.col("user").isNotNull() & F.col("key").isNotNull()
    return (
        keyed.groupBy(*groups)
        .agg(
            F.coalesce(round_money(F.sum("amount")), F.lit(0.0)).alias("gross_revenue"),
            F.count_if(F.col("purchase") & whole).alias("total_orders"),
            F.count_if(~F.col("purchase") & whole).alias("total_sessions"),
        )
        .withColumn("event_date", parse_day("event_date"))
    )


def referrer_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return referrer_sources(read_export(spark, source_dir))


def campaign_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_attribution(read_export(spark, source_dir))


def daily_metrics_by_platform_job(
    spark: SparkSession, source_dir: str, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END
) -> DataFrame:
    events = read_export(spark, source_dir).unionByName(read_export(spark, source_dir, OTHER_STREAMS_TABLE))
    return daily_metrics_by_platform(shard_range(events, start_day, end_day))
