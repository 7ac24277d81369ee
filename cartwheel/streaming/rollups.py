"""Running daily totals over the event stream.

Sums and row counts are streaming aggregations by day (combined map-side,
state in the checkpoint). Distinct counts keep a ledger of the keys seen per
day under the checkpoint folder: each micro-batch adds its new keys and
recounts only the days it touched. Each query replaces the changed day
partitions of its table, and the published result joins them by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.money import money, round_money
from cartwheel.functions.params import param_int
from cartwheel.session import fresh_dir
from cartwheel.sources.stream import read_export_stream
from cartwheel.streaming.common import KeyLedger, batch_days, read_table, run_to_end, upsert_days


def _start(df: DataFrame, name: str, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(upsert_days(out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _distinct_per_day(
    name: str, rows: DataFrame, ledgers: dict[str, tuple[KeyLedger, F.Column]], out_dir: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    """A query keeping, per ledger, the distinct keys of each day and their count per day.

    ``ledgers`` maps an output measure to its ledger and the condition a row
    must meet to carry a key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            days = batch_days(kept)
            if not days:
                return
            for measure, (ledger, cond) in ledgers.items():
                ledger.add_batch(kept.where(cond), batch_id, days)
                upsert_days(f"{out_dir}/{measure}")(ledger.day_counts(kept.sparkSession, days, measure), batch_id)
        finally:
            kept.unpersist()

    return (
        rows.writeStream.queryName(name)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_daily_revenue(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running gross, refunds and purchase rows per day, and distinct orders per day."""
    p = stream.where(F.col("event_name") == F.lit("purchase"))
    sums = p.groupBy("event_date").agg(
        F.sum(F.coalesce(money("ecommerce.purchase_revenue"), F.lit(0).cast("decimal(28,10)"))).alias("gross"),
        F.sum(F.coalesce(money("ecommerce.refund_value"), F.lit(0).cast("decimal(28,10)"))).alias("refund"),
        F.count(F.lit(1)).alias("purchase_rows"),
    )
    orders = p.select("event_date", "user_pseudo_id", "event_timestamp")
    ledger = KeyLedger(f"{checkpoint_dir}/order_keys", "user_pseudo_id string, event_timestamp long")
    return [
        _start(sums, "daily_revenue_sums", f"{out_dir}/sums", f"{checkpoint_dir}/sums", trigger),
        _distinct_per_day(
            "daily_revenue_orders",
            orders,
            {"total_orders": (ledger, F.col("user_pseudo_id").isNotNull())},
            out_dir,
            f"{checkpoint_dir}/orders",
            trigger,
        ),
    ]


def daily_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = read_table(spark, f"{out_dir}/sums", "gross decimal(38,10), refund decimal(38,10), purchase_rows long, event_date string")
    orders = read_table(spark, f"{out_dir}/total_orders", "total_orders long, event_date string")
    return sums.join(orders, "event_date", "left").select(
        "event_date",
        round_money("gross").alias("gross_revenue"),
        round_money("refund").alias("refund_amount"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.col("purchase_rows").cast("long"),
    )


def start_session_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running session_start rows, distinct sessions and distinct users per day."""
    starts = stream.where(F.col("event_name") == F.lit("session_start")).select(
        "event_date", "user_pseudo_id", param_int("ga_session_id", unique=False).alias("session_id")
    )
    rows = starts.groupBy("event_date").agg(F.count(F.lit(1)).alias("session_start_rows"))
    user = F.col("user_pseudo_id").isNotNull()
    ledgers = {
        "sessions": (
            KeyLedger(f"{checkpoint_dir}/session_keys", "user_pseudo_id string, session_id long"),
            user & F.col("session_id").isNotNull(),
        ),
        "users": (KeyLedger(f"{checkpoint_dir}/user_keys", "user_pseudo_id string"), user),
    }
    return [
        _start(rows, "session_rows", f"{out_dir}/rows", f"{checkpoint_dir}/rows", trigger),
        _distinct_per_day("session_keys", starts, ledgers, out_dir, f"{checkpoint_dir}/keys", trigger),
    ]


def session_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_table(spark, f"{out_dir}/rows", "session_start_rows long, event_date string")
    sessions = read_table(spark, f"{out_dir}/sessions", "sessions long, event_date string")
    users = read_table(spark, f"{out_dir}/users", "users long, event_date string")
    return rows.join(sessions, "event_date", "left").join(users, "event_date", "left").select(
        "event_date",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.col("session_start_rows").cast("long"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
    )


def streaming_daily_revenue_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "stream_daily_revenue")
    run_to_end(start_daily_revenue(read_export_stream(spark, source_dir), f"{work}/tables", f"{work}/checkpoints"))
    return daily_revenue_table(spark, f"{work}/tables")


def streaming_session_counts_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "stream_session_counts")
    run_to_end(start_session_counts(read_export_stream(spark, source_dir), f"{work}/tables", f"{work}/checkpoints"))
    return session_counts_table(spark, f"{work}/tables")
