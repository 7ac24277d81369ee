"""Heavy-device alerts: a device reaching a number of events on one day, alerted once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.session import fresh_dir
from cartwheel.sources.stream import read_export_stream
from cartwheel.streaming.common import read_table, run_to_end

ALERT_SCHEMA = "user_pseudo_id string, event_date string, events long, batch_id long"
COUNT_SCHEMA = "user_pseudo_id string, events long, event_date string"


def _on_batch(alerts_path: str, counts_path: str, threshold: int) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        crossed = batch.where(F.col("events") >= threshold).select("user_pseudo_id", "event_date", F.col("events").cast("long"))
        # New alerts: pairs not alerted by any earlier batch. A replay of this
        # batch rewrites its own folder with the same pairs.
        earlier = read_table(spark, alerts_path, ALERT_SCHEMA).where(F.col("batch_id") < batch_id)
        new = crossed.join(earlier, ["user_pseudo_id", "event_date"], "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            new.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(alerts_path)
        )
        # Current counts of alerted pairs: merge the changed pairs into their days.
        days = [r[0] for r in crossed.select("event_date").distinct().collect()]
        if days:
            current = read_table(spark, counts_path, COUNT_SCHEMA).where(F.col("event_date").isin(days))
            merged = (
                current.unionByName(crossed.select("user_pseudo_id", "events", "event_date"))
                .groupBy("user_pseudo_id", "event_date")
                .agg(F.max("events").alias("events"))
            )
            # Written aside first: the merge reads the partitions it replaces.
            staged = f"{counts_path}_staging/batch={batch_id}"
            merged.write.mode("overwrite").parquet(staged)
            (
                spark.read.parquet(staged)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date")
                .parquet(counts_path)
            )

    return write


def start_heavy_user_alerts(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, threshold: int = 150, trigger: dict | None = None
) -> StreamingQuery:
    """Count events per (device, day) as they stream in and alert when a count reaches ``threshold``."""
    counts = (
        stream.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id", "event_date")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        counts.writeStream.queryName("heavy_user_alerts")
        .outputMode("update")
        .foreachBatch(_on_batch(f"{out_dir}/alerts", f"{out_dir}/counts", threshold))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def alerted_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alerted (device, day) with its current event count."""
    counts = read_table(spark, f"{out_dir}/counts", COUNT_SCHEMA)
    return counts.select("user_pseudo_id", "event_date", F.col("events").cast("long"))


def streaming_heavy_user_alerts_job(
    spark: SparkSession, source_dir: str, threshold: int = 150, work_dir: str | None = None
) -> DataFrame:
    work = work_dir or fresh_dir(spark, "stream_alerts")
    run_to_end([start_heavy_user_alerts(read_export_stream(spark, source_dir), f"{work}/tables", f"{work}/checkpoint", threshold)])
    return alerted_pairs(spark, f"{work}/tables")
