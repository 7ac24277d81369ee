"""Audits of the export: validation, shard inventory, duplicates, late rows, ids, parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR, local_day_of_micros, parse_day
from cartwheel.functions.money import money, round_money
from cartwheel.functions.keys import changed_days, row_digest
from cartwheel.functions.params import key_count, param_first
from cartwheel.operators.flatten import SESSION_ID_KEY, flatten_events
from cartwheel.operators.staging import stage_events
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START
from cartwheel.plans.inputs import staged_from_source
from cartwheel.plans.marts import daily_metrics
from cartwheel.schemas import EXPORT_SCHEMA
from cartwheel.session import fresh_dir
from cartwheel.sources.export import listed_shard_days, read_export, read_shards, shard_range
from cartwheel.sources.raw import RawTable
from cartwheel.sources.versioned import VersionedTable

EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]
# Checks whose failure would break a load: such rows are quarantined.
FATAL_CHECKS = ["bad_event_date", "unlisted_shard", "repeated_session_id_key"]


def _is(name: str):
    return F.col("event_name") == F.lit(name)


def export_checks(export: DataFrame, shards: DataFrame) -> DataFrame:
    """The export with an array ``_failed`` of the names of the checks each row fails."""
    listed = listed_shard_days(shards).select("event_date", F.lit(True).alias("_listed"))
    parsed = parse_day("event_date", strict=False)
    hits = key_count(SESSION_ID_KEY)
    position = F.array_position(F.col("event_params.key"), F.lit(SESSION_ID_KEY))
    checks = {
        "bad_event_date": parsed.isNull(),
        "unlisted_shard": parsed.isNotNull() & F.col("_listed").isNull(),
        "repeated_session_id_key": F.coalesce(hits > 1, F.lit(False)),
        "session_id_not_int": F.coalesce(position > 0, F.lit(False)) & param_first(SESSION_ID_KEY, "int_value").isNull(),
        "null_user": F.col("user_pseudo_id").isNull(),
        "null_ecommerce_on_purchase": _is("purchase") & F.col("ecommerce").isNull(),
    }
    # The listing has one row per shard day: bounded by the calendar.
    joined = export.join(F.broadcast(listed), "event_date", "left")
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )
    return joined.withColumn("_failed", failed).select(*EXPORT_COLUMNS, "_failed")


def violation_counts(checked: DataFrame) -> DataFrame:
    return (
        checked.select("event_date", F.explode("_failed").alias("check_name"))
        .groupBy("event_date", "check_name")
        .agg(F.count(F.lit(1)).cast("long").alias("violating_rows"))
    )


def quarantined_rows(checked: DataFrame) -> DataFrame:
    fatal = F.arrays_overlap("_failed", F.array(*[F.lit(c) for c in FATAL_CHECKS]))
    return checked.where(fatal).select(*EXPORT_COLUMNS)


def validate_export(export: DataFrame, shards: DataFrame, quarantine_path: str, counts_path: str) -> DataFrame:
    """Write fatal rows unchanged to a quarantine table and violation counts to a table."""
    checked = export_checks(export, shards)
    quarantined_rows(checked).write.mode("overwrite").parquet(quarantine_path)
    violation_counts(checked).write.mode("overwrite").parquet(counts_path)
    return export.sparkSession.read.parquet(counts_path)


def load_validated_events(export: DataFrame, shards: DataFrame, raw: RawTable, quarantine_path: str) -> DataFrame:
    """Load all sound rows into the raw table and write the others, with the checks they fail, to a quarantine table.

    Only days whose rows differ from the table's are written, also when none is
    left, and the quarantine table only if it differs. So a second run changes neither.
    One row per day of the export with its rows and where they went.
    """
    spark = export.sparkSession
    checked = export_checks(export, shards)
    fatal = F.arrays_overlap("_failed", F.array(*[F.lit(c) for c in FATAL_CHECKS]))
    aside = VersionedTable(spark, quarantine_path)
    bad = checked.where(fatal).withColumnRenamed("_failed", "failed_checks")
    if not aside.version().parts or changed_days(aside.read(), bad, bad.columns):
        aside.replace_all(bad)

    sound = flatten_events(checked.where(~fatal))
    days = changed_days(raw.read(), sound, [c for c in sound.columns if c != "ingested_at"])
    if days:
        raw.write_days(sound.where(F.col("event_date").isin(days)), days)
    counted = {"export_rows": export, "loaded_rows": raw.read(), "quarantined_rows": aside.read()}
    days = None
    for name, rows in counted.items():
        per_day = rows.groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
        days = per_day if days is None else days.join(per_day, "event_date", "left")
    return days.fillna(0)


def backfill_impact(
    export: DataFrame,
    loaded: tuple[str, str] = (DEFAULT_START, DEFAULT_END),
    backfilled: tuple[str, str] = ("20201025", "20201031"),
) -> DataFrame:
    """Values of the daily mart that change when earlier days are loaded too, one row per day and metric."""
    day = F.col("event_date")
    before = daily_metrics(stage_events(flatten_events(export.where(day.between(*loaded)))))
    after = daily_metrics(stage_events(flatten_events(export.where(day.between(*loaded) | day.between(*backfilled)))))
    metrics = [c for c in before.columns if c != "event_date"]
    values = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"b.{m}").cast("double").alias("value_before"),
            F.col(f"a.{m}").cast("double").alias("value_after"),
        )
        for m in metrics
    ]
    both = before.alias("b").join(after.alias("a"), F.col("a.event_date") == F.col("b.event_date"), "full")
    return both.select(
        F.coalesce("a.event_date", "b.event_date").alias("event_date"), F.inline(F.array(*values))
    ).where("not value_before <=> value_after")


def shard_inventory(export: DataFrame, shards: DataFrame) -> DataFrame:
    """Per shard day or export day: listing, rows, hours to creation and a status."""
    listed = listed_shard_days(shards).withColumn("_listed", F.lit(True))
    counts = export.groupBy("event_date").agg(F.count(F.lit(1)).cast("long").alias("event_rows"))
    out = listed.join(counts, "event_date", "full")
    day_end = (
        (F.unix_date(F.to_date("event_date", "yyyyMMdd")).cast("long") + F.lit(1)) * F.lit(MICROS_PER_DAY)
        + F.lit(8 * MICROS_PER_HOUR)
    )
    delay = F.unix_micros("created_at") - day_end
    hours = ((delay - F.pmod(delay, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("long")
    listed_flag = F.coalesce(F.col("_listed"), F.lit(False))
    rows = F.coalesce(F.col("event_rows"), F.lit(0)).cast("long")
    return out.select(
        F.col("event_date").alias("shard_day"),
        listed_flag.alias("listed"),
        "created_at",
        "last_modified_at",
        rows.alias("event_rows"),
        F.when(listed_flag, hours).alias("hours_to_create"),
        F.when(~listed_flag, "missing")
        .when(rows == 0, "empty")
        .when(F.col("last_modified_at") > F.col("created_at"), "rewritten")
        .otherwise("ok")
        .alias("status"),
    )


def transaction_id_quality(export: DataFrame, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END) -> DataFrame:
    """Per day: purchase rows, placeholder and missing ids, ids shared by orders, repeated rows."""
    p = shard_range(export, start_day, end_day).where(_is("purchase"))
    tid = F.col("ecommerce.transaction_id")
    real = tid.isNotNull() & (tid != F.lit("(not set)"))
    shared = (
        p.where(real)
        .groupBy(tid.alias("_tid"))
        .agg(F.count_distinct(F.struct("user_pseudo_id", "event_timestamp")).alias("_orders"))
        .where(F.col("_orders") >= 2)
        .select("_tid")
    )
    day_ids = p.where(real).select("event_date", tid.alias("_tid")).distinct()
    shared_per_day = (
        day_ids.join(shared, "_tid", "left_semi").groupBy("event_date").agg(F.count(F.lit(1)).alias("_shared"))
    )
    distinct_rows = (
        p.select("event_date", row_digest(EXPORT_COLUMNS).alias("_row"))
        .distinct()
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    per = p.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("long").alias("purchase_rows"),
        F.count_if(tid == F.lit("(not set)")).cast("long").alias("not_set_ids"),
        F.count_if(tid.isNull()).cast("long").alias("null_ids"),
    )
    return (
        per.join(shared_per_day, "event_date", "left")
        .join(distinct_rows, "event_date", "left")
        .select(
            "event_date",
            "purchase_rows",
            "not_set_ids",
            "null_ids",
            F.coalesce(F.col("_shared"), F.lit(0)).cast("long").alias("shared_ids"),
            (F.col("purchase_rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
        )
    )


def duplicate_events_report(export: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows, repeated rows (all and purchases) and most copies of a row."""
    # Rows are compared through a digest of all their columns, so the shuffle
    # carries a 32-byte key per row instead of the whole nested row.
    copies = export.groupBy("event_date", "event_name", row_digest(EXPORT_COLUMNS).alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per = copies.groupBy("event_date").agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.sum(F.when(_is("purchase"), F.col("_copies") - 1).otherwise(0)).cast("long").alias("repeated_purchase_rows"),
        F.max("_copies").cast("long").alias("max_copies"),
    )
    return per.select(
        "event_date",
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_purchase_rows",
        "max_copies",
    )


def late_events_report(export: DataFrame) -> DataFrame:
    """Per shard day and lag in days between the shard day and the timestamp's local day."""
    lag = F.datediff(F.to_date("event_date", "yyyyMMdd"), local_day_of_micros("event_timestamp")).cast("int")
    return export.groupBy("event_date", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("user_pseudo_id").cast("long").alias("users"),
        F.count_if(_is("purchase")).cast("long").alias("purchases"),
    )


def param_key_profile(export: DataFrame) -> DataFrame:
    """Per parameter key: rows and elements holding it, repeats, value slots used, event names.

    Each row is expanded once per distinct key it holds; the counts for that
    key are taken inside the row's own array, so no row identity or shuffle
    of whole rows is needed.
    """
    keys = F.array_distinct(F.transform("event_params", lambda p: p["key"]))
    per_key = export.select("event_name", "event_params", F.explode(keys).alias("param_key"))

    def count_where(extra):
        return F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(F.col("param_key")) & extra(p)))

    per_key = per_key.select(
        "param_key",
        "event_name",
        count_where(lambda p: F.lit(True)).alias("_occ"),
        count_where(lambda p: p["value"]["string_value"].isNotNull()).alias("_s"),
        count_where(lambda p: p["value"]["int_value"].isNotNull()).alias("_i"),
        count_where(lambda p: p["value"]["double_value"].isNotNull()).alias("_d"),
    )
    return per_key.groupBy("param_key").agg(
        F.count(F.lit(1)).cast("long").alias("rows_with_key"),
        F.sum("_occ").cast("long").alias("occurrences"),
        F.count_if(F.col("_occ") >= 2).cast("long").alias("rows_with_repeats"),
        F.sum("_s").cast("long").alias("string_values"),
        F.sum("_i").cast("long").alias("int_values"),
        F.sum("_d").cast("long").alias("double_values"),
        F.array_sort(F.collect_set("event_name")).alias("event_names"),
    )


def refund_summary(staged: DataFrame) -> DataFrame:
    """Per day: refunds on purchase rows and separate refund events, with matching to purchases."""
    zero = F.lit(0).cast("decimal(28,10)")
    purchase_ids = staged.where(_is("purchase") & F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    matched = (
        staged.where(_is("refund") & F.col("transaction_id").isNotNull())
        .join(purchase_ids, "transaction_id", "left_semi")
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    per = staged.where(F.col("event_name").isin("purchase", "refund")).groupBy("event_date").agg(
        F.sum(F.when(_is("purchase"), money("refund_value")).otherwise(zero)).alias("_prr"),
        F.count_if(_is("refund")).cast("long").alias("refund_events"),
        F.sum(F.when(_is("refund"), money("refund_value")).otherwise(zero)).alias("_rea"),
        F.count_if(_is("purchase") & (F.col("refund_value") > 0)).alias("_refunded_purchases"),
    )
    return (
        per.where((F.col("_refunded_purchases") > 0) | (F.col("refund_events") > 0))
        .join(matched, "event_date", "left")
        .select(
            "event_date",
            round_money("_prr").alias("purchase_row_refunds"),
            "refund_events",
            round_money("_rea").alias("refund_event_amount"),
            F.coalesce(F.col("_matched"), F.lit(0)).cast("long").alias("matched_refund_events"),
        )
    )


# ---------------------------------------------------------------- jobs


def validate_export_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "validate_export")
    return validate_export(
        read_export(spark, source_dir), read_shards(spark, source_dir), f"{work}/quarantine", f"{work}/violations"
    )


def shard_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shard_inventory(read_export(spark, source_dir), read_shards(spark, source_dir))


def transaction_id_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return transaction_id_quality(read_export(spark, source_dir))


def duplicate_events_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_events_report(read_export(spark, source_dir))


def late_events_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_events_report(read_export(spark, source_dir))


def param_key_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return param_key_profile(read_export(spark, source_dir))


def refund_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_summary(staged_from_source(spark, source_dir))


def load_validated_events_job(
    spark: SparkSession, source_dir: str, raw_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    return load_validated_events(
        read_export(spark, source_dir),
        read_shards(spark, source_dir),
        RawTable(spark, raw_path or fresh_dir(spark, "raw")),
        quarantine_path or fresh_dir(spark, "quarantine"),
    )


def backfill_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfill_impact(read_export(spark, source_dir))
