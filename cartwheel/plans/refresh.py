"""Marts brought up to date after a load, without the events of earlier days.

Each loaded day leaves two small summaries: its orders and distinct sessions,
and its sales per product. A load then changes only

- the days and weeks it brings events for,
- the days and weeks of a buyer's former first purchase, if an earlier one was loaded,
- the products it sold, and the ranks of all.

These rows are built again from the summaries; all others are taken over from
the mart as it is. Every mart notes the days it covers, so that a run that
failed halfway is made good by the next one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.calendar import format_day, parse_day, week_start
from cartwheel.functions.keys import order_key
from cartwheel.functions.money import money, round_money, safe_mean
from cartwheel.operators.flatten import flatten_events
from cartwheel.operators.items import sold_lines
from cartwheel.operators.staging import stage_events
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START, day_list, incremental_ingest, spine
from cartwheel.plans.marts import SESSION_START, buyers, daily_metrics, ranked_products, sorted_mart, weekly_metrics
from cartwheel.schemas import PRODUCT_COLUMNS
from cartwheel.session import fresh_dir
from cartwheel.sources.export import read_export, read_shards
from cartwheel.sources.raw import RawTable
from cartwheel.sources.versioned import WHOLE, Version, VersionedTable

PRODUCT = ["item_id", "item_name", "item_category"]
MART_KEYS = {"daily_metrics": ["event_date"], "weekly_metrics": ["week_start_date", "year"], "top_products": PRODUCT}
PERIOD_MARTS = {
    "daily_metrics": (daily_metrics, "event_date", lambda day: day),
    "weekly_metrics": (weekly_metrics, "week_start_date", week_start),
}
COVERED = "days"


def summarize_events(staged: DataFrame) -> DataFrame:
    """Few rows that give the same daily and weekly marts as the staged events.

    One row per order with its amounts, per session started, and per day for
    all other events together.
    """
    bought, started = (F.col("event_name") == F.lit(name) for name in ("purchase", SESSION_START))
    keys = {
        "day": format_day("event_date"),
        "event_name": F.when(bought | started, F.col("event_name")),
        "user_pseudo_id": F.when(bought | started, F.col("user_pseudo_id")),
        "event_timestamp": F.when(bought, F.col("event_timestamp")),
        "session_id": F.when(started, F.col("session_id")),
    }
    amounts = [F.sum(F.when(bought, money(c))).alias(c) for c in ("purchase_revenue", "refund_value")]
    return staged.groupBy(*[column.alias(name) for name, column in keys.items()]).agg(*amounts)


def summarize_sales(export: DataFrame) -> DataFrame:
    """Sums per day and product, from which the product mart's measures follow."""
    lines = sold_lines(export.where(F.col("event_name") == F.lit("purchase")), keep=["event_date"])
    return lines.groupBy(F.col("event_date").alias("day"), *PRODUCT).agg(
        F.sum(money("item_revenue")).alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(money("price")).alias("prices"),
        F.count("price").alias("priced_lines"),
    )


class MartStore:
    """The three marts and the summaries behind them, under one warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str) -> None:
        amount = "decimal(38,10)"
        events = f"event_name string, user_pseudo_id string, event_timestamp long, session_id long, purchase_revenue {amount}, refund_value {amount}"
        sales = f"item_id string, item_name string, item_category string, revenue {amount}, quantity long, lines long, prices {amount}, priced_lines long"
        schema = lambda columns: T.StructType.fromDDL(f"{columns}, day string")
        self.events = VersionedTable(spark, f"{warehouse}/event_summary", schema(events), "day")
        self.sales = VersionedTable(spark, f"{warehouse}/sales_summary", schema(sales), "day")
        self.marts = {name: VersionedTable(spark, f"{warehouse}/{name}") for name in MART_KEYS}

    def add_days(self, raw: DataFrame, export: DataFrame, days: Iterable[str]) -> list[str]:
        """Summarize those of the days (YYYYMMDD) that aren't yet; returns them.

        Takes raw events and, for the products sold, the export. Rows of other days aren't read.
        """
        known = self.events.version().parts
        new = [day for day in days if day not in known]
        if new:
            # A day counts as summarized once its events are, so they come last.
            self.sales.replace_parts(summarize_sales(export.where(F.col("event_date").isin(new))), new)
            self.events.replace_parts(summarize_events(stage_events(raw.where(F.col("event_date").isin(new)))), new)
        return new

    def refresh(self, names: Iterable[str] = tuple(MART_KEYS)) -> None:
        """Bring marts up to date with all days summarized so far. Each changes in one step, or stays as it is."""
        days = sorted(self.events.version().parts)
        for name in names:
            table = self.marts[name]
            old = table.version()
            new = sorted(set(days) - set(old.notes.get(COVERED, [])))
            if old.parts and not new:
                continue
            kept = table.read() if old.parts else None
            mart = self._products(kept, days, new) if name == "top_products" else self._periods(name, kept, new)
            load, _ = table.store(sorted_mart(name, mart))

            def replace(version: Version) -> None:
                version.parts, version.notes[COVERED] = {WHOLE: [load]}, days

            table.change(replace)

    def _periods(self, name: str, kept: DataFrame | None, new: list[str]) -> DataFrame:
        build, key, period = PERIOD_MARTS[name]
        events = self.events.read().select(
            parse_day("day").alias("event_date"), "day", *self.events.schema.names[:-1], order_key().alias("order_key")
        )
        if kept is None:
            return build(events)
        changed = period_list(events, period, [*new, *former_first_days(events, new)])
        inside = period(F.col("event_date")).isin(changed)
        rows = events.where(inside)
        built = build(rows.unionByName(first_purchases(events.where(~inside), rows), allowMissingColumns=True))
        return kept.where(~F.col(key).isin(changed)).unionByName(built.where(F.col(key).isin(changed)))

    def _products(self, kept: DataFrame | None, days: list[str], new: list[str]) -> DataFrame:
        sales = self.sales.read().where(F.col("day").isin(days))
        if kept is not None:
            sold = sales.where(F.col("day").isin(new)).select(*PRODUCT).distinct()
            sales = sales.join(sold, PRODUCT, "left_semi")
        products = sales.groupBy(*PRODUCT).agg(
            round_money(F.sum("revenue")).alias("total_revenue"),
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("lines").alias("total_transactions"),
            safe_mean(F.sum("prices"), F.sum("priced_lines")).alias("avg_price"),
        )
        if kept is not None:
            others = kept.join(sold, PRODUCT, "left_anti")
            products = products.unionByName(others.select(*products.columns))
        return ranked_products(products).select(*PRODUCT_COLUMNS)


def period_list(events: DataFrame, period: Callable[[Column], Column], days: list[str]) -> list[_dt.date]:
    """The periods that hold any of the days; as few as the calendar has."""
    return [row[0] for row in events.where(F.col("day").isin(days)).select(period(F.col("event_date"))).distinct().collect()]


def former_first_days(events: DataFrame, new: list[str]) -> list[str]:
    """Days that counted a buyer as new whose first purchase is now an earlier, newly loaded day."""
    is_new = F.col("day").isin(new)
    firsts = buyers(events).groupBy("user_pseudo_id").agg(
        F.min(F.when(is_new, F.col("day"))).alias("loaded"), F.min(F.when(~is_new, F.col("day"))).alias("former")
    )
    return [row["former"] for row in firsts.where("loaded < former").select("former").distinct().collect()]


def first_purchases(others: DataFrame, rows: DataFrame) -> DataFrame:
    """For each buyer in ``rows``, a purchase without amounts on their first day among the other rows."""
    return (
        buyers(others)
        .join(buyers(rows).select("user_pseudo_id"), "user_pseudo_id", "left_semi")
        .groupBy("user_pseudo_id")
        .agg(F.min("event_date").alias("event_date"))
        .withColumn("event_name", F.lit("purchase"))
    )


def changed_rows(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of a mart that ``old`` lacks or has with other values: mart, key_1 to key_3 as text, and the change."""
    keys = MART_KEYS[name]
    values = F.struct(*[c for c in new.columns if c not in keys])
    both = new.select(*keys, values.alias("after")).join(old.select(*keys, values.alias("before")), keys, "left")
    padded = [F.col(c).cast("string") for c in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
    return both.where(~F.col("after").eqNullSafe(F.col("before"))).select(
        F.lit(name).alias("mart"),
        *[column.alias(f"key_{i}") for i, column in enumerate(padded, start=1)],
        F.when(F.col("before").isNull(), "inserted").otherwise("updated").alias("change"),
    )


# ---------------------------------------------------------------- jobs


def refresh_marts_job(
    spark: SparkSession,
    source_dir: str,
    loaded: tuple[str, str] = (DEFAULT_START, "20210130"),
    new: tuple[tuple[str, str], ...] = (("20201025", "20201031"), (DEFAULT_END, DEFAULT_END)),
    warehouse: str | None = None,
) -> DataFrame:
    """Build the marts of the loaded days, add the new days, and return the mart rows that this changed."""
    export = read_export(spark, source_dir)
    raw = flatten_events(export)
    store = MartStore(spark, warehouse or fresh_dir(spark, "warehouse"))
    store.add_days(raw, export, day_list(*loaded))
    store.refresh()
    before = {name: table.read() for name, table in store.marts.items()}
    store.add_days(raw, export, [day for days in new for day in day_list(*days)])
    store.refresh()
    out = None
    for name, table in store.marts.items():
        rows = changed_rows(name, before[name], table.read())
        out = rows if out is None else out.unionByName(rows)
    return out


def expire_old_events_job(
    spark: SparkSession,
    source_dir: str,
    keep_from: str = "20201201",
    loaded: tuple[str, str] = (DEFAULT_START, "20210130"),
    next_day: str = DEFAULT_END,
    warehouse: str | None = None,
) -> DataFrame:
    """Load some days, remove the raw events of those before ``keep_from``, then load one more day.

    The daily mart keeps the removed days, and still knows who bought on them.
    """
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    export, shards = read_export(spark, source_dir), read_shards(spark, source_dir)
    raw, store = RawTable(spark, f"{warehouse}/raw_events"), MartStore(spark, warehouse)

    def load(first: str, last: str) -> None:
        incremental_ingest(spark, export, shards, raw, first, last)
        store.add_days(raw.read(), export, day_list(first, last))
        store.refresh(["daily_metrics"])

    load(*loaded)
    removed = raw.expire(keep_from)
    load(next_day, next_day)
    left = raw.read().groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_left"))
    days = spine(spark, *loaded).union(spine(spark, next_day, next_day)).distinct()
    daily = store.marts["daily_metrics"].read().withColumn("event_date", format_day("event_date"))
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("rows_removed", "rows_left")}
    return (
        days.join(removed, "event_date", "left")
        .join(left, "event_date", "left")
        .join(daily, "event_date", "left")
        .withColumns(counts)
        .select("event_date", "rows_removed", "rows_left", "new_customers", "returning_customers")
    )
