"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import EXPORT_SCHEMA, RAW_SCHEMA, SHARDS_SCHEMA


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)


def params(**kv) -> list[tuple]:
    """Event parameters from keyword values: ints go to the int slot, strings to the string slot."""
    out = []
    for k, v in kv.items():
        values = v if isinstance(v, list) else [v]
        for x in values:
            if isinstance(x, int):
                out.append((k, (None, x, None)))
            elif isinstance(x, float):
                out.append((k, (None, None, x)))
            else:
                out.append((k, (x, None, None)))
    return out


def item(item_id, name, category, price, quantity, revenue, coupon=None) -> tuple:
    return (item_id, name, None, None, category, price, quantity, revenue, coupon)


def export_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in EXPORT_SCHEMA.fields]
    defaults = {"event_params": [], "items": []}
    return spark.createDataFrame(
        [tuple(r.get(n, defaults.get(n)) for n in names) for r in rows], EXPORT_SCHEMA
    )


def purchase(day: str, ts: int, user: str | None, revenue=None, refund=None, items=None, tid="T1", name="purchase") -> dict:
    return {
        "event_date": day,
        "event_timestamp": ts,
        "event_name": name,
        "user_pseudo_id": user,
        "ecommerce": (tid, revenue, refund, None, None),
        "items": items if items is not None else [],
    }


def shard_listing(spark: SparkSession, days: list[str], created: dt.datetime | None = None) -> DataFrame:
    created = created or dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"events_{d}", created, created) for d in days], SHARDS_SCHEMA)
