"""Exact distinct counts over trailing day windows, for every calendar day.

For a key active on day ``a`` and next active on day ``n``, it counts in every
trailing ``w``-day window ending on days ``a`` .. ``min(a + w, n) - 1``. Each
(key, active day) row therefore contributes +1 at ``a`` and -1 at
``min(a + w, n)``; a running sum of these deltas over the calendar gives the
exact distinct count. The per-key window holds one row per active day, and
the running sum runs over one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_spine_between(df: DataFrame, day: str, out: str = "event_date") -> DataFrame:
    """Every calendar day from the earliest to the latest ``day`` in ``df``."""
    bounds = df.agg(F.min(day).alias("_a"), F.max(day).alias("_b"))
    return bounds.where(F.col("_a").isNotNull()).select(F.explode(F.sequence("_a", "_b")).alias(out))


def trailing_distinct(pairs: DataFrame, key: str, day: str, widths: Sequence[int], spine: DataFrame) -> DataFrame:
    """Distinct ``key`` count over trailing windows of each width, per spine day.

    ``pairs`` holds (key, day) rows; ``spine`` one row per calendar day in a
    column named ``day``. Returns the spine with a column ``d{w}`` per width.
    """
    active = pairs.select(key, day).where(F.col(key).isNotNull()).distinct()
    nxt = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    active = active.withColumn("_next", nxt)
    parts = []
    for w in widths:
        end = F.least(F.date_add(F.col(day), w), F.coalesce(F.col("_next"), F.date_add(F.col(day), w)))
        parts.append(
            active.select(
                F.explode(
                    F.array(
                        F.struct(F.col(day).alias("_d"), F.lit(1).alias("_delta")),
                        F.struct(end.alias("_d"), F.lit(-1).alias("_delta")),
                    )
                ).alias("_e")
            ).select(F.lit(w).alias("_w"), "_e._d", "_e._delta")
        )
    deltas = parts[0]
    for p in parts[1:]:
        deltas = deltas.unionByName(p)
    per_day = deltas.groupBy("_d").pivot("_w", list(widths)).agg(F.sum("_delta"))
    out = spine.join(per_day.withColumnRenamed("_d", day), day, "left")
    # The spine has one row per calendar day, so this ordered window is small.
    running = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    for w in widths:
        out = out.withColumn(f"d{w}", F.sum(F.coalesce(F.col(str(w)), F.lit(0))).over(running).cast("long"))
    return out.drop(*[str(w) for w in widths])
