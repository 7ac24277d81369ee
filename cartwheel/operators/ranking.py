"""Distributed ranks, row numbers and exact percentiles.

A window ordered over a whole table runs in one task. These helpers instead
reduce the input to a histogram of distinct values and split it into ordered
ranges, so every task holds a bounded slice whatever the data size or skew:

1. ``histogram``: one row per distinct (group, value) with its row count.
2. The histogram is range-partitioned in sort order and checkpointed, so
   partition ids and positions are stable.
3. A running count within each partition plus the totals of all earlier
   partitions (one row each) gives, for each distinct value, how many rows
   sort before it. What lies before its group is taken off.

Rows of a multi-column sort (reports) are numbered the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import shared_dir


def _running_before(df: DataFrame, order: Sequence[Column], weight: str | None) -> DataFrame:
    """Adds ``_before``: total weight of all rows sorting strictly before each row.

    Rows that tie on ``order`` get distinct, consecutive positions in an
    arbitrary order among themselves.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    w = F.col(weight) if weight else F.lit(1)
    pos = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    pos = pos.withColumn("_local", F.coalesce(F.sum(w).over(within), F.lit(0)).cast("long"))
    totals = pos.groupBy("_pid").agg(F.sum(w).cast("long").alias("_ptotal"))
    # One row per range partition: a bounded table, safe to broadcast.
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_ptotal").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        .cast("long")
        .alias("_offset"),
    )
    return (
        pos.join(F.broadcast(offsets), "_pid")
        .withColumn("_before", F.col("_offset") + F.col("_local"))
        .drop("_pid", "_mid", "_local", "_offset")
    )


def _value_order(value: str, descending: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))


def _histogram_before(
    df: DataFrame, groups: Sequence[str], value: str, descending: bool
) -> DataFrame:
    """Distinct (group, value) rows with ``_n`` and ``_before``: rows of the group sorting strictly before."""
    order = [*(F.col(g).asc_nulls_first() for g in groups), _value_order(value, descending)]
    pos = _running_before(histogram(df, groups, value), order, "_n").select(*groups, value, "_n", "_before")
    if not groups:
        return pos
    starts = pos.groupBy(*[F.col(g).alias(f"_o{i}") for i, g in enumerate(groups)]).agg(F.min("_before").alias("_start"))
    cond = [pos[g].eqNullSafe(starts[f"_o{i}"]) for i, g in enumerate(groups)]
    return pos.join(starts, cond).select(*groups, value, "_n", (F.col("_before") - F.col("_start")).alias("_before"))


def count_before(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = False,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Adds ``out``: rows of the same group whose ``value`` sorts strictly before.

    Ascending or descending, NULL values last. ``1 + out`` is the SQL
    ``rank()``: ties share it and gaps follow.
    """
    pos = _histogram_before(df, groups, value, descending).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col(value).alias("_v"),
        F.col("_before").alias(out),
    )
    cond = [df[value].eqNullSafe(pos["_v"])] + [df[g].eqNullSafe(pos[f"_g{i}"]) for i, g in enumerate(groups)]
    return df.join(pos, cond, "left").drop("_v", *[f"_g{i}" for i in range(len(groups))])


def rank_by(df: DataFrame, value: str, out: str, descending: bool = True, groups: Sequence[str] = ()) -> DataFrame:
    """SQL ``rank()`` over ``value`` (NULLs last) as a long column ``out``."""
    counted = count_before(df, value, "_cb", descending, groups)
    return counted.withColumn(out, (F.col("_cb") + F.lit(1)).cast("long")).drop("_cb")


def sequence_numbers(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Number rows 1..N in ``order`` (ties in arbitrary order)."""
    return _running_before(df, order, None).withColumn(out, (F.col("_before") + F.lit(1)).cast("long")).drop("_before")


def nearest_rank_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per group.

    The p-th percentile of n sorted values is the value at 1-based position
    ceil(p * n / 100). NULL values are ignored. One row per group with a
    column ``p{p}`` per percent and ``n``.
    """
    present = df.where(F.col(value).isNotNull())
    pos = _histogram_before(present, groups, value, descending=False)
    sizes = pos.groupBy(*groups).agg(F.sum("_n").cast("long").alias("n"))
    targets = sizes.select(
        *[F.col(g).alias(f"_t{i}") for i, g in enumerate(groups)],
        "n",
        F.explode(F.array(*[F.lit(int(p)) for p in percents])).alias("_p"),
    ).withColumn("_t", F.greatest(F.lit(1), ((F.col("_p") * F.col("n") + F.lit(99)) / F.lit(100)).cast("long")))
    cond = [pos[g].eqNullSafe(targets[f"_t{i}"]) for i, g in enumerate(groups)] + [
        pos["_before"] < targets["_t"],
        targets["_t"] <= pos["_before"] + pos["_n"],
    ]
    hits = pos.join(targets, cond).select(*groups, "n", "_p", F.col(value).alias("_val"))
    aggs = [F.max(F.when(F.col("_p") == F.lit(int(p)), F.col("_val"))).alias(f"p{int(p)}") for p in percents]
    return hits.groupBy(*groups).agg(F.max("n").alias("n"), *aggs)
