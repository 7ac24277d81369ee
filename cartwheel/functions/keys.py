"""Derived keys of orders and sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(user: str | Column = "user_pseudo_id", ts: str | Column = "event_timestamp") -> Column:
    """An order is a (user, event timestamp) pair written ``user_ts``; NULL if either is NULL."""
    u = F.col(user) if isinstance(user, str) else user
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(u, F.lit("_"), t.cast("string"))


def session_pair(user: str = "user_pseudo_id", session: str = "session_id") -> Column:
    """A session as a struct of (user, session id); NULL unless both are present."""
    return F.when(
        F.col(user).isNotNull() & F.col(session).isNotNull(), F.struct(F.col(user), F.col(session))
    )


def row_digest(columns: list[str]) -> Column:
    """A 256-bit digest of whole rows: every column, nested values in order.

    Grouping or deduplicating on it moves 32 bytes per row through a shuffle
    instead of the row itself. Distinct rows collide with probability about
    2^-256, so row equality on the digest is exact in practice.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def changed_days(old: DataFrame, new: DataFrame, columns: list[str]) -> list[str]:
    """Days (event_date) whose rows differ in number or content, whatever their order.

    Each side is reduced to one sum of row digests per day.
    """
    part = F.conv(F.substring(row_digest(columns), 1, 15), 16, 10).cast("decimal(38,0)")
    both = None
    for rows in (old, new):
        sums = rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"), F.sum(part).alias("total"))
        both = sums if both is None else both.unionByName(sums)
    differing = both.groupBy("event_date", "n", "total").agg(F.count(F.lit(1)).alias("sides")).where("sides = 1")
    # Days are few.
    return sorted({row["event_date"] for row in differing.collect()})
