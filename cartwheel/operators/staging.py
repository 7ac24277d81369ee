"""Staging: typed, cleaned events, one row out per raw row in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.calendar import parse_day
from cartwheel.functions.keys import order_key
from cartwheel.schemas import STAGED_COLUMNS

NOT_SET = "(not set)"


def flag_to_boolean(c: str) -> Column:
    """'1' is true; anything else, NULL included, is false."""
    return F.col(c).eqNullSafe(F.lit("1"))


def sentinel_to_null(c: str, sentinel: str = NOT_SET) -> Column:
    """The placeholder value becomes NULL."""
    return F.nullif(F.col(c), F.lit(sentinel))


def null_money_to_zero(c: str) -> Column:
    """A missing amount counts as 0."""
    return F.coalesce(F.col(c), F.lit(0.0))


def stage_events(raw: DataFrame) -> DataFrame:
    """Parse the day, turn the engagement flag into a boolean, clean ids and amounts.

    - ``event_date``: ``YYYYMMDD`` to a date; malformed text fails the job.
    - ``session_engaged``: true exactly when the raw text is '1'.
    - ``transaction_id``: the '(not set)' placeholder becomes NULL.
    - amounts: NULL becomes 0.
    - ``order_key``: user and timestamp joined by '_', NULL if either is NULL.
    ``operating_system`` is dropped. Nothing is trimmed or case-folded.
    """
    return raw.select(
        parse_day("event_date").alias("event_date"),
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "session_id",
        flag_to_boolean("session_engaged").alias("session_engaged"),
        "traffic_source",
        "traffic_medium",
        sentinel_to_null("transaction_id").alias("transaction_id"),
        null_money_to_zero("purchase_revenue").alias("purchase_revenue"),
        null_money_to_zero("refund_value").alias("refund_value"),
        null_money_to_zero("tax_value").alias("tax_value"),
        null_money_to_zero("shipping_value").alias("shipping_value"),
        "device_category",
        "country",
        "ingested_at",
        order_key().alias("order_key"),
    ).select(*STAGED_COLUMNS)


def purchases(staged: DataFrame) -> DataFrame:
    """Purchase rows: event name exactly 'purchase' (case-sensitive)."""
    return staged.where(F.col("event_name") == F.lit("purchase"))
