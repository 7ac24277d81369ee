"""Flatten the nested export into raw event rows.

One row out per export row: no filter, no dedup. Struct fields become
columns, two event parameters are looked up in the parameter bag, and the
load time is stamped on every row. The projection is shuffle-free and reads
only the nested fields it needs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.params import key_count, param_int, param_string
from cartwheel.schemas import RAW_COLUMNS

SESSION_ID_KEY = "ga_session_id"
SESSION_ENGAGED_KEY = "session_engaged"


def load_time(run_time: _dt.datetime | Column | None) -> Column:
    """The load-time stamp: a given time, or the query's current time."""
    if run_time is None:
        return F.current_timestamp()
    if isinstance(run_time, Column):
        return run_time.cast("timestamp")
    return F.lit(run_time).cast("timestamp")


def flat_columns(unique_session_key: bool = True) -> list[Column]:
    """The 16 flattened event columns, without the load time."""
    return [
        F.col("event_date"),
        F.col("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        param_int(SESSION_ID_KEY, unique=unique_session_key).alias("session_id"),
        param_string(SESSION_ENGAGED_KEY).alias("session_engaged"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        F.col("ecommerce.refund_value").alias("refund_value"),
        F.col("ecommerce.tax_value").alias("tax_value"),
        F.col("ecommerce.shipping_value").alias("shipping_value"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("geo.country").alias("country"),
    ]


def flatten_events(export: DataFrame, run_time: _dt.datetime | Column | None = None) -> DataFrame:
    """Raw event rows (17 columns) from export rows.

    A row holding the session id parameter twice fails the job.
    """
    return export.select(*flat_columns(), load_time(run_time).alias("ingested_at")).select(*RAW_COLUMNS)


def repeated_session_key(params: str = "event_params") -> Column:
    """True when the session id parameter occurs more than once in the row."""
    return F.coalesce(key_count(SESSION_ID_KEY, params) > 1, F.lit(False))
