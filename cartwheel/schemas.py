"""Schemas of the inputs, the raw table and the marts.

Every read uses an explicit schema so that day strings stay strings and the
nested export keeps its exact shape, whatever the files infer to.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", _S),
        T.StructField("int_value", _L),
        T.StructField("double_value", _D),
    ]
)
EVENT_PARAM = T.StructType([T.StructField("key", _S), T.StructField("value", PARAM_VALUE)])

ITEM = T.StructType(
    [
        T.StructField("item_id", _S),
        T.StructField("item_name", _S),
        T.StructField("item_brand", _S),
        T.StructField("item_variant", _S),
        T.StructField("item_category", _S),
        T.StructField("price", _D),
        T.StructField("quantity", _L),
        T.StructField("item_revenue", _D),
        T.StructField("coupon", _S),
    ]
)

# The nested analytics export: one row per collected event, all daily shards together.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", _S),
        T.StructField("event_timestamp", _L),
        T.StructField("event_name", _S),
        T.StructField("event_bundle_sequence_id", _L),
        T.StructField("event_server_timestamp_offset", _L),
        T.StructField("user_pseudo_id", _S),
        T.StructField("user_first_touch_timestamp", _L),
        T.StructField("platform", _S),
        T.StructField("stream_id", _S),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField(
            "traffic_source",
            T.StructType([T.StructField("source", _S), T.StructField("medium", _S)]),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("transaction_id", _S),
                    T.StructField("purchase_revenue", _D),
                    T.StructField("refund_value", _D),
                    T.StructField("tax_value", _D),
                    T.StructField("shipping_value", _D),
                ]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", _S),
                    T.StructField("operating_system", _S),
                    T.StructField("browser", _S),
                    T.StructField("browser_version", _S),
                    T.StructField("language", _S),
                    T.StructField("is_limited_ad_tracking", _S),
                ]
            ),
        ),
        T.StructField("geo", T.StructType([T.StructField("country", _S), T.StructField("city", _S)])),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

# Listing of the tables of the export dataset: daily shards and live intraday tables.
SHARDS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", _S),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("last_modified_at", T.TimestampType()),
    ]
)

# Log of requested ingest runs.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", _L),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("start_day", _S),
        T.StructField("end_day", _S),
        T.StructField("trigger_kind", _S),
    ]
)

# The flat raw event table, in column order; partitioned by event_date on disk.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_date", _S),
        T.StructField("event_timestamp", _L),
        T.StructField("event_name", _S),
        T.StructField("user_pseudo_id", _S),
        T.StructField("session_id", _L),
        T.StructField("session_engaged", _S),
        T.StructField("traffic_source", _S),
        T.StructField("traffic_medium", _S),
        T.StructField("transaction_id", _S),
        T.StructField("purchase_revenue", _D),
        T.StructField("refund_value", _D),
        T.StructField("tax_value", _D),
        T.StructField("shipping_value", _D),
        T.StructField("device_category", _S),
        T.StructField("operating_system", _S),
        T.StructField("country", _S),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

STAGED_COLUMNS = [
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "session_id",
    "session_engaged",
    "traffic_source",
    "traffic_medium",
    "transaction_id",
    "purchase_revenue",
    "refund_value",
    "tax_value",
    "shipping_value",
    "device_category",
    "country",
    "ingested_at",
    "order_key",
]

# Report column lists, in mart order.
DAILY_COLUMNS = [
    "event_date",
    "gross_revenue",
    "refund_amount",
    "net_revenue",
    "total_orders",
    "avg_order_value",
    "unique_customers",
    "new_customers",
    "returning_customers",
    "total_sessions",
    "conversion_rate_pct",
]
WEEKLY_COLUMNS = [
    "week_start_date",
    "week_end_date",
    "iso_week_number",
    "year",
    "gross_revenue",
    "refund_amount",
    "net_revenue",
    "total_orders",
    "avg_order_value",
    "unique_customers",
    "new_customers",
    "returning_customers",
    "total_sessions",
    "conversion_rate_pct",
]
PRODUCT_COLUMNS = [
    "item_id",
    "item_name",
    "item_category",
    "total_revenue",
    "total_quantity_sold",
    "total_transactions",
    "avg_price",
    "revenue_rank",
    "quantity_rank",
]
