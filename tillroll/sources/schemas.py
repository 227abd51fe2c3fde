"""Declared schemas of the raw shop tables.

Every table is read with its schema spelled out, so a file whose columns or
types drift is caught at load time instead of silently changing results.
Money is decimal(18,2); timestamps carry no zone (timestamp_ntz).
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(
        ("customer_id", T.LongType()),
        ("created_at", TS),
        ("first_name", T.StringType()),
        ("email", T.StringType()),
        ("country", T.StringType()),
        ("dob", T.DateType()),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("session_id", T.StringType()),
        ("status", T.StringType()),
        ("payment_status", T.StringType()),
        ("total", MONEY),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "order_lines": _schema(
        ("order_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("variant_id", T.LongType()),
        ("qty", T.IntegerType()),
        ("unit_price", MONEY),
        ("line_total", MONEY),
    ),
    "catalog_variants": _schema(
        ("variant_id", T.LongType()),
        ("product_id", T.LongType()),
        ("sku", T.StringType()),
        ("product_name", T.StringType()),
        ("size_label", T.StringType()),
        ("category_id", T.LongType()),
        ("category_name", T.StringType()),
        ("list_price", MONEY),
    ),
    "refunds": _schema(
        ("refund_id", T.LongType()),
        ("order_id", T.LongType()),
        ("amount", MONEY),
        ("created_at", TS),
        ("reason", T.StringType()),
    ),
    "return_lines": _schema(
        ("return_item_id", T.LongType()),
        ("return_id", T.LongType()),
        ("order_id", T.LongType()),
        ("variant_id", T.LongType()),
        ("qty", T.IntegerType()),
        ("reason", T.StringType()),
        ("requested_at", TS),
    ),
    "payment_attempts": _schema(
        ("transaction_id", T.LongType()),
        ("payment_intent_id", T.LongType()),
        ("order_id", T.LongType()),
        ("method_name", T.StringType()),
        ("status", T.StringType()),
        ("error_code", T.StringType()),
        ("error_message", T.StringType()),
        ("amount", MONEY),
        ("attempted_at", TS),
    ),
    "shipments": _schema(
        ("shipment_id", T.LongType()),
        ("order_id", T.LongType()),
        ("carrier", T.StringType()),
        ("shipping_method", T.StringType()),
        ("ship_region", T.StringType()),
        ("shipped_at", TS),
        ("delivered_at", TS),
    ),
    "web_sessions": _schema(
        ("session_id", T.StringType()),
        ("customer_id", T.LongType()),
        ("started_at", TS),
        ("device", T.StringType()),
        ("user_agent", T.StringType()),
        ("landing_page", T.StringType()),
    ),
    "session_events": _schema(
        ("event_id", T.LongType()),
        ("session_id", T.StringType()),
        ("event_type", T.StringType()),
        ("variant_id", T.LongType()),
        ("occurred_at", TS),
        ("received_at", TS),
    ),
    "marketing_touches": _schema(
        ("touch_id", T.LongType()),
        ("session_id", T.StringType()),
        ("channel", T.StringType()),
        ("utm_source", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("campaign_id", T.LongType()),
        ("touched_at", TS),
    ),
    "marketing_campaigns": _schema(
        ("campaign_id", T.LongType()),
        ("campaign_name", T.StringType()),
        ("legacy_slug", T.StringType()),
        ("channel", T.StringType()),
        ("starts_on", T.DateType()),
        ("ends_on", T.DateType()),
        ("budget", MONEY),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
