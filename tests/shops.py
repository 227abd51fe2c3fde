"""Small made-up shops for tests."""

import datetime as dt
from decimal import Decimal

from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources.tables import ShopTables


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2026, month, day, 12)


def shop(spark, **tables) -> ShopTables:
    """A bundle of the given tables; columns that a row leaves out are NULL."""
    frames = {}
    for name, rows in tables.items():
        schema = RAW_SCHEMAS[name]
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    return ShopTables.from_frames(spark, frames)


def order(order_id, customer_id, when, total=100, status="shipped", **more) -> dict:
    return {"order_id": order_id, "customer_id": customer_id, "status": status, "total": Decimal(total), "created_at": when, "updated_at": when} | more


def touch(touch_id, session_id, channel, when) -> dict:
    return {"touch_id": touch_id, "session_id": session_id, "channel": channel, "touched_at": when}
