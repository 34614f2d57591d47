"""Small hand-made tables for semantic tests; every row here is invented for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from platewise.contracts import schema_of

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)

ORDER_DEFAULTS = dict(
    order_id=1,
    user_id=10,
    restaurant_id=100,
    delivery_partner_id=None,
    market_id=1,
    city_id=1,
    address_id=1000,
    order_timestamp=T0,
    promised_delivery_timestamp=T0 + dt.timedelta(minutes=30),
    actual_delivery_timestamp=T0 + dt.timedelta(minutes=25),
    order_status="DELIVERED",
    subtotal=Decimal("20.00"),
    delivery_fee=Decimal("2.00"),
    tax=Decimal("1.00"),
    discount_amount=Decimal("0.00"),
    total_paid=Decimal("23.00"),
    cancelled_at=None,
    cancellation_reason=None,
    updated_at=T0 + dt.timedelta(hours=1),
)

EVENT_DEFAULTS = dict(
    event_id=1,
    order_id=1,
    partner_id=None,
    event_type="ORDER_PLACED",
    event_timestamp=T0,
    latitude=None,
    longitude=None,
    received_at=T0,
)

PROMOTION_DEFAULTS = dict(
    promotion_id=1,
    promotion_name="promo",
    promotion_type="WEEKDAY",
    discount_type="PERCENTAGE",
    discount_value=Decimal("10.00"),
    minimum_order_value=Decimal("0.00"),
    maximum_discount=None,
    start_date=dt.date(2025, 3, 1),
    end_date=dt.date(2025, 3, 31),
)

DEFAULTS = {
    "food_orders": ORDER_DEFAULTS,
    "delivery_events": EVENT_DEFAULTS,
    "promotions": PROMOTION_DEFAULTS,
}


def table(spark, name: str, rows: list[dict]):
    """A DataFrame with the export's declared schema; unnamed columns take defaults or null."""
    schema = schema_of(name)
    base = DEFAULTS.get(name, {})
    data = [tuple({**base, **r}.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schema)
