"""Table contracts of the marketplace exports.

Each of the twelve raw exports has a declared schema (column order and Spark
type), a set of columns that must never be null, and a key column (the first
column).  Vocabularies hold the allowed values of enumerated columns.  These
declarations drive reading, conforming, quarantining and the quality checks.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Declared column order and types of each raw export, as Spark DDL.
TABLE_DDL: dict[str, str] = {
    "cities": (
        "city_id INT, market_id INT, city_name STRING, country STRING, currency STRING, "
        "timezone STRING, market_launch_date DATE, market_status STRING, market_type STRING, "
        "launch_date DATE, population INT, population_density DECIMAL(10,2), urban_tier STRING, "
        "latitude DECIMAL(9,6), longitude DECIMAL(9,6)"
    ),
    "promotions": (
        "promotion_id BIGINT, promotion_name STRING, promotion_type STRING, discount_type STRING, "
        "discount_value DECIMAL(10,2), minimum_order_value DECIMAL(10,2), "
        "maximum_discount DECIMAL(10,2), start_date DATE, end_date DATE"
    ),
    "diners": (
        "user_id BIGINT, market_id INT, home_city_id INT, signup_timestamp TIMESTAMP_NTZ, "
        "acquisition_channel STRING, acquisition_source STRING, is_mobility_user BOOLEAN, "
        "mobility_signup_date DATE, membership_status STRING, membership_start_date DATE, "
        "addresses ARRAY<STRUCT<address_id: BIGINT, city_id: INT, zone_id: STRING, "
        "latitude: DECIMAL(9,6), longitude: DECIMAL(9,6), address_type: STRING, "
        "created_at: TIMESTAMP_NTZ>>"
    ),
    "restaurants": (
        "restaurant_id BIGINT, market_id INT, city_id INT, restaurant_name STRING, "
        "cuisine_type STRING, price_band STRING, onboard_date DATE, offboard_date DATE, "
        "chain_flag BOOLEAN, restaurant_rating DECIMAL(3,2), delivery_radius_km DECIMAL(6,2)"
    ),
    "couriers": (
        "partner_id BIGINT, market_id INT, city_id INT, onboard_date DATE, offboard_date DATE, "
        "vehicle_type STRING, partner_rating DECIMAL(3,2)"
    ),
    "food_orders": (
        "order_id BIGINT, user_id BIGINT, restaurant_id BIGINT, delivery_partner_id BIGINT, "
        "market_id INT, city_id INT, address_id BIGINT, order_timestamp TIMESTAMP_NTZ, "
        "promised_delivery_timestamp TIMESTAMP_NTZ, actual_delivery_timestamp TIMESTAMP_NTZ, "
        "order_status STRING, subtotal DECIMAL(10,2), delivery_fee DECIMAL(10,2), "
        "tax DECIMAL(10,2), discount_amount DECIMAL(10,2), total_paid DECIMAL(10,2), "
        "cancelled_at TIMESTAMP_NTZ, cancellation_reason STRING, updated_at TIMESTAMP_NTZ"
    ),
    "order_lines": (
        "order_item_id BIGINT, order_id BIGINT, item_id BIGINT, item_name STRING, quantity INT, "
        "unit_price DECIMAL(10,2), item_status STRING, missing_item_flag BOOLEAN, "
        "substitution_flag BOOLEAN"
    ),
    "delivery_events": (
        "event_id BIGINT, order_id BIGINT, partner_id BIGINT, event_type STRING, "
        "event_timestamp TIMESTAMP_NTZ, latitude DECIMAL(9,6), longitude DECIMAL(9,6), "
        "received_at TIMESTAMP_NTZ"
    ),
    "restaurant_status": (
        "availability_id BIGINT, restaurant_id BIGINT, snapshot_at TIMESTAMP_NTZ, "
        "is_accepting_orders BOOLEAN, estimated_prep_time_min INT, capacity_status STRING"
    ),
    "ratings": (
        "rating_id BIGINT, order_id BIGINT, user_id BIGINT, restaurant_id BIGINT, rating INT, "
        "rating_timestamp TIMESTAMP_NTZ, review_text STRING"
    ),
    "order_issues": (
        "issue_id BIGINT, order_id BIGINT, issue_type STRING, severity STRING, "
        "reported_at TIMESTAMP_NTZ, resolved_at TIMESTAMP_NTZ"
    ),
    "refunds": (
        "refund_id BIGINT, order_id BIGINT, user_id BIGINT, refund_amount DECIMAL(10,2), "
        "refund_type STRING, refund_reason STRING, refund_timestamp TIMESTAMP_NTZ"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_DDL)

# Columns each export promises never to leave null.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "cities": (
        "city_id", "city_name", "country", "currency", "latitude", "launch_date", "longitude",
        "market_id", "market_launch_date", "market_status", "market_type",
        "population_density", "timezone", "urban_tier",
    ),
    "promotions": (
        "discount_type", "discount_value", "end_date", "promotion_id", "promotion_name",
        "promotion_type", "start_date",
    ),
    "diners": (
        "acquisition_channel", "addresses", "home_city_id", "is_mobility_user", "market_id",
        "signup_timestamp", "user_id",
    ),
    "restaurants": (
        "city_id", "market_id", "onboard_date", "price_band", "restaurant_id", "restaurant_name",
    ),
    "couriers": ("city_id", "market_id", "onboard_date", "partner_id"),
    "food_orders": (
        "address_id", "city_id", "delivery_fee", "discount_amount", "market_id", "order_id",
        "order_timestamp", "promised_delivery_timestamp", "restaurant_id", "subtotal", "tax",
        "total_paid", "updated_at",
    ),
    "order_lines": (
        "item_id", "item_name", "item_status", "missing_item_flag", "order_id", "order_item_id",
        "quantity", "substitution_flag", "unit_price",
    ),
    "delivery_events": ("event_id", "event_timestamp", "event_type", "order_id", "received_at"),
    "restaurant_status": ("availability_id", "is_accepting_orders", "restaurant_id", "snapshot_at"),
    "ratings": ("order_id", "rating", "rating_id", "rating_timestamp", "restaurant_id", "user_id"),
    "order_issues": ("issue_id", "issue_type", "order_id", "reported_at"),
    "refunds": (
        "order_id", "refund_amount", "refund_id", "refund_reason", "refund_timestamp",
        "refund_type", "user_id",
    ),
}

# Order status values.
ORDER_STATUSES = ("DELIVERED", "CANCELLED")
# Basket line status values.
ITEM_STATUSES = ("FULFILLED", "MISSING", "SUBSTITUTED")
# Delivery lifecycle event types, in lifecycle order; a cancelled order ends with the last one.
EVENT_TYPES = (
    "ORDER_PLACED", "RESTAURANT_ACCEPTED", "PREPARATION_STARTED", "PARTNER_REQUESTED",
    "PARTNER_ASSIGNED", "PARTNER_ARRIVED", "ORDER_PICKED_UP", "ORDER_DELIVERED",
    "ORDER_CANCELLED",
)
# The eight steps of a delivered order, in order.
DELIVERED_LIFECYCLE = EVENT_TYPES[:8]
# Support ticket types.
ISSUE_TYPES = (
    "LATE_DELIVERY", "MISSING_ITEM", "WRONG_ITEM", "COLD_FOOD", "DAMAGED_FOOD",
    "RESTAURANT_QUALITY", "DRIVER_BEHAVIOR", "PAYMENT_ISSUE", "OTHER",
)
# Ticket severities.
SEVERITIES = ("LOW", "MEDIUM", "HIGH")
# Refund types.
REFUND_TYPES = ("FULL", "PARTIAL", "ITEM_LEVEL", "DELIVERY_FEE", "GOODWILL")
# Address types.
ADDRESS_TYPES = ("HOME", "WORK", "OTHER")
# Restaurant capacity states.
CAPACITY_STATES = ("NORMAL", "BUSY", "HIGH", "FULL")
# Promotion discount types.
DISCOUNT_TYPES = ("PERCENTAGE", "FIXED_AMOUNT")
# Promotion types.
PROMOTION_TYPES = ("FIRST_ORDER", "WEEKDAY", "WEEKEND", "MEMBERSHIP", "REACTIVATION")

# Sales tax rate by market id, applied to the undiscounted subtotal.
TAX_RATES = {1: "0.05", 2: "0.085", 3: "0.10", 4: "0.20", 5: "0.10"}


def schema_of(table: str) -> StructType:
    """The declared Spark schema of a raw export."""
    return StructType.fromDDL(TABLE_DDL[table])


def column_names(table: str) -> list[str]:
    """Declared column names of a raw export, in order (no Spark session needed)."""
    names, depth, start = [], 0, 0
    ddl = TABLE_DDL[table]
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


def key_of(table: str) -> str:
    """The key column of a raw export: its first declared column."""
    return column_names(table)[0]
