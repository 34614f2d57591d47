"""Audit checks over the raw exports and current orders.

A healthy result is zero rows or a zero count.  Unless a check says otherwise,
a predicate that evaluates to null does not flag.  Checks that share a table
are also available as one-scan rule lists (see :mod:`platewise.quality.audit`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.contracts import EVENT_TYPES, ITEM_STATUSES, ORDER_STATUSES, TABLE_NAMES, key_of
from platewise.functions import status
from platewise.operators import sqltext as q
from platewise.operators.derive import diner_addresses


def flag(c: Column) -> Column:
    """A rule predicate with null read as 'no violation'."""
    return F.coalesce(c, F.lit(False))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dq_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every export, repeated rows included."""
    return _union(
        [
            tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in TABLE_NAMES
        ]
    )


DQ_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLE_NAMES
)


def dq_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per export, rows beyond one per key value (its first column); null keys count."""
    frames = []
    for t in TABLE_NAMES:
        k = key_of(t)
        frames.append(
            tables[t]
            .agg((F.count(F.lit(1)) - F.count_distinct(k)).alias("duplicate_count"))
            .select(F.lit(f"{t}.{k}").alias("key_name"), "duplicate_count")
        )
    return _union(frames)


DQ_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{key_of(t)}' AS key_name, count(*) - count(DISTINCT {key_of(t)}) AS duplicate_count FROM {t}"
    for t in TABLE_NAMES
)


def foreign_key_pairs(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, DataFrame, str, bool]]:
    """(relationship, child, child column, parent, parent column, null allowed) for every link."""
    cities, diners, restaurants, couriers = (
        tables["cities"], tables["diners"], tables["restaurants"], tables["couriers"],
    )
    orders, lines, events = tables["food_orders"], tables["order_lines"], tables["delivery_events"]
    addresses = diner_addresses(diners)
    return [
        ("diners.market_id -> cities.market_id", diners, "market_id", cities, "market_id", False),
        ("diners.home_city_id -> cities.city_id", diners, "home_city_id", cities, "city_id", False),
        ("diners.addresses.city_id -> cities.city_id", addresses, "city_id", cities, "city_id", False),
        ("restaurants.market_id -> cities.market_id", restaurants, "market_id", cities, "market_id", False),
        ("restaurants.city_id -> cities.city_id", restaurants, "city_id", cities, "city_id", False),
        ("couriers.market_id -> cities.market_id", couriers, "market_id", cities, "market_id", False),
        ("couriers.city_id -> cities.city_id", couriers, "city_id", cities, "city_id", False),
        ("food_orders.user_id -> diners.user_id", orders, "user_id", diners, "user_id", False),
        ("food_orders.restaurant_id -> restaurants.restaurant_id", orders, "restaurant_id", restaurants, "restaurant_id", False),
        ("food_orders.delivery_partner_id -> couriers.partner_id", orders, "delivery_partner_id", couriers, "partner_id", True),
        ("food_orders.address_id -> diners.addresses.address_id", orders, "address_id", addresses, "address_id", False),
        ("food_orders.city_id -> cities.city_id", orders, "city_id", cities, "city_id", False),
        ("order_lines.order_id -> food_orders.order_id", lines, "order_id", orders, "order_id", False),
        ("delivery_events.order_id -> food_orders.order_id", events, "order_id", orders, "order_id", False),
        ("delivery_events.partner_id -> couriers.partner_id", events, "partner_id", couriers, "partner_id", True),
        ("restaurant_status.restaurant_id -> restaurants.restaurant_id", tables["restaurant_status"], "restaurant_id", restaurants, "restaurant_id", False),
        ("ratings.order_id -> food_orders.order_id", tables["ratings"], "order_id", orders, "order_id", False),
        ("ratings.user_id -> diners.user_id", tables["ratings"], "user_id", diners, "user_id", False),
        ("ratings.restaurant_id -> restaurants.restaurant_id", tables["ratings"], "restaurant_id", restaurants, "restaurant_id", False),
        ("order_issues.order_id -> food_orders.order_id", tables["order_issues"], "order_id", orders, "order_id", False),
        ("refunds.order_id -> food_orders.order_id", tables["refunds"], "order_id", orders, "order_id", False),
        ("refunds.user_id -> diners.user_id", tables["refunds"], "user_id", diners, "user_id", False),
    ]


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, null_allowed: bool) -> DataFrame:
    """Child rows whose key has no parent; a null key is an orphan unless allowed."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    c = child.where(F.col(column).isNotNull()) if null_allowed else child
    return c.join(keys, column, "left_anti")


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """``relationship, orphan_count`` for every link, zero when clean.

    Child references are counted per key value before any join, so a key held by
    a third of a table reaches the exchange as one partial count per task.  The
    counted references of every child of one parent key set are unioned and meet
    that key set in a single anti join: orders are joined once for lines, events,
    ratings, tickets and refunds together, not five times.
    """
    pairs = foreign_key_pairs(tables)
    by_parent: dict[str, tuple[DataFrame, str, list]] = {}
    for name, child, col, parent, pcol, nullable in pairs:
        target = name.split(" -> ")[1]
        by_parent.setdefault(target, (parent, pcol, []))[2].append((name, child, col, nullable))
    counted = []
    for parent, pcol, children in by_parent.values():
        refs = _union(
            [
                (child.where(F.col(col).isNotNull()) if nullable else child).select(
                    F.lit(name).alias("relationship"), F.col(col).alias("_key")
                )
                for name, child, col, nullable in children
            ]
        ).groupBy("relationship", "_key").agg(F.count(F.lit(1)).alias("_rows"))
        keys = parent.select(F.col(pcol).alias("_key")).distinct()
        counted.append(refs.join(keys, "_key", "left_anti").select("relationship", "_rows"))
    found = _union(counted).groupBy("relationship").agg(F.sum("_rows").alias("_orphans"))
    spark = tables["food_orders"].sparkSession
    # One label row per declared link (a fixed list of about twenty), so clean links report 0.
    names = spark.createDataFrame([(p[0],) for p in pairs], "relationship string")
    return names.join(found, "relationship", "left").select(
        "relationship", F.coalesce(F.col("_orphans"), F.lit(0)).cast("bigint").alias("orphan_count")
    )


def dq_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows per relationship (raw rows, all versions)."""
    return foreign_key_orphans(tables)


REQUIRED_ORDER_FIELDS = (
    "order_id", "user_id", "restaurant_id", "market_id", "city_id", "address_id",
    "order_timestamp", "order_status",
)


def required_fields_rule() -> Column:
    bad = None
    for c in REQUIRED_ORDER_FIELDS:
        bad = F.col(c).isNull() if bad is None else bad | F.col(c).isNull()
    return bad


def dq_required_fields(orders: DataFrame) -> DataFrame:
    """Current orders with a null in any required column."""
    return orders.agg(F.count_if(required_fields_rule()).alias("violations"))


DQ_REQUIRED_FIELDS_SQL = f"""
WITH {q.CUR}
SELECT count_if({' OR '.join(f'{c} IS NULL' for c in REQUIRED_ORDER_FIELDS)}) AS violations FROM cur
"""


def dq_order_geography(orders: DataFrame, diners: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders whose market or city differs from the diner's or the restaurant's."""
    d = diners.select("user_id", F.col("market_id").alias("_dm"), F.col("home_city_id").alias("_dc"))
    r = restaurants.select("restaurant_id", F.col("market_id").alias("_rm"), F.col("city_id").alias("_rc"))
    j = orders.select("order_id", "user_id", "restaurant_id", "market_id", "city_id").join(d, "user_id").join(r, "restaurant_id")
    bad = (
        flag(F.col("market_id") != F.col("_dm"))
        | flag(F.col("city_id") != F.col("_dc"))
        | flag(F.col("market_id") != F.col("_rm"))
        | flag(F.col("city_id") != F.col("_rc"))
    )
    return j.agg(F.count_if(bad).alias("inconsistent_order_geographies"))


DQ_ORDER_GEOGRAPHY_SQL = f"""
WITH {q.CUR}
SELECT count_if(coalesce(o.market_id <> d.market_id, false) OR coalesce(o.city_id <> d.home_city_id, false)
             OR coalesce(o.market_id <> r.market_id, false) OR coalesce(o.city_id <> r.city_id, false))
       AS inconsistent_order_geographies
FROM cur o JOIN diners d USING (user_id) JOIN restaurants r USING (restaurant_id)
"""

ADDRESS_VALUES = ("user_id", "city_id", "zone_id", "latitude", "longitude", "address_type")


def dq_duplicate_addresses(diners: DataFrame) -> DataFrame:
    """Address entries repeated in all six values (nulls group together)."""
    return (
        diner_addresses(diners)
        .groupBy(*ADDRESS_VALUES)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


DQ_DUPLICATE_ADDRESSES_SQL = f"""
WITH a AS (SELECT u.user_id, unnest(u.addresses, recursive := true) FROM diners u)
SELECT {', '.join(ADDRESS_VALUES)}, count(*) AS row_count FROM a GROUP BY ALL HAVING count(*) > 1
"""


def dq_orders_without_items(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Current orders with no basket line."""
    return orders.select("order_id").join(order_lines.select("order_id"), "order_id", "left_anti")


DQ_ORDERS_WITHOUT_ITEMS_SQL = f"""
WITH {q.CUR} SELECT order_id FROM cur WHERE order_id NOT IN (SELECT order_id FROM order_lines)
"""


def dq_duplicate_items(order_lines: DataFrame) -> DataFrame:
    """Items on two or more lines of one order (raw lines, copies included)."""
    return (
        order_lines.groupBy("order_id", "item_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


DQ_DUPLICATE_ITEMS_SQL = (
    "SELECT order_id, item_id, count(*) AS row_count FROM order_lines GROUP BY ALL HAVING count(*) > 1"
)

VOCABULARY_CHECKS = (
    ("food_orders", "order_status", ORDER_STATUSES),
    ("delivery_events", "event_type", EVENT_TYPES),
    ("order_lines", "item_status", ITEM_STATUSES),
)


def dq_vocabularies(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values outside their vocabulary (exact match; null passes), with counts."""
    return _union(
        [
            tables[t]
            .where(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)))
            .groupBy(F.col(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(c).alias("column_name"), "value", "row_count")
            for t, c, allowed in VOCABULARY_CHECKS
        ]
    )


DQ_VOCABULARIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY {c}"
    for t, c, allowed in VOCABULARY_CHECKS
)

PERIOD_START = "2024-01-01 00:00:00"
PERIOD_END = "2026-01-01 00:00:00"


def order_timestamps_rule(start: str = PERIOD_START, end: str = PERIOD_END) -> Column:
    ts = F.col("order_timestamp")
    s = status()
    return (
        flag(ts < F.lit(start).cast("timestamp_ntz"))
        | flag(ts >= F.lit(end).cast("timestamp_ntz"))
        | flag(F.col("promised_delivery_timestamp") <= ts)
        | flag((s == "DELIVERED") & (F.col("actual_delivery_timestamp") <= ts))
        | flag((s == "CANCELLED") & (F.col("cancelled_at") <= ts))
    )


def dq_order_timestamps(orders: DataFrame) -> DataFrame:
    """Orders placed outside the period, or whose promise or end time is not after placement."""
    return orders.agg(F.count_if(order_timestamps_rule()).alias("invalid_order_timestamps"))


_ST = "upper(trim(order_status))"

DQ_ORDER_TIMESTAMPS_SQL = f"""
WITH {q.CUR}
SELECT count_if(coalesce(order_timestamp < TIMESTAMP '{PERIOD_START}', false)
             OR coalesce(order_timestamp >= TIMESTAMP '{PERIOD_END}', false)
             OR coalesce(promised_delivery_timestamp <= order_timestamp, false)
             OR coalesce({_ST} = 'DELIVERED' AND actual_delivery_timestamp <= order_timestamp, false)
             OR coalesce({_ST} = 'CANCELLED' AND cancelled_at <= order_timestamp, false)) AS invalid_order_timestamps
FROM cur
"""


def lifecycle_fields_rule() -> Column:
    s = status()
    a, c, r = (F.col("actual_delivery_timestamp"), F.col("cancelled_at"), F.col("cancellation_reason"))
    return flag(
        ((s == "DELIVERED") & (a.isNull() | c.isNotNull() | r.isNotNull()))
        | ((s == "CANCELLED") & (a.isNotNull() | c.isNull() | r.isNull()))
    )


def dq_lifecycle_fields(orders: DataFrame) -> DataFrame:
    """Orders whose delivery and cancellation fields contradict their status."""
    return orders.agg(F.count_if(lifecycle_fields_rule()).alias("invalid_order_lifecycle_fields"))


DQ_LIFECYCLE_FIELDS_SQL = f"""
WITH {q.CUR}
SELECT count_if(coalesce(({_ST} = 'DELIVERED' AND (actual_delivery_timestamp IS NULL OR cancelled_at IS NOT NULL
                                                  OR cancellation_reason IS NOT NULL))
                      OR ({_ST} = 'CANCELLED' AND (actual_delivery_timestamp IS NOT NULL OR cancelled_at IS NULL
                                                  OR cancellation_reason IS NULL)), false)) AS invalid_order_lifecycle_fields
FROM cur
"""


def order_totals_rule(tolerance: str = "0.011") -> Column:
    expected = F.col("subtotal") + F.col("delivery_fee") + F.col("tax") - F.col("discount_amount")
    return flag(F.abs(F.col("total_paid") - expected) > F.lit(Decimal(tolerance)))


def dq_order_totals(orders: DataFrame) -> DataFrame:
    """Orders whose total differs from subtotal + fee + tax − discount by more than a cent."""
    return orders.agg(F.count_if(order_totals_rule()).alias("order_total_mismatches"))


DQ_ORDER_TOTALS_SQL = f"""
WITH {q.CUR}
SELECT count_if(coalesce(abs(total_paid - (subtotal + delivery_fee + tax - discount_amount)) > 0.011, false))
       AS order_total_mismatches FROM cur
"""

MONEY_COLUMNS = ("subtotal", "delivery_fee", "tax", "discount_amount", "total_paid")


def negative_amounts_rule() -> Column:
    bad = None
    for c in MONEY_COLUMNS:
        r = flag(F.col(c) < 0)
        bad = r if bad is None else bad | r
    return bad


def dq_negative_amounts(orders: DataFrame) -> DataFrame:
    """Orders with any negative money amount."""
    return orders.agg(F.count_if(negative_amounts_rule()).alias("negative_order_values"))


DQ_NEGATIVE_AMOUNTS_SQL = f"""
WITH {q.CUR}
SELECT count_if({' OR '.join(f'coalesce({c} < 0, false)' for c in MONEY_COLUMNS)}) AS negative_order_values FROM cur
"""


def dq_excess_refunds(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Refund rows larger than their order's amount paid (not summed)."""
    j = refunds.select("order_id", "refund_amount").join(orders.select("order_id", "total_paid"), "order_id")
    return j.agg(F.count_if(flag(F.col("refund_amount") > F.col("total_paid"))).alias("refunds_exceeding_order_paid"))


DQ_EXCESS_REFUNDS_SQL = f"""
WITH {q.CUR}
SELECT count_if(coalesce(r.refund_amount > o.total_paid, false)) AS refunds_exceeding_order_paid
FROM refunds r JOIN cur o USING (order_id)
"""


def dq_missing_delivery_event(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Delivered orders with no ORDER_DELIVERED event in the log."""
    delivered_ids = events.where(F.col("event_type") == "ORDER_DELIVERED").select("order_id")
    return (
        orders.where(flag(status() == "DELIVERED"))
        .select("order_id")
        .join(delivered_ids, "order_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("delivered_orders_missing_terminal_event"))
    )


DQ_MISSING_DELIVERY_EVENT_SQL = f"""
WITH {q.CUR}
SELECT count(*) AS delivered_orders_missing_terminal_event FROM cur
WHERE {q.DELIVERED} AND order_id NOT IN (SELECT order_id FROM delivery_events WHERE event_type = 'ORDER_DELIVERED')
"""


def dq_terminal_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders whose last event by (time, id) has the wrong type or time for their status.

    Copies of an event share time, id and type, so the maximum is unaffected by them.
    """
    last = events.groupBy("order_id").agg(
        F.max(F.struct("event_timestamp", "event_id", "event_type")).alias("_last")
    )
    j = orders.select("order_id", "order_status", "actual_delivery_timestamp", "cancelled_at").join(last, "order_id")
    s = status()
    t, ts = F.col("_last.event_type"), F.col("_last.event_timestamp")
    bad = flag(
        (s == "DELIVERED") & ((t != "ORDER_DELIVERED") | (ts != F.col("actual_delivery_timestamp")))
    ) | flag((s == "CANCELLED") & ((t != "ORDER_CANCELLED") | (ts != F.col("cancelled_at"))))
    return j.agg(F.count_if(bad).alias("terminal_event_mismatches"))


DQ_TERMINAL_EVENTS_SQL = f"""
WITH {q.CUR},
l AS (SELECT order_id, arg_max(event_type, (event_timestamp, event_id)) AS t, max(event_timestamp) AS ts
      FROM delivery_events GROUP BY order_id)
SELECT count_if(coalesce({_ST} = 'DELIVERED' AND (t <> 'ORDER_DELIVERED' OR ts <> actual_delivery_timestamp), false)
             OR coalesce({_ST} = 'CANCELLED' AND (t <> 'ORDER_CANCELLED' OR ts <> cancelled_at), false))
       AS terminal_event_mismatches
FROM cur JOIN l USING (order_id)
"""


def item_values_rule() -> Column:
    s = F.col("item_status")
    missing, sub = F.col("missing_item_flag"), F.col("substitution_flag")
    return (
        flag(F.col("quantity") <= 0)
        | flag(F.col("unit_price") <= 0)
        | flag((s == "MISSING") & (~missing | sub))
        | flag((s == "SUBSTITUTED") & ~sub)
    )


def dq_item_values(order_lines: DataFrame) -> DataFrame:
    """Basket lines with a bad quantity or price, or flags that contradict their status."""
    return order_lines.agg(F.count_if(item_values_rule()).alias("invalid_item_values"))


DQ_ITEM_VALUES_SQL = """
SELECT count_if(coalesce(quantity <= 0, false) OR coalesce(unit_price <= 0, false)
             OR coalesce(item_status = 'MISSING' AND (NOT missing_item_flag OR substitution_flag), false)
             OR coalesce(item_status = 'SUBSTITUTED' AND NOT substitution_flag, false)) AS invalid_item_values
FROM order_lines
"""


def dq_refund_amounts(refunds: DataFrame) -> DataFrame:
    """Refund rows with a zero or negative amount."""
    return refunds.agg(F.count_if(flag(F.col("refund_amount") <= 0)).alias("invalid_refunds"))


DQ_REFUND_AMOUNTS_SQL = "SELECT count_if(coalesce(refund_amount <= 0, false)) AS invalid_refunds FROM refunds"


def dq_event_partners(events: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Event rows naming a courier who is unknown or works in another city or market than the order.

    Event rows are counted per (courier, order city, order market) before the
    courier lookup, so a pooled account reaches the join as a few rows.
    """
    e = (
        events.where(F.col("partner_id").isNotNull())
        .select("order_id", "partner_id")
        .join(orders.select("order_id", F.col("city_id").alias("_oc"), F.col("market_id").alias("_om")), "order_id")
        .groupBy("partner_id", "_oc", "_om")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    c = couriers.select("partner_id", F.lit(True).alias("_known"), F.col("city_id").alias("_cc"), F.col("market_id").alias("_cm"))
    j = e.join(c, "partner_id", "left")
    bad = F.col("_known").isNull() | flag(F.col("_cc") != F.col("_oc")) | flag(F.col("_cm") != F.col("_om"))
    return j.agg(F.coalesce(F.sum(F.when(bad, F.col("_rows"))), F.lit(0)).cast("bigint").alias("invalid_event_partners"))


DQ_EVENT_PARTNERS_SQL = f"""
WITH {q.CUR}
SELECT count_if(c.partner_id IS NULL OR coalesce(c.city_id <> o.city_id, false)
             OR coalesce(c.market_id <> o.market_id, false)) AS invalid_event_partners
FROM delivery_events e JOIN cur o USING (order_id) LEFT JOIN couriers c ON c.partner_id = e.partner_id
WHERE e.partner_id IS NOT NULL
"""


def refund_links_rule() -> Column:
    return (
        flag(F.col("user_id") != F.col("_order_user"))
        | flag(F.col("refund_amount") <= 0)
        | flag(F.col("refund_amount") > F.col("total_paid"))
        | flag(F.col("refund_timestamp") < F.col("order_timestamp"))
    )


def check_refund_links(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Refunds of current orders that name another user, are not positive, exceed the
    amount paid, or precede the order."""
    o = orders.select("order_id", F.col("user_id").alias("_order_user"), "total_paid", "order_timestamp")
    return refunds.join(o, "order_id").agg(F.count_if(refund_links_rule()).alias("violations"))


CHECK_REFUND_LINKS_SQL = f"""
WITH {q.CUR}
SELECT count_if(coalesce(r.user_id <> o.user_id, false) OR coalesce(r.refund_amount <= 0, false)
             OR coalesce(r.refund_amount > o.total_paid, false)
             OR coalesce(r.refund_timestamp < o.order_timestamp, false)) AS violations
FROM refunds r JOIN cur o USING (order_id)
"""


def issue_times_rule() -> Column:
    end = F.coalesce("actual_delivery_timestamp", "cancelled_at")
    rep = F.col("reported_at")
    return (
        flag(rep < F.col("order_timestamp"))
        | flag(end.isNotNull() & (rep > end))
        | flag(F.col("resolved_at") < rep)
    )


def check_issue_times(issues: DataFrame, orders: DataFrame) -> DataFrame:
    """Tickets reported before their order or after it ended, or resolved before reported."""
    o = orders.select("order_id", "order_timestamp", "actual_delivery_timestamp", "cancelled_at")
    return issues.join(o, "order_id").agg(F.count_if(issue_times_rule()).alias("violations"))


CHECK_ISSUE_TIMES_SQL = f"""
WITH {q.CUR}
SELECT count_if(coalesce(i.reported_at < o.order_timestamp, false)
             OR coalesce(coalesce(o.actual_delivery_timestamp, o.cancelled_at) IS NOT NULL
                         AND i.reported_at > coalesce(o.actual_delivery_timestamp, o.cancelled_at), false)
             OR coalesce(i.resolved_at < i.reported_at, false)) AS violations
FROM order_issues i JOIN cur o USING (order_id)
"""


def rating_links_rule() -> Column:
    return (
        flag(~F.col("rating").between(1, 5))
        | flag(status("_status") != "DELIVERED")
        | flag(F.col("_rater_market") != F.col("_order_market"))
    )


def check_rating_links(ratings: DataFrame, orders: DataFrame, diners: DataFrame) -> DataFrame:
    """Distinct ratings of current orders that are out of range, on an undelivered order,
    or by a diner of another market (an unknown rater does not flag)."""
    o = orders.select("order_id", F.col("order_status").alias("_status"), F.col("market_id").alias("_order_market"))
    d = diners.select("user_id", F.col("market_id").alias("_rater_market"))
    j = ratings.dropDuplicates().join(o, "order_id").join(d, "user_id", "left")
    return j.agg(F.count_if(rating_links_rule()).alias("violations"))


CHECK_RATING_LINKS_SQL = f"""
WITH {q.CUR}
SELECT count_if(coalesce(r.rating NOT BETWEEN 1 AND 5, false) OR coalesce(upper(trim(o.order_status)) <> 'DELIVERED', false)
             OR coalesce(d.market_id <> o.market_id, false)) AS violations
FROM (SELECT DISTINCT * FROM ratings) r JOIN cur o USING (order_id) LEFT JOIN diners d ON d.user_id = r.user_id
"""


# Checks on the derived layers: redemptions attributed to orders and per-order financials.

FINANCIAL_COMPONENTS = (
    "restaurant_commission",
    "delivery_revenue",
    "service_fee",
    "advertising_revenue",
    "promotion_cost",
    "delivery_partner_cost",
    "payment_processing_cost",
    "support_cost",
)


def financial_values_rule() -> Column:
    """Any of the eight financial components below zero."""
    bad = None
    for col in FINANCIAL_COMPONENTS:
        r = F.col(col) < 0
        bad = r if bad is None else bad | r
    return bad


def margin_reconciliation_rule(tolerance: str = "0.011") -> Column:
    """Margin differs from the four revenues minus the four costs by more than ``tolerance``."""
    revenue = F.col("restaurant_commission") + F.col("delivery_revenue") + F.col("service_fee") + F.col("advertising_revenue")
    cost = F.col("promotion_cost") + F.col("delivery_partner_cost") + F.col("payment_processing_cost") + F.col("support_cost")
    return F.abs(F.col("contribution_margin") - (revenue - cost)) > F.lit(Decimal(tolerance))


def dq_redemption_pairs(redemptions: DataFrame) -> DataFrame:
    """(order, promotion) pairs redeemed more than once, with their row count."""
    return (
        redemptions.groupBy("order_id", "promotion_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def dq_financial_values(financials: DataFrame) -> DataFrame:
    """Financial rows with a negative component."""
    return financials.agg(F.count_if(flag(financial_values_rule())).alias("invalid_financial_values"))


def dq_margin_reconciliation(financials: DataFrame, tolerance: str = "0.011") -> DataFrame:
    """Financial rows whose margin does not reconcile with its components."""
    return financials.agg(
        F.count_if(flag(margin_reconciliation_rule(tolerance))).alias("financial_margin_mismatches")
    )


def dq_missing_financials(orders: DataFrame, financials: DataFrame) -> DataFrame:
    """Current orders without a financial row (both sides are keyed by order, so the
    anti join reuses the order partitioning)."""
    return (
        orders.select("order_id")
        .join(financials.select("order_id"), "order_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("missing_financial_orders"))
    )


def _derived_sql(select: str) -> str:
    from platewise.operators.derive import FINANCIALS, REDEMPTIONS

    return f"WITH {q.CUR}, {REDEMPTIONS}, {FINANCIALS} {select}"


DQ_REDEMPTION_PAIRS_SQL = _derived_sql(
    "SELECT order_id, promotion_id, count(*) AS row_count FROM red GROUP BY order_id, promotion_id HAVING count(*) > 1"
)
DQ_FINANCIAL_VALUES_SQL = _derived_sql(
    "SELECT count_if("
    + " OR ".join(f"coalesce({c} < 0, false)" for c in FINANCIAL_COMPONENTS)
    + ") AS invalid_financial_values FROM fin"
)
DQ_MARGIN_RECONCILIATION_SQL = _derived_sql(
    "SELECT count_if(coalesce(abs(contribution_margin - (restaurant_commission + delivery_revenue + service_fee"
    " + advertising_revenue - promotion_cost - delivery_partner_cost - payment_processing_cost - support_cost))"
    " > 0.011, false)) AS financial_margin_mismatches FROM fin"
)
DQ_MISSING_FINANCIALS_SQL = _derived_sql(
    "SELECT count(*) AS missing_financial_orders FROM cur WHERE NOT EXISTS (SELECT 1 FROM fin WHERE fin.order_id = cur.order_id)"
)


SIGNUP_PERIOD = ("2022-01-01", "2025-12-31")


def check_user_dates(
    diners: DataFrame, cities: DataFrame, first_day: str = SIGNUP_PERIOD[0], last_day: str = SIGNUP_PERIOD[1]
) -> DataFrame:
    """How many diners break each rule on signup, ride-service and membership dates.

    ``first_day`` and ``last_day`` bound the signup period; midnight after the last day still
    belongs to it. A null or an unknown city breaks no rule.
    """
    launches = cities.select(F.col("city_id").alias("home_city_id"), F.col("launch_date").alias("_launch"))
    day = F.to_date("signup_timestamp")
    at = lambda text: F.lit(text).cast("timestamp_ntz")
    after = F.col("signup_timestamp") > at(last_day) + F.make_dt_interval(F.lit(1))
    rides, member = F.col("is_mobility_user"), F.col("membership_status").isNotNull()
    rules = {
        "SIGNUP_OUTSIDE_PERIOD": (F.col("signup_timestamp") < at(first_day)) | after,
        "SIGNUP_BEFORE_CITY_LAUNCH": day < F.col("_launch"),
        "MOBILITY_DATE_MISSING": rides & F.col("mobility_signup_date").isNull(),
        "MOBILITY_DATE_AFTER_SIGNUP": rides & (F.col("mobility_signup_date") > day),
        "MEMBERSHIP_DATE_MISSING": member & F.col("membership_start_date").isNull(),
        "MEMBERSHIP_BEFORE_SIGNUP": member & (F.col("membership_start_date") < day),
    }
    counted = diners.join(launches, "home_city_id", "left").agg(*(F.count_if(c).alias(rule) for rule, c in rules.items()))
    return counted.unpivot([], list(rules), "rule", "violations")


CHECK_USER_DATES_SQL = f"""
WITH d AS (SELECT diners.*, launch_date, signup_timestamp::DATE AS day FROM diners LEFT JOIN cities ON city_id = home_city_id),
v AS (SELECT count_if(signup_timestamp < '{SIGNUP_PERIOD[0]}' OR signup_timestamp > DATE '{SIGNUP_PERIOD[1]}' + INTERVAL 1 DAY) AS SIGNUP_OUTSIDE_PERIOD,
  count_if(day < launch_date) AS SIGNUP_BEFORE_CITY_LAUNCH,
  count_if(is_mobility_user AND mobility_signup_date IS NULL) AS MOBILITY_DATE_MISSING,
  count_if(is_mobility_user AND mobility_signup_date > day) AS MOBILITY_DATE_AFTER_SIGNUP,
  count_if(membership_status IS NOT NULL AND membership_start_date IS NULL) AS MEMBERSHIP_DATE_MISSING,
  count_if(membership_status IS NOT NULL AND membership_start_date < day) AS MEMBERSHIP_BEFORE_SIGNUP FROM d)
UNPIVOT v ON COLUMNS(*) INTO NAME rule VALUE violations
"""
