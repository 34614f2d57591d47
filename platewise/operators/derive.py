"""Order-level derivations: pricing, promotion eligibility and attribution, financials,
timing, restaurant acceptance, supply stress and delivery zones.

Money is computed in exact decimals and rounded half-up to cents, so results are
identical however the data is partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.contracts import TAX_RATES
from platewise.functions import delivered, elapsed_minutes, midnight
from platewise.operators import sqltext as q
from platewise.operators.orders import order_issue_counts, order_refunds


def _dec(v: str):
    return F.lit(Decimal(v))


def tax_rate(market_id: str = "market_id"):
    """Sales tax rate of a market as an exact decimal; null for an unknown market."""
    expr = None
    for market, rate in TAX_RATES.items():
        cond = F.col(market_id) == market
        expr = F.when(cond, _dec(rate)) if expr is None else expr.when(cond, _dec(rate))
    return expr


def price_orders(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Recompute each order's subtotal, tax and total from its lines and compare with stored amounts.

    Lines are hash-partitioned once by order_id; de-duplication of copied lines
    and the per-order sum both run inside that partitioning, and the join with
    the (already order-partitioned) current orders adds no exchange.
    """
    sums = (
        order_lines.repartition("order_id")
        .dropDuplicates()
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_lines"))
    )
    o = orders.select(
        "order_id", "market_id", "subtotal", "delivery_fee", "tax", "discount_amount", "total_paid"
    ).join(sums, "order_id", "left")
    subtotal = F.coalesce(F.col("_lines"), _dec("0.00")).cast("decimal(12,2)")
    tax = F.round(subtotal * tax_rate(), 2).cast("decimal(12,2)")
    total = (subtotal + F.col("delivery_fee") + tax - F.col("discount_amount")).cast(
        "decimal(12,2)"
    )
    return o.select(
        "order_id",
        subtotal.alias("subtotal"),
        tax.alias("tax"),
        total.alias("total_paid"),
        F.coalesce(
            (subtotal == F.col("subtotal")) & (tax == F.col("tax")) & (total == F.col("total_paid")),
            F.lit(False),
        ).alias("matches"),
    )


_TAX_CASE = "CASE market_id " + " ".join(f"WHEN {m} THEN {r}" for m, r in TAX_RATES.items()) + " END"

PRICE_ORDERS_SQL = f"""
WITH {q.CUR},
l AS (SELECT order_id, sum(quantity * unit_price) AS s FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
p AS (SELECT cur.order_id, cur.subtotal AS st, cur.tax AS tx, cur.total_paid AS tp, delivery_fee, discount_amount,
             coalesce(l.s, 0)::DECIMAL(12,2) AS subtotal,
             round(coalesce(l.s, 0)::DECIMAL(12,2) * ({_TAX_CASE}), 2)::DECIMAL(12,2) AS tax
      FROM cur LEFT JOIN l USING (order_id))
SELECT order_id, subtotal, tax, (subtotal + delivery_fee + tax - discount_amount)::DECIMAL(12,2) AS total_paid,
       coalesce(subtotal = st AND tax = tx AND (subtotal + delivery_fee + tax - discount_amount)::DECIMAL(12,2) = tp, false) AS matches
FROM p
"""


DAY_PARTS = 16


def promotion_days(promotions: DataFrame) -> DataFrame:
    """Each promotion repeated once per calendar day of its validity, start to end inclusive.

    Turns the interval test into an equi-join on the order date; each order then
    meets only the promotions live on its day.  Every day is repeated for ``DAY_PARTS``
    parts of its orders, so that a catalogue too large to broadcast still does not bring
    all orders of a day into one task.
    """
    return promotions.where(F.col("start_date") <= F.col("end_date")).select(
        "*",
        F.explode(F.sequence("start_date", "end_date")).alias("_day"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(DAY_PARTS - 1))).alias("_part"))


def eligible_promotions(orders: DataFrame, promotions: DataFrame, keep_columns: bool = False) -> DataFrame:
    """All (order, promotion) pairs where the promotion was live at order time and the
    basket met its minimum.

    Live means start_date 00:00 ≤ order time ≤ end_date 00:00, so most of the end
    date is excluded.  A null minimum makes a promotion ineligible; market,
    promotion type and order status are ignored.
    """
    o = orders.select(
        "order_id",
        "order_timestamp",
        "subtotal",
        "discount_amount",
        F.to_date("order_timestamp").alias("_day"),
        F.pmod(F.xxhash64("order_id"), F.lit(DAY_PARTS)).cast("int").alias("_part"),
    )
    pairs = o.join(promotion_days(promotions), ["_day", "_part"]).where(
        (F.col("order_timestamp") >= midnight("start_date"))
        & (F.col("order_timestamp") <= midnight("end_date"))
        & F.col("minimum_order_value").isNotNull()
        & (F.col("minimum_order_value") <= F.col("subtotal"))
    )
    if keep_columns:
        return pairs.drop("_day", "_part")
    return pairs.select("order_id", "promotion_id")


ELIGIBLE_PROMOTIONS_SQL = f"""
WITH {q.CUR}
SELECT order_id, promotion_id FROM cur JOIN promotions p
  ON order_timestamp >= p.start_date::TIMESTAMP AND order_timestamp <= p.end_date::TIMESTAMP
 AND p.minimum_order_value IS NOT NULL AND p.minimum_order_value <= cur.subtotal
"""


def attribute_promotions(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """For each discounted order, the one eligible promotion with the largest redeemed amount.

    Percentage promotions give subtotal × value / 100, capped at their maximum
    when set; fixed promotions give their value.  The amount is capped at the
    order's discount, rounded half-up to cents, and dropped when ≤ 0.  Ties go to
    the lowest promotion id.  Pairs are grouped inside the order partitioning,
    so choosing adds no exchange.
    """
    pairs = eligible_promotions(
        orders.where(F.col("discount_amount") > 0), promotions, keep_columns=True
    )
    kind = F.upper(F.trim("discount_type"))
    pct_amount = F.col("subtotal") * F.col("discount_value") * _dec("0.01")
    pct_amount = F.when(
        F.col("maximum_discount").isNotNull(), F.least(pct_amount, F.col("maximum_discount"))
    ).otherwise(pct_amount)
    raw = F.when(kind == "PERCENTAGE", pct_amount).when(
        kind == "FIXED_AMOUNT", F.col("discount_value")
    )
    # ``least`` passes over nulls, but an unknown discount type redeems nothing.
    capped = F.when(raw.isNotNull(), F.least(raw, F.col("discount_amount")))
    amount = F.round(capped, 2).cast("decimal(10,2)")
    return (
        pairs.select("order_id", "promotion_id", amount.alias("amount"))
        .where(F.col("amount") > 0)
        .groupBy("order_id")
        .agg(F.min(F.struct((-F.col("amount")).alias("neg"), "promotion_id")).alias("best"))
        .select(
            "order_id",
            F.col("best.promotion_id").alias("promotion_id"),
            (-F.col("best.neg")).cast("decimal(10,2)").alias("discount_amount"),
        )
    )


# Derived redemptions as a named CTE; needs ``cur``.
REDEMPTIONS = """red AS (
  SELECT order_id, promotion_id, amount AS discount_amount FROM (
    SELECT order_id, promotion_id, amount,
           row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, promotion_id) AS rk
    FROM (
      SELECT o.order_id, p.promotion_id,
             round(least(CASE upper(trim(p.discount_type))
                           WHEN 'PERCENTAGE' THEN CASE WHEN p.maximum_discount IS NOT NULL
                                THEN least(o.subtotal * p.discount_value * 0.01, p.maximum_discount)
                                ELSE o.subtotal * p.discount_value * 0.01 END
                           WHEN 'FIXED_AMOUNT' THEN p.discount_value END,
                         o.discount_amount), 2)::DECIMAL(10,2) AS amount
      FROM cur o JOIN promotions p
        ON o.order_timestamp >= p.start_date::TIMESTAMP AND o.order_timestamp <= p.end_date::TIMESTAMP
       AND p.minimum_order_value IS NOT NULL AND p.minimum_order_value <= o.subtotal
      WHERE o.discount_amount > 0)
    WHERE amount > 0)
  WHERE rk = 1)"""

ATTRIBUTE_PROMOTIONS_SQL = f"WITH {q.CUR}, {REDEMPTIONS} SELECT order_id, promotion_id, discount_amount FROM red"


def build_order_financials(
    orders: DataFrame, redemptions: DataFrame, refunds: DataFrame, issues: DataFrame
) -> DataFrame:
    """One financial row per order: four revenues, four costs and the contribution margin.

    Delivered orders earn 22% commission and 92% of the fee (otherwise 8% and
    25%); the service fee is 5.5% of the subtotal; advertising is 0.  Costs are
    the redeemed promotion, the courier (2.40 + 0.42 per delivery minute for a
    delivered order, otherwise 0.75), payment processing (2.9% + 0.30) and
    support (0.12 + 2.25 per ticket + 18% of refunds).  Each component is rounded
    half-up to cents before the margin is taken.  Courier minutes are exact
    microseconds × 7e-9 per 0.42/min, so the cost stays in decimals.
    """
    d = delivered()
    micros = F.greatest(
        F.coalesce(
            F.timestamp_diff("MICROSECOND", "order_timestamp", "actual_delivery_timestamp"),
            F.lit(0),
        ),
        F.lit(0),
    ).cast("decimal(20,0)")
    money = "decimal(10,2)"
    commission = F.round(
        F.col("subtotal") * F.when(d, _dec("0.22")).otherwise(_dec("0.08")), 2
    ).cast(money)
    delivery_revenue = F.round(
        F.col("delivery_fee") * F.when(d, _dec("0.92")).otherwise(_dec("0.25")), 2
    ).cast(money)
    service_fee = F.round(F.greatest(F.col("subtotal") * _dec("0.055"), _dec("0")), 2).cast(money)
    advertising = _dec("0.00").cast(money)
    promotion_cost = F.coalesce(F.col("_redeemed"), _dec("0.00")).cast(money)
    partner_cost = F.when(
        d, F.round(_dec("2.40") + micros * _dec("0.000000007"), 2)
    ).otherwise(_dec("0.75")).cast(money)
    payment_cost = F.round(
        F.greatest(F.col("total_paid") * _dec("0.029") + _dec("0.30"), _dec("0")), 2
    ).cast(money)
    support_cost = F.round(
        _dec("0.12")
        + _dec("2.25") * F.coalesce(F.col("issue_rows"), F.lit(0))
        + _dec("0.18") * F.coalesce(F.col("refunded"), _dec("0")),
        2,
    ).cast(money)
    j = (
        orders.select(
            "order_id",
            "order_status",
            "subtotal",
            "delivery_fee",
            "total_paid",
            "order_timestamp",
            "actual_delivery_timestamp",
        )
        .join(
            redemptions.select("order_id", F.col("discount_amount").alias("_redeemed")),
            "order_id",
            "left",
        )
        .join(order_refunds(refunds), "order_id", "left")
        .join(order_issue_counts(issues), "order_id", "left")
    )
    parts = j.select(
        "order_id",
        commission.alias("restaurant_commission"),
        delivery_revenue.alias("delivery_revenue"),
        service_fee.alias("service_fee"),
        advertising.alias("advertising_revenue"),
        promotion_cost.alias("promotion_cost"),
        partner_cost.alias("delivery_partner_cost"),
        payment_cost.alias("payment_processing_cost"),
        support_cost.alias("support_cost"),
    )
    margin = (
        F.col("restaurant_commission")
        + F.col("delivery_revenue")
        + F.col("service_fee")
        + F.col("advertising_revenue")
        - F.col("promotion_cost")
        - F.col("delivery_partner_cost")
        - F.col("payment_processing_cost")
        - F.col("support_cost")
    ).cast(money)
    return parts.withColumn("contribution_margin", margin)


# Derived financials as a named CTE; needs ``cur`` and ``red``.
FINANCIALS = f"""fin AS (
  SELECT order_id, rc AS restaurant_commission, dr AS delivery_revenue, sf AS service_fee,
         0.00::DECIMAL(10,2) AS advertising_revenue, pc AS promotion_cost, dc AS delivery_partner_cost,
         pp AS payment_processing_cost, sc AS support_cost,
         (rc + dr + sf - pc - dc - pp - sc)::DECIMAL(10,2) AS contribution_margin
  FROM (
    SELECT o.order_id,
      round(o.subtotal * CASE WHEN {q.DELIVERED} THEN 0.22 ELSE 0.08 END, 2)::DECIMAL(10,2) AS rc,
      round(o.delivery_fee * CASE WHEN {q.DELIVERED} THEN 0.92 ELSE 0.25 END, 2)::DECIMAL(10,2) AS dr,
      round(greatest(o.subtotal * 0.055, 0), 2)::DECIMAL(10,2) AS sf,
      coalesce(red.discount_amount, 0)::DECIMAL(10,2) AS pc,
      (CASE WHEN {q.DELIVERED} THEN round(2.40 + greatest(coalesce(date_diff('microsecond', o.order_timestamp,
            o.actual_delivery_timestamp), 0), 0)::DECIMAL(20,0) * 0.000000007, 2) ELSE 0.75 END)::DECIMAL(10,2) AS dc,
      round(greatest(o.total_paid * 0.029 + 0.30, 0), 2)::DECIMAL(10,2) AS pp,
      round(0.12 + 2.25 * coalesce(i.n, 0) + 0.18 * coalesce(r.s, 0), 2)::DECIMAL(10,2) AS sc
    FROM cur o
    LEFT JOIN red USING (order_id)
    LEFT JOIN (SELECT order_id, sum(refund_amount) AS s FROM refunds GROUP BY order_id) r USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS n FROM order_issues GROUP BY order_id) i USING (order_id)))"""

BUILD_ORDER_FINANCIALS_SQL = f"WITH {q.CUR}, {REDEMPTIONS}, {FINANCIALS} SELECT * FROM fin"

# The wide order table: current orders with everything known about each of them.
ORDER_MART_SQL = f"""
WITH {q.CUR}, {REDEMPTIONS}, {FINANCIALS},
l AS (SELECT order_id, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(quantity * unit_price)::DECIMAL(18,2) AS item_value
      FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) GROUP BY order_id),
e AS (SELECT order_id, min(event_timestamp) FILTER (WHERE event_type = 'RESTAURANT_ACCEPTED') AS accepted_at,
             min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS picked_up_at,
             min(event_timestamp) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS delivered_at
      FROM delivery_events GROUP BY order_id),
t AS (SELECT order_id, count(*) AS tickets FROM order_issues GROUP BY order_id),
f AS (SELECT order_id, sum(refund_amount)::DECIMAL(18,2) AS refunded FROM refunds GROUP BY order_id),
g AS (SELECT order_id, avg(rating) AS average_rating FROM (SELECT DISTINCT ON (rating_id) * FROM ratings) GROUP BY order_id)
SELECT order_id, user_id, restaurant_id, market_id, city_id, order_timestamp, order_status, total_paid,
       coalesce(lines, 0) AS lines, coalesce(units, 0) AS units, coalesce(item_value, 0)::DECIMAL(18,2) AS item_value,
       accepted_at, picked_up_at, delivered_at, coalesce(tickets, 0) AS tickets,
       coalesce(refunded, 0)::DECIMAL(18,2) AS refunded_amount, average_rating, promotion_id,
       coalesce(red.discount_amount, 0)::DECIMAL(10,2) AS redeemed_amount, contribution_margin
FROM cur LEFT JOIN l USING (order_id) LEFT JOIN e USING (order_id) LEFT JOIN t USING (order_id) LEFT JOIN f USING (order_id)
LEFT JOIN g USING (order_id) LEFT JOIN red USING (order_id) LEFT JOIN fin USING (order_id)
"""


def order_timing(orders: DataFrame) -> DataFrame:
    """Per order: when it ended, elapsed delivery minutes and minutes late (both floored at 0)."""
    actual = F.col("actual_delivery_timestamp")
    return orders.select(
        "order_id",
        F.coalesce(actual, F.col("cancelled_at")).alias("terminal_at"),
        F.coalesce(
            F.greatest(elapsed_minutes("order_timestamp", actual), F.lit(0.0)), F.lit(0.0)
        ).alias("delivery_minutes"),
        F.coalesce(
            F.greatest(elapsed_minutes("promised_delivery_timestamp", actual), F.lit(0.0)),
            F.lit(0.0),
        ).alias("late_minutes"),
    )


ORDER_TIMING_SQL = f"""
WITH {q.CUR}
SELECT order_id, coalesce(actual_delivery_timestamp, cancelled_at) AS terminal_at,
       coalesce(greatest({q.elapsed_minutes('order_timestamp', 'actual_delivery_timestamp')}, 0.0::DOUBLE), 0.0::DOUBLE) AS delivery_minutes,
       coalesce(greatest({q.elapsed_minutes('promised_delivery_timestamp', 'actual_delivery_timestamp')}, 0.0::DOUBLE), 0.0::DOUBLE) AS late_minutes
FROM cur
"""


def acceptance_rates(restaurant_status: DataFrame) -> DataFrame:
    """Per restaurant and hour of day: snapshots and the share accepting orders."""
    return restaurant_status.groupBy(
        "restaurant_id", F.hour("snapshot_at").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.try_divide(
            F.count_if(F.col("is_accepting_orders")).cast("double"), F.count(F.lit(1))
        ).alias("acceptance_rate"),
    )


ACCEPTANCE_RATES_SQL = """
SELECT restaurant_id, hour(snapshot_at)::INTEGER AS hour, count(*) AS snapshots,
       count_if(is_accepting_orders)::DOUBLE / count(*) AS acceptance_rate
FROM restaurant_status GROUP BY ALL
"""


def order_supply_stress(
    orders: DataFrame, rates: DataFrame, default_rate: float = 0.8
) -> DataFrame:
    """Per order: its restaurant's acceptance rate in the order's slot, and the supply stress.

    Orders before 16:00 use the 13:00 snapshot rate, later ones the 20:00 rate;
    a missing rate defaults to ``default_rate``.  Stress is 1 − rate clamped to [0, 1].
    """
    o = orders.select(
        "order_id",
        "restaurant_id",
        F.when(F.hour("order_timestamp") < 16, F.lit(13)).otherwise(F.lit(20)).alias("hour"),
    )
    r = rates.select("restaurant_id", "hour", "acceptance_rate")
    rate = F.coalesce(F.col("acceptance_rate"), F.lit(default_rate))
    return o.join(r, ["restaurant_id", "hour"], "left").select(
        "order_id",
        rate.alias("acceptance_rate"),
        F.least(F.greatest(F.lit(1.0) - rate, F.lit(0.0)), F.lit(1.0)).alias("stress"),
    )


ORDER_SUPPLY_STRESS_SQL = f"""
WITH {q.CUR}, ar AS ({ACCEPTANCE_RATES_SQL})
SELECT order_id, coalesce(ar.acceptance_rate, 0.8) AS acceptance_rate,
       least(greatest(1.0 - coalesce(ar.acceptance_rate, 0.8), 0.0), 1.0) AS stress
FROM cur LEFT JOIN ar ON ar.restaurant_id = cur.restaurant_id
 AND ar.hour = CASE WHEN hour(cur.order_timestamp) < 16 THEN 13 ELSE 20 END
"""


def diner_addresses(diners: DataFrame) -> DataFrame:
    """Each diner's address list flattened to one row per entry, with the diner's user_id."""
    return diners.select("user_id", F.explode("addresses").alias("a")).select(
        "user_id",
        "a.address_id",
        "a.city_id",
        "a.zone_id",
        "a.latitude",
        "a.longitude",
        "a.address_type",
        "a.created_at",
    )


def assign_zones(diners: DataFrame, cities: DataFrame, cell_degrees: str = "0.02") -> DataFrame:
    """Zone of every diner address: 0.02-degree cells of its offset from the city centre.

    Cells are computed exactly on the decimals and formatted as
    ``CITY<city:03>_Z<lat cell:+03>_<lon cell:+03>``.  Null coordinates or an
    unknown city give a null zone; ``matches_stored`` compares with the stored zone.
    """
    a = diner_addresses(diners)
    c = cities.select(
        "city_id", F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon")
    )
    step = _dec(cell_degrees)
    j = a.join(c, "city_id", "left")
    lat_cell = F.floor((F.col("latitude") - F.col("_clat")) / step).cast("bigint")
    lon_cell = F.floor((F.col("longitude") - F.col("_clon")) / step).cast("bigint")
    zone = F.when(
        F.col("_clat").isNotNull() & lat_cell.isNotNull() & lon_cell.isNotNull(),
        F.format_string("CITY%03d_Z%+03d_%+03d", F.col("city_id"), lat_cell, lon_cell),
    )
    return j.select(
        "address_id",
        zone.alias("zone_id"),
        (zone == F.col("zone_id")).alias("matches_stored"),
    )


ASSIGN_ZONES_SQL = """
WITH a AS (SELECT u.user_id, unnest(u.addresses, recursive := true) FROM diners u),
z AS (SELECT a.address_id, a.zone_id AS stored,
             CASE WHEN c.latitude IS NOT NULL AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL THEN
               printf('CITY%03d_Z%+03d_%+03d', a.city_id,
                      floor((a.latitude - c.latitude) * 50)::BIGINT,
                      floor((a.longitude - c.longitude) * 50)::BIGINT) END AS zone_id
      FROM a LEFT JOIN cities c ON c.city_id = a.city_id)
SELECT address_id, zone_id, zone_id = stored AS matches_stored FROM z
"""
