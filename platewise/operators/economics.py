"""Unit economics: margin by segment, margin components, courier cost by segment, and
the margin views repeated under root-cause and unit-economics names.

Fact rows are summed per id (restaurant, courier) before they meet a
dimension, and the partial sums are re-aggregated afterwards: means are kept as
exact (sum, count) pairs so re-aggregation does not change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import delivered, demand_window, exact_mean, pct, ratio, round2, value_band
from platewise.operators import derive
from platewise.operators import sqltext as q
from platewise.operators import marketplace as mk_sql
from platewise.operators.marketplace import market_margin


def _partial_margin(df: DataFrame, *keys) -> DataFrame:
    m = F.col("contribution_margin")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(m).alias("_sum"),
        F.count(m).alias("_cnt"),
        F.count_if(m < 0).alias("_neg"),
    )


def _merge_margin(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("_n").alias("orders"),
        F.sum("_sum").alias("_sum"),
        F.sum("_cnt").alias("_cnt"),
        F.sum("_neg").alias("_neg"),
    )


def margin_by_segment(
    orders: DataFrame, restaurants: DataFrame, financials: DataFrame
) -> DataFrame:
    """Mean margin and negative-margin share by order status (as stored), restaurant
    price band and order value band (< 20, ≤ 40, else)."""
    j = orders.select(
        "order_id", "restaurant_id", "order_status", value_band().alias("order_value_segment")
    ).join(financials.select("order_id", "contribution_margin"), "order_id")
    partial = _partial_margin(j, "restaurant_id", "order_status", "order_value_segment")
    merged = _merge_margin(
        partial.join(restaurants.select("restaurant_id", "price_band"), "restaurant_id"),
        "order_status",
        "price_band",
        "order_value_segment",
    )
    return merged.select(
        "order_status",
        "price_band",
        "order_value_segment",
        "orders",
        round2(ratio("_sum", "_cnt")).alias("average_contribution_margin"),
        pct("_neg", "orders").alias("negative_margin_share_pct"),
    ).orderBy("average_contribution_margin", "order_status", "price_band", "order_value_segment")


_FIN = f"{q.CUR}, {derive.REDEMPTIONS}, {derive.FINANCIALS}"
_BAND = "CASE WHEN total_paid < 20 THEN 'LOW_VALUE' WHEN total_paid <= 40 THEN 'MEDIUM_VALUE' ELSE 'HIGH_VALUE' END"

MARGIN_BY_SEGMENT_SQL = f"""
WITH {_FIN}
SELECT cur.order_status, r.price_band, {_BAND} AS order_value_segment, count(*) AS orders,
       {q.mean2('f.contribution_margin')} AS average_contribution_margin,
       {q.pct('count_if(f.contribution_margin < 0)', 'count(*)')} AS negative_margin_share_pct
FROM cur JOIN fin f USING (order_id) JOIN restaurants r USING (restaurant_id) GROUP BY 1, 2, 3
"""

COMPONENTS = (
    "restaurant_commission",
    "delivery_revenue",
    "service_fee",
    "advertising_revenue",
    "promotion_cost",
    "delivery_partner_cost",
    "payment_processing_cost",
    "support_cost",
    "contribution_margin",
)


def margin_components(financials: DataFrame) -> DataFrame:
    """Mean of every revenue and cost component for negative-margin orders against the rest."""
    group = F.when(F.col("contribution_margin") < 0, "NEGATIVE_MARGIN").otherwise(
        "NON_NEGATIVE_MARGIN"
    )
    return financials.groupBy(group.alias("margin_group")).agg(
        F.count(F.lit(1)).alias("orders"),
        *[round2(exact_mean(c)).alias(f"avg_{c}") for c in COMPONENTS],
    )


MARGIN_COMPONENTS_SQL = f"""
WITH {_FIN}
SELECT CASE WHEN contribution_margin < 0 THEN 'NEGATIVE_MARGIN' ELSE 'NON_NEGATIVE_MARGIN' END AS margin_group,
       count(*) AS orders, {", ".join(f"{q.mean2(c)} AS avg_{c}" for c in COMPONENTS)}
FROM fin GROUP BY 1
"""


def partner_cost_by_segment(
    orders: DataFrame, couriers: DataFrame, financials: DataFrame
) -> DataFrame:
    """Courier cost per order and negative-margin share by vehicle type (null its own
    group) and peak window, over orders with a known courier.

    Orders are summed per (courier, window) first, so a pooled courier account
    that carries a large share of orders reaches the courier join as two rows.
    """
    j = (
        orders.where(F.col("delivery_partner_id").isNotNull())
        .select(
            "order_id",
            F.col("delivery_partner_id").alias("partner_id"),
            demand_window().alias("demand_window"),
        )
        .join(
            financials.select("order_id", "contribution_margin", "delivery_partner_cost"),
            "order_id",
        )
    )
    cost = F.col("delivery_partner_cost")
    partial = j.groupBy("partner_id", "demand_window").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cost).alias("_cost"),
        F.count(cost).alias("_cost_n"),
        F.count_if(F.col("contribution_margin") < 0).alias("_neg"),
    )
    merged = (
        partial.join(couriers.select("partner_id", "vehicle_type"), "partner_id")
        .groupBy("vehicle_type", "demand_window")
        .agg(
            F.sum("_n").alias("orders"),
            F.sum("_cost").alias("_cost"),
            F.sum("_cost_n").alias("_cost_n"),
            F.sum("_neg").alias("_neg"),
        )
    )
    return merged.select(
        "vehicle_type",
        "demand_window",
        "orders",
        round2(ratio("_cost", "_cost_n")).alias("average_partner_cost"),
        pct("_neg", "orders").alias("negative_margin_share_pct"),
    ).orderBy("vehicle_type", "demand_window")


_PEAK = (
    "CASE WHEN hour(order_timestamp) BETWEEN 11 AND 14 OR hour(order_timestamp) BETWEEN 18 AND 21 "
    "THEN 'PEAK' ELSE 'NON_PEAK' END"
)

PARTNER_COST_BY_SEGMENT_SQL = f"""
WITH {_FIN}
SELECT c.vehicle_type, {_PEAK} AS demand_window, count(*) AS orders,
       {q.mean2('f.delivery_partner_cost')} AS average_partner_cost,
       {q.pct('count_if(f.contribution_margin < 0)', 'count(*)')} AS negative_margin_share_pct
FROM cur JOIN couriers c ON c.partner_id = cur.delivery_partner_id JOIN fin f USING (order_id)
GROUP BY 1, 2
"""


def market_unit_economics(
    orders: DataFrame, financials: DataFrame, cities: DataFrame
) -> DataFrame:
    """Market margin, sorted by margin per order (highest first)."""
    return market_margin(orders, financials, cities).orderBy(
        F.desc("contribution_margin_per_order"), "country"
    )


# Market unit economics has the rows of market margin.
MARKET_UNIT_ECONOMICS_SQL = mk_sql.MARKET_MARGIN_SQL


COSTS = ("promotion_cost", "delivery_partner_cost", "payment_processing_cost", "support_cost")


def loss_drivers(orders: DataFrame, financials: DataFrame) -> DataFrame:
    """Which costs make delivered orders lose money, per market, and how many orders would break
    even if one cost fell to its mean over the market's sound orders.

    Markets without loss orders or without sound orders are left out. Both passes over the
    orders are aggregated per market before anything is compared.
    """
    placed = orders.where(delivered()).select("order_id", "market_id").join(financials, "order_id")
    parts = ", ".join(f"'{c}', {c}" for c in COSTS)
    costs = placed.select("market_id", "contribution_margin", F.expr(f"stack({len(COSTS)}, {parts}) AS (cost_component, cost)"))
    # The mean in cents, rounded half up in whole numbers.
    cents = F.sum(F.col("cost") * 100).cast("decimal(30,0)")
    sound = costs.where("contribution_margin >= 0").groupBy("market_id", "cost_component").agg(
        cents.alias("cents"), F.count("cost").cast("decimal(19,0)").alias("n")
    )
    benchmark = F.expr("((2 * cents + n) div (2 * n)) / 100").cast("decimal(10,2)").alias("benchmark_cost")
    losses = costs.where("contribution_margin < 0").join(
        sound.select("market_id", "cost_component", benchmark), ["market_id", "cost_component"]
    )
    excess = F.greatest(F.col("cost") - F.col("benchmark_cost"), F.lit(0).cast("decimal(11,2)"))
    return losses.withColumn("excess", excess).groupBy("market_id", "cost_component", "benchmark_cost").agg(
        F.count(F.lit(1)).alias("loss_orders"),
        F.count_if(F.col("excess") > 0).alias("orders_above"),
        F.sum("excess").cast("decimal(18,2)").alias("excess_cost"),
        F.count_if(F.col("contribution_margin") + F.col("excess") >= 0).alias("recoverable_orders"),
    ).select("market_id", "cost_component", "loss_orders", "benchmark_cost", "orders_above", "excess_cost", "recoverable_orders")


LOSS_DRIVERS_SQL = f"""
WITH {_FIN},
c AS (SELECT market_id, contribution_margin AS m, cost_component, cost FROM
        (SELECT market_id, fin.* FROM cur JOIN fin USING (order_id) WHERE {q.DELIVERED})
      UNPIVOT (cost FOR cost_component IN ({", ".join(COSTS)}))),
s AS (SELECT market_id, cost_component, round(sum(cost)::DECIMAL(30,8) / count(*), 2)::DECIMAL(10,2) AS benchmark_cost
      FROM c WHERE m >= 0 GROUP BY 1, 2)
SELECT market_id, cost_component, count(*) AS loss_orders, benchmark_cost, count_if(cost > benchmark_cost) AS orders_above,
       sum(greatest(cost - benchmark_cost, 0))::DECIMAL(18,2) AS excess_cost,
       count_if(m + greatest(cost - benchmark_cost, 0) >= 0) AS recoverable_orders
FROM c JOIN s USING (market_id, cost_component) WHERE m < 0 GROUP BY market_id, cost_component, benchmark_cost
"""
