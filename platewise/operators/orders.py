"""Order-grain layers shared by the analyses.

The order feed holds several versions of an order; every analysis works on the
current version.  Child tables (lines, events, ratings, tickets, refunds) are
reduced to one row per order before they meet the orders, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import delivered, is_late

# Current state of each order: the version with the latest updated_at.
CURRENT_ORDERS_SQL = (
    "SELECT * FROM food_orders "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"
)


def current_orders(food_orders: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest ``updated_at``.

    Versions sharing order_id and updated_at are identical copies, so the pick
    is deterministic.  The plan is one exchange on order_id; Spark places a
    partial top-1 limit before it, and later joins on order_id reuse the
    partitioning.  Unused columns are pruned through the window.
    """
    latest_first = Window.partitionBy("order_id").orderBy(F.col("updated_at").desc())
    return (
        food_orders.withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def user_delivered_counts(diners: DataFrame, orders: DataFrame) -> DataFrame:
    """Every diner with the number of its delivered current orders (0 if none).

    Orders are counted per user before the join, so the join sees one row per
    user; orders of users missing from ``diners`` drop out.
    """
    counts = (
        orders.where(delivered() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"))
    )
    return diners.join(counts, "user_id", "left").withColumn(
        "delivered_orders", F.coalesce("delivered_orders", F.lit(0)).cast("bigint")
    )


def restaurant_order_metrics(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Every listed restaurant with its order, delivered and cancelled counts and paid totals.

    Adds ``orders``, ``delivered_orders``, ``cancelled_orders``, ``paid_sum`` and
    ``paid_count`` (for an exact mean).  Idle restaurants get zero counts and a
    null paid sum; orders of unknown restaurants are ignored.
    """
    per_restaurant = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered()).alias("delivered_orders"),
        F.count_if(F.upper(F.trim("order_status")) == "CANCELLED").alias("cancelled_orders"),
        F.sum("total_paid").alias("paid_sum"),
        F.count("total_paid").alias("paid_count"),
    )
    return (
        restaurants.join(per_restaurant, "restaurant_id", "left")
        .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))
        .withColumn("delivered_orders", F.coalesce("delivered_orders", F.lit(0)).cast("bigint"))
        .withColumn("cancelled_orders", F.coalesce("cancelled_orders", F.lit(0)).cast("bigint"))
        .withColumn("paid_count", F.coalesce("paid_count", F.lit(0)).cast("bigint"))
    )


def first_delivered_orders(orders: DataFrame) -> DataFrame:
    """Per user, the first delivered order and the time of the next strictly later one.

    Columns: ``user_id``, ``first_order_id``, ``first_at``, ``first_market_id``,
    ``first_is_late``, ``next_at`` (earliest delivered order strictly after ``first_at``, or null)
    and ``second_at`` (the time of the second order by (time, id), which may
    equal ``first_at``).

    Both steps are aggregations with map-side partial aggregation, so a user
    holding a large share of orders never lands whole in one task's memory:
    the first pass takes the minimum (time, id) struct, the second joins that
    single row per user back to the user's orders and takes conditional
    minimums in the same partitioning as the join.
    """
    d = orders.where(delivered() & F.col("user_id").isNotNull()).select(
        "user_id",
        "order_id",
        F.col("order_timestamp").alias("at"),
        "market_id",
        is_late().alias("is_late"),
    )
    firsts = d.groupBy("user_id").agg(
        F.min(F.struct("at", "order_id", "market_id", "is_late")).alias("f")
    )
    # Every user with a first order has at least that order in ``d``, so the inner
    # join keeps every user and the first order's row travels with the group.
    per_user = (
        d.join(firsts, "user_id")
        .groupBy("user_id")
        .agg(
            F.min("f").alias("f"),
            F.min(F.when(F.col("at") > F.col("f.at"), F.col("at"))).alias("next_at"),
            F.min(
                F.when(
                    F.struct("at", "order_id") > F.struct(F.col("f.at"), F.col("f.order_id")),
                    F.struct("at", "order_id"),
                )
            ).alias("_second"),
        )
    )
    return per_user.select(
        "user_id",
        F.col("f.order_id").alias("first_order_id"),
        F.col("f.at").alias("first_at"),
        F.col("f.market_id").alias("first_market_id"),
        F.col("f.is_late").alias("first_is_late"),
        "next_at",
        F.col("_second.at").alias("second_at"),
    )


def repeated_within(first_at: str, next_at: str, days: int):
    """True when the next order falls within ``days`` × 24 hours after the first."""
    return F.coalesce(
        F.col(next_at) <= F.col(first_at) + F.make_dt_interval(F.lit(days)), F.lit(False)
    )


def order_ratings(ratings: DataFrame) -> DataFrame:
    """Per rated order, the mean of its ratings (exact duplicate rows counted once)."""
    return (
        ratings.dropDuplicates()
        .groupBy("order_id")
        .agg(
            F.try_divide(F.sum("rating").cast("double"), F.count("rating")).alias("order_rating")
        )
    )


def order_refunds(refunds: DataFrame) -> DataFrame:
    """Per refunded order, the summed refund amount."""
    return refunds.groupBy("order_id").agg(F.sum("refund_amount").alias("refunded"))


def order_issue_counts(issues: DataFrame) -> DataFrame:
    """Per order with tickets, the number of ticket rows."""
    return issues.groupBy("order_id").agg(F.count(F.lit(1)).alias("issue_rows"))


MILESTONES = {
    "accepted_at": "RESTAURANT_ACCEPTED",
    "requested_at": "PARTNER_REQUESTED",
    "assigned_at": "PARTNER_ASSIGNED",
    "picked_up_at": "ORDER_PICKED_UP",
    "delivered_at": "ORDER_DELIVERED",
}


def order_milestones(events: DataFrame, milestones: dict[str, str] = MILESTONES) -> DataFrame:
    """Per order, the earliest time of each named milestone event type (exact match).

    Copies of an event carry the same time, so they do not change a minimum and
    need no de-duplication here.  One scan, one aggregation keyed by order.
    """
    wanted = list(milestones.values())
    return (
        events.where(F.col("event_type").isin(wanted))
        .groupBy("order_id")
        .agg(
            *[
                F.min(F.when(F.col("event_type") == t, F.col("event_timestamp"))).alias(name)
                for name, t in milestones.items()
            ]
        )
    )


def order_base(
    orders: DataFrame, cities: DataFrame, diners: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Every order with attributes of its market, city, diner and restaurant.

    The starting point of ad-hoc analysis: all columns of ``orders`` stay, no order is lost
    or repeated, and a null or unknown id leaves its attributes null.
    """
    countries = cities.groupBy("market_id").agg(F.min("country").alias("country"))
    places = cities.select("city_id", "city_name", "urban_tier")
    people = diners.select(
        "user_id", "acquisition_channel", "is_mobility_user", "membership_status", "signup_timestamp"
    )
    kitchens = restaurants.select("restaurant_id", "restaurant_name", "cuisine_type", "price_band")
    base = orders
    for side, key in ((countries, "market_id"), (places, "city_id"), (people, "user_id"), (kitchens, "restaurant_id")):
        base = base.join(side.dropDuplicates([key]), key, "left")
    added = [c for side in (countries, places, people, kitchens) for c in side.columns[1:]]
    return base.select(*orders.columns, *added)


ORDER_BASE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
mk AS (SELECT market_id, min(country) AS country FROM cities GROUP BY market_id)
SELECT cur.*, mk.country, c.city_name, c.urban_tier, d.acquisition_channel, d.is_mobility_user,
       d.membership_status, d.signup_timestamp, r.restaurant_name, r.cuisine_type, r.price_band
FROM cur LEFT JOIN mk USING (market_id) LEFT JOIN cities c ON c.city_id = cur.city_id
LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM diners) d ON d.user_id = cur.user_id
LEFT JOIN (SELECT DISTINCT ON (restaurant_id) * FROM restaurants) r ON r.restaurant_id = cur.restaurant_id
"""


def item_order_summary(order_lines: DataFrame) -> DataFrame:
    """Basket lines reduced to one row per order: lines, units, value, missing and substituted.

    Rows with one order_item_id are copies and count once. Missing lines stay in the
    totals; only the status decides what is missing or substituted.
    """
    status = F.upper(F.trim("item_status"))
    return (
        order_lines.select("order_item_id", "order_id", "quantity", "unit_price", "item_status")
        .dropDuplicates(["order_item_id"])
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)").alias("item_value"),
            F.count_if(status == "MISSING").alias("missing_lines"),
            F.count_if(status == "SUBSTITUTED").alias("substituted_lines"),
        )
    )


ITEM_ORDER_SUMMARY_SQL = """
SELECT order_id, count(*) AS lines, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price)::DECIMAL(18,2) AS item_value,
       count_if(upper(trim(item_status)) = 'MISSING') AS missing_lines,
       count_if(upper(trim(item_status)) = 'SUBSTITUTED') AS substituted_lines
FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) GROUP BY order_id
"""


def order_mart(
    orders: DataFrame, order_lines: DataFrame, events: DataFrame, issues: DataFrame, refunds: DataFrame,
    ratings: DataFrame, redemptions: DataFrame, financials: DataFrame,
) -> DataFrame:
    """Every order with its items, milestones, tickets, refunds, rating, promotion and margin.

    Each child table is reduced to one row per order before it is joined, so no order is lost
    or repeated. Without child rows, counts and sums are 0 and the other columns null.
    """
    items = item_order_summary(order_lines).select("order_id", "lines", "units", "item_value")
    milestones = {"accepted_at": "RESTAURANT_ACCEPTED", "picked_up_at": "ORDER_PICKED_UP", "delivered_at": "ORDER_DELIVERED"}
    rated = ratings.select("rating_id", "order_id", "rating").dropDuplicates(["rating_id"])
    sides = (
        items,
        order_milestones(events, milestones),
        order_issue_counts(issues).withColumnRenamed("issue_rows", "tickets"),
        order_refunds(refunds).select("order_id", F.col("refunded").cast("decimal(18,2)").alias("refunded_amount")),
        order_ratings(rated).withColumnRenamed("order_rating", "average_rating"),
        redemptions.select("order_id", "promotion_id", F.col("discount_amount").alias("redeemed_amount")),
        financials.select("order_id", "contribution_margin"),
    )
    kept = ["order_id", "user_id", "restaurant_id", "market_id", "city_id", "order_timestamp", "order_status", "total_paid"]
    mart = orders.select(kept)
    for side in sides:
        mart = mart.join(side, "order_id", "left")
    zero = ["lines", "units", "item_value", "tickets", "refunded_amount", "redeemed_amount"]
    return mart.withColumns({c: F.coalesce(c, F.lit(0).cast(mart.schema[c].dataType)) for c in zero})
