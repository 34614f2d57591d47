"""Restaurant performance: demand spread, reliability, ratings, cuisine and price band,
segments and volume tiers, availability and preparation time.

Operators start from :func:`restaurant_order_metrics`, one row per listed
restaurant, so idle restaurants count as supply.  Global thresholds (medians,
percentiles) are computed once as scalar subqueries and used as constants, so
no per-restaurant row is ever joined to a global table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import delivered, demand_window, minutes_crossed, pct, ratio, round2
from platewise.operators import sqltext as q
from platewise.operators.marketplace import city_names
from platewise.operators.orders import order_milestones

# Per restaurant metrics as a named CTE; needs ``cur``.
RESTAURANT_METRICS = (
    "rm AS (SELECT r.*, coalesce(o.n, 0) AS orders, coalesce(o.d, 0) AS delivered_orders, "
    "coalesce(o.c, 0) AS cancelled_orders, o.ps AS paid_sum, coalesce(o.pc, 0) AS paid_count "
    "FROM restaurants r LEFT JOIN (SELECT restaurant_id, count(*) AS n, "
    f"count_if({q.DELIVERED}) AS d, count_if({q.CANCELLED}) AS c, "
    "sum(total_paid) AS ps, count(total_paid) AS pc FROM cur GROUP BY restaurant_id) o USING (restaurant_id))"
)


def _mean_value():
    return F.try_divide(F.col("paid_sum").cast("double"), F.col("paid_count"))


def restaurant_demand(metrics: DataFrame, top: int = 10) -> DataFrame:
    """One row on how demand spreads over all listed restaurants, idle ones included."""
    leaders = metrics.orderBy(F.desc("orders"), "restaurant_id").limit(top)
    tagged = metrics.select(F.lit(False).alias("_top"), "orders").unionByName(
        leaders.select(F.lit(True).alias("_top"), "orders")
    )
    body = ~F.col("_top")
    all_orders = F.sum(F.when(body, F.col("orders")))
    listed = F.count_if(body)
    ordering = F.count_if(body & (F.col("orders") >= 1))
    return tagged.agg(
        listed.alias("restaurants"),
        ordering.alias("ordering_restaurants"),
        F.count_if(body & (F.col("orders") == 0)).alias("zero_order_restaurants"),
        pct(ordering, listed).alias("ordering_restaurant_rate_pct"),
        pct(F.coalesce(F.sum(F.when(F.col("_top"), F.col("orders"))), F.lit(0)), all_orders).alias(
            "top_10_order_share_pct"
        ),
        F.median(F.when(body, F.col("orders"))).cast("double").alias(
            "median_orders_per_restaurant"
        ),
        F.max(F.when(body, F.col("orders"))).cast("bigint").alias("maximum_orders_per_restaurant"),
    )


RESTAURANT_DEMAND_SQL = f"""
WITH {q.CUR}, {RESTAURANT_METRICS},
t AS (SELECT orders FROM rm ORDER BY orders DESC, restaurant_id LIMIT 10)
SELECT count(*) AS restaurants, count_if(orders >= 1) AS ordering_restaurants,
       count_if(orders = 0) AS zero_order_restaurants,
       {q.pct('count_if(orders >= 1)', 'count(*)')} AS ordering_restaurant_rate_pct,
       {q.pct('coalesce((SELECT sum(orders) FROM t), 0)', 'sum(orders)')} AS top_10_order_share_pct,
       median(orders)::DOUBLE AS median_orders_per_restaurant, max(orders)::BIGINT AS maximum_orders_per_restaurant
FROM rm
"""


def restaurant_reliability(metrics: DataFrame, minimum_orders: int = 20) -> DataFrame:
    """Restaurants with at least ``minimum_orders`` orders: completion and cancellation
    rates and mean order value."""
    return (
        metrics.where(F.col("orders") >= minimum_orders)
        .select(
            "restaurant_id",
            "restaurant_name",
            "cuisine_type",
            "price_band",
            "orders",
            pct("delivered_orders", "orders").alias("completion_rate_pct"),
            pct("cancelled_orders", "orders").alias("cancellation_rate_pct"),
            round2(_mean_value()).alias("average_order_value"),
        )
        .orderBy(F.desc("cancellation_rate_pct"), F.desc("orders"), "restaurant_id")
    )


RESTAURANT_RELIABILITY_SQL = f"""
WITH {q.CUR}, {RESTAURANT_METRICS}
SELECT restaurant_id, restaurant_name, cuisine_type, price_band, orders,
       {q.pct('delivered_orders', 'orders')} AS completion_rate_pct,
       {q.pct('cancelled_orders', 'orders')} AS cancellation_rate_pct,
       {q.ratio2('paid_sum', 'paid_count')} AS average_order_value
FROM rm WHERE orders >= 20
"""


def restaurant_ratings(
    metrics: DataFrame, ratings: DataFrame, minimum_ratings: int = 20
) -> DataFrame:
    """Restaurants with at least ``minimum_ratings`` submitted ratings (copies counted once)
    and one order: rating count and mean beside completion and cancellation rates."""
    r = (
        ratings.dropDuplicates()
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.try_divide(F.sum("rating").cast("double"), F.count("rating")).alias("_mean"),
        )
    )
    return (
        metrics.where(F.col("orders") >= 1)
        .join(r, "restaurant_id")
        .where(F.col("rating_count") >= minimum_ratings)
        .select(
            "restaurant_id",
            "restaurant_name",
            "rating_count",
            round2("_mean").alias("average_submitted_rating"),
            "orders",
            pct("delivered_orders", "orders").alias("completion_rate_pct"),
            pct("cancelled_orders", "orders").alias("cancellation_rate_pct"),
        )
        .orderBy(F.desc("average_submitted_rating"), F.desc("rating_count"), "restaurant_id")
    )


RESTAURANT_RATINGS_SQL = f"""
WITH {q.CUR}, {RESTAURANT_METRICS},
r AS (SELECT restaurant_id, count(*) AS rating_count, {q.mean('rating')} AS m
      FROM (SELECT DISTINCT * FROM ratings) GROUP BY restaurant_id)
SELECT restaurant_id, restaurant_name, rating_count, {q.r2('m')} AS average_submitted_rating, orders,
       {q.pct('delivered_orders', 'orders')} AS completion_rate_pct,
       {q.pct('cancelled_orders', 'orders')} AS cancellation_rate_pct
FROM rm JOIN r USING (restaurant_id) WHERE orders >= 1 AND rating_count >= 20
"""


def _dimension_performance(metrics: DataFrame, dimension: str) -> DataFrame:
    return (
        metrics.where(F.col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("delivered_orders").alias("_delivered"),
            F.sum("cancelled_orders").alias("_cancelled"),
            F.sum("paid_sum").alias("paid_sum"),
            F.sum("paid_count").alias("paid_count"),
        )
        .where(F.col("orders") > 0)
    )


def cuisine_performance(metrics: DataFrame) -> DataFrame:
    """Per cuisine (as stored): supply, orders, orders per restaurant, order-weighted
    completion and cancellation, and mean order value."""
    return (
        _dimension_performance(metrics, "cuisine_type")
        .select(
            "cuisine_type",
            "restaurants",
            "orders",
            round2(ratio("orders", "restaurants")).alias("orders_per_restaurant"),
            pct("_delivered", "orders").alias("completion_rate_pct"),
            pct("_cancelled", "orders").alias("cancellation_rate_pct"),
            round2(_mean_value()).alias("average_order_value"),
        )
        .orderBy(F.desc("orders"), "cuisine_type")
    )


def _dimension_sql(dim: str) -> str:
    return (
        f"SELECT {dim}, count(*) AS restaurants, sum(orders)::BIGINT AS orders, sum(delivered_orders) AS d, "
        f"sum(cancelled_orders) AS c, sum(paid_sum) AS ps, sum(paid_count) AS pc FROM rm "
        f"WHERE {dim} IS NOT NULL GROUP BY {dim} HAVING sum(orders) > 0"
    )


CUISINE_PERFORMANCE_SQL = f"""
WITH {q.CUR}, {RESTAURANT_METRICS}, g AS ({_dimension_sql('cuisine_type')})
SELECT cuisine_type, restaurants, orders, {q.ratio2('orders', 'restaurants')} AS orders_per_restaurant,
       {q.pct('d', 'orders')} AS completion_rate_pct, {q.pct('c', 'orders')} AS cancellation_rate_pct,
       {q.ratio2('ps', 'pc')} AS average_order_value FROM g
"""


def price_band_performance(metrics: DataFrame) -> DataFrame:
    """Per price band (as stored): supply, orders, orders per restaurant, mean order
    value, completion and cancellation."""
    return (
        _dimension_performance(metrics, "price_band")
        .select(
            "price_band",
            "restaurants",
            "orders",
            round2(ratio("orders", "restaurants")).alias("orders_per_restaurant"),
            round2(_mean_value()).alias("average_order_value"),
            pct("_delivered", "orders").alias("completion_rate_pct"),
            pct("_cancelled", "orders").alias("cancellation_rate_pct"),
        )
        .orderBy(F.desc(_mean_value()), "price_band")
    )


PRICE_BAND_PERFORMANCE_SQL = f"""
WITH {q.CUR}, {RESTAURANT_METRICS}, g AS ({_dimension_sql('price_band')})
SELECT price_band, restaurants, orders, {q.ratio2('orders', 'restaurants')} AS orders_per_restaurant,
       {q.ratio2('ps', 'pc')} AS average_order_value,
       {q.pct('d', 'orders')} AS completion_rate_pct, {q.pct('c', 'orders')} AS cancellation_rate_pct FROM g
"""

SEGMENTS = (
    "ZERO_ORDER_SUPPLY",
    "HIGH_VOLUME_STABLE",
    "HIGH_CANCELLATION",
    "LOW_VOLUME",
    "HIGH_VALUE_RELIABLE",
    "CORE_MID_TIER",
)


def restaurant_thresholds(metrics: DataFrame, accuracy: int | None = None, **specs) -> dict[str, Column]:
    """Several percentiles over the restaurant rows (``name=(column, fraction)``), as scalar
    subqueries of one aggregation: nothing runs before the plan that uses them.

    Exact interpolated percentiles by default; their buffer keeps one counter per
    distinct value, which is small for order counts but grows with the number of
    restaurants for mean values.  With ``accuracy`` set, fixed-size mergeable
    sketches (``percentile_approx``) are used instead.
    """

    def one(c, fraction):
        if accuracy is None:
            return F.percentile(c, fraction)
        return F.percentile_approx(c, fraction, accuracy)

    found = metrics.agg(*[one(c, f).alias(name) for name, (c, f) in specs.items()])
    return {name: found.select(name).scalar() for name in specs}


def restaurant_segments(metrics: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Restaurants in six operating segments; the first matching rule wins.

    ZERO_ORDER_SUPPLY: no orders.  HIGH_VOLUME_STABLE: orders ≥ p90 and
    cancellation ≤ 5%.  HIGH_CANCELLATION: ≥ 20 orders and cancellation > 10%.
    LOW_VOLUME: 1 to the median orders.  HIGH_VALUE_RELIABLE: ≥ 50 orders,
    completion ≥ 96% and mean value ≥ the median mean value of restaurants with
    ≥ 50 orders.  CORE_MID_TIER: the rest.  Percentiles are interpolated over all
    restaurants, zeros included (approximate when ``accuracy`` is set).
    """
    value = _mean_value()
    m = metrics.select(
        "restaurant_id",
        "orders",
        F.try_divide(F.col("cancelled_orders").cast("double"), F.col("orders")).alias("_cancel"),
        F.try_divide(F.col("delivered_orders").cast("double"), F.col("orders")).alias("_complete"),
        value.alias("_value"),
    )
    t = restaurant_thresholds(
        metrics,
        accuracy,
        p90=("orders", 0.9),
        median=("orders", 0.5),
        value_median=(F.when(F.col("orders") >= 50, value), 0.5),
    )
    p90, median, value_median = t["p90"], t["median"], t["value_median"]
    orders = F.col("orders")
    segment = (
        F.when(orders == 0, SEGMENTS[0])
        .when((orders >= p90) & (F.col("_cancel") <= 0.05), SEGMENTS[1])
        .when((orders >= 20) & (F.col("_cancel") > 0.10), SEGMENTS[2])
        .when((orders >= 1) & (orders <= median), SEGMENTS[3])
        .when(
            (orders >= 50) & (F.col("_complete") >= 0.96) & (F.col("_value") >= value_median),
            SEGMENTS[4],
        )
        .otherwise(SEGMENTS[5])
    )
    return (
        m.groupBy(segment.alias("restaurant_segment"))
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.avg(F.lit(100.0) * F.col("_cancel")).alias("_avg_cancel"),
        )
        .select(
            "restaurant_segment",
            "restaurants",
            "orders",
            round2(ratio("orders", "restaurants")).alias("average_orders_per_restaurant"),
            round2("_avg_cancel").alias("average_cancellation_rate_pct"),
        )
        .orderBy(F.desc("restaurants"), "restaurant_segment")
    )


RESTAURANT_SEGMENTS_SQL = f"""
WITH {q.CUR}, {RESTAURANT_METRICS},
x AS (SELECT orders, cancelled_orders::DOUBLE / nullif(orders, 0) AS cr,
             delivered_orders::DOUBLE / nullif(orders, 0) AS comp,
             paid_sum::DOUBLE / nullif(paid_count, 0) AS v FROM rm),
s AS (SELECT quantile_cont(orders, 0.9) AS p90, quantile_cont(orders, 0.5) AS med,
             quantile_cont(v, 0.5) FILTER (WHERE orders >= 50) AS vmed FROM x),
g AS (SELECT CASE WHEN orders = 0 THEN 'ZERO_ORDER_SUPPLY'
                  WHEN orders >= s.p90 AND cr <= 0.05 THEN 'HIGH_VOLUME_STABLE'
                  WHEN orders >= 20 AND cr > 0.10 THEN 'HIGH_CANCELLATION'
                  WHEN orders >= 1 AND orders <= s.med THEN 'LOW_VOLUME'
                  WHEN orders >= 50 AND comp >= 0.96 AND v >= s.vmed THEN 'HIGH_VALUE_RELIABLE'
                  ELSE 'CORE_MID_TIER' END AS restaurant_segment, x.*
      FROM x, s)
SELECT restaurant_segment, count(*) AS restaurants, sum(orders)::BIGINT AS orders,
       {q.ratio2('sum(orders)', 'count(*)')} AS average_orders_per_restaurant,
       {q.r2('avg(100.0::DOUBLE * cr)')} AS average_cancellation_rate_pct
FROM g GROUP BY 1
"""


def volume_tiers(metrics: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Every listed restaurant tiered by its order count: LOW_VOLUME up to the
    interpolated p75, MEDIUM_VOLUME up to p95, else HIGH_VOLUME.  Equal counts
    always share a tier."""
    t = restaurant_thresholds(metrics, accuracy, p75=("orders", 0.75), p95=("orders", 0.95))
    p75, p95 = t["p75"], t["p95"]
    o = F.col("orders")
    return metrics.select(
        "restaurant_id",
        "orders",
        F.when(o <= p75, "LOW_VOLUME").when(o <= p95, "MEDIUM_VOLUME").otherwise("HIGH_VOLUME")
        .alias("volume_tier"),
    )


VOLUME_TIERS_SQL = f"""
WITH {q.CUR}, {RESTAURANT_METRICS},
s AS (SELECT quantile_cont(orders, 0.75) AS p75, quantile_cont(orders, 0.95) AS p95 FROM rm)
SELECT restaurant_id, orders,
       CASE WHEN orders <= p75 THEN 'LOW_VOLUME' WHEN orders <= p95 THEN 'MEDIUM_VOLUME' ELSE 'HIGH_VOLUME' END AS volume_tier
FROM rm, s
"""


def city_liquidity(restaurant_status: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city and snapshot hour: snapshots, share accepting orders, mean quoted prep
    time of accepting snapshots, and share at FULL capacity.  Fractions unrounded."""
    accepting = F.col("is_accepting_orders")
    prep = F.when(accepting, F.col("estimated_prep_time_min"))
    n = F.count(F.lit(1))
    return (
        restaurant_status.join(restaurants.select("restaurant_id", "city_id"), "restaurant_id")
        .groupBy("city_id", F.date_trunc("hour", "snapshot_at").cast("timestamp_ntz").alias("slot"))
        .agg(
            n.alias("snapshots"),
            F.try_divide(F.count_if(accepting).cast("double"), n).alias("accepting_share"),
            F.try_divide(F.sum(prep).cast("double"), F.count(prep)).alias("average_prep_minutes"),
            F.try_divide(
                F.count_if(F.coalesce(F.col("capacity_status") == "FULL", F.lit(False))).cast(
                    "double"
                ),
                n,
            ).alias("full_share"),
        )
    )


CITY_LIQUIDITY_SQL = """
SELECT r.city_id, date_trunc('hour', s.snapshot_at) AS slot, count(*) AS snapshots,
       count_if(is_accepting_orders)::DOUBLE / count(*) AS accepting_share,
       sum(estimated_prep_time_min) FILTER (WHERE is_accepting_orders)::DOUBLE
         / nullif(count(estimated_prep_time_min) FILTER (WHERE is_accepting_orders), 0) AS average_prep_minutes,
       count_if(coalesce(capacity_status = 'FULL', false))::DOUBLE / count(*) AS full_share
FROM restaurant_status s JOIN restaurants r USING (restaurant_id) GROUP BY 1, 2
"""


def prep_minutes(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Delivered orders with both an acceptance and a pick-up event, and their
    preparation time in minute boundaries crossed (``prep``), keeping every order column."""
    ms = order_milestones(
        events, {"accepted_at": "RESTAURANT_ACCEPTED", "picked_up_at": "ORDER_PICKED_UP"}
    )
    return (
        orders.where(delivered())
        .join(ms, "order_id")
        .where(F.col("accepted_at").isNotNull() & F.col("picked_up_at").isNotNull())
        .withColumn("prep", minutes_crossed("accepted_at", "picked_up_at"))
    )


def prep_time_stats(prep: DataFrame, *keys: str) -> DataFrame:
    """Per group of ``keys``: orders, mean, interpolated p75 and p90, and sample variance of ``prep``.

    The percentiles keep one counter per distinct minute value, so a group holding
    a large share of orders still aggregates partially on every task.  The
    variance is computed from exact integer sums, (nΣx² − (Σx)²) / (n(n − 1)),
    so it does not depend on how partitions are combined.
    """
    x = F.col("prep").cast("decimal(38,0)")
    n = F.count(F.lit(1)).cast("decimal(38,0)")
    return prep.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        round2(F.try_divide(F.sum("prep").cast("double"), F.count("prep"))).alias(
            "average_prep_minutes"
        ),
        F.percentile("prep", 0.75).cast("double").alias("p75_prep_minutes"),
        F.percentile("prep", 0.9).cast("double").alias("p90_prep_minutes"),
        F.try_divide(
            (n * F.sum(x * x) - F.sum(x) * F.sum(x)).cast("double"),
            (n * (n - 1)).cast("double"),
        ).alias("variance_prep_minutes"),
    )


def prep_time_percentiles(
    orders: DataFrame, restaurants: DataFrame, events: DataFrame
) -> DataFrame:
    """Restaurant preparation time (acceptance to pick-up, minute boundaries) per cuisine:
    mean, interpolated p75 and p90, and sample variance."""
    d = (
        prep_minutes(orders.select("order_id", "restaurant_id", "order_status"), events)
        .select("restaurant_id", "prep")
        .join(restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id", "left")
    )
    return prep_time_stats(d, "cuisine_type")


def prep_time_by_restaurant(
    orders: DataFrame, restaurants: DataFrame, events: DataFrame, minimum_orders: int = 20
) -> DataFrame:
    """Preparation time per restaurant with at least ``minimum_orders`` timed orders:
    orders, mean, p75, p90 and variance of minutes from acceptance to pick-up,
    slowest p90 first, to single out kitchens that hold couriers up.

    Statistics are aggregated per restaurant id before names are attached; a
    flagship restaurant's minutes are combined partially on every task.
    """
    d = prep_minutes(
        orders.select("order_id", "restaurant_id", "order_status"), events
    ).select("restaurant_id", "prep")
    names = restaurants.groupBy("restaurant_id").agg(
        F.min("restaurant_name").alias("restaurant_name"), F.min("cuisine_type").alias("cuisine_type")
    )
    return (
        prep_time_stats(d, "restaurant_id")
        .where(F.col("orders") >= minimum_orders)
        .join(names, "restaurant_id", "left")
        .select(
            "restaurant_id",
            "restaurant_name",
            "cuisine_type",
            "orders",
            "average_prep_minutes",
            "p75_prep_minutes",
            "p90_prep_minutes",
            "variance_prep_minutes",
        )
        .orderBy(F.desc("p90_prep_minutes"), "restaurant_id")
    )


def late_share_by_restaurant(
    orders: DataFrame, restaurants: DataFrame, minimum_orders: int = 20
) -> DataFrame:
    """Per restaurant with at least ``minimum_orders`` timed deliveries (delivered, with
    promise and delivery times): deliveries, late ones, late share and mean minutes
    late of the late ones (minute boundaries crossed), worst share first.

    Read beside :func:`prep_time_by_restaurant` it separates kitchens that are
    slow from places where couriers arrive late.  Orders are aggregated per
    restaurant id before names are attached.
    """
    timed = orders.where(
        delivered()
        & F.col("actual_delivery_timestamp").isNotNull()
        & F.col("promised_delivery_timestamp").isNotNull()
    )
    late = F.col("actual_delivery_timestamp") > F.col("promised_delivery_timestamp")
    minutes = minutes_crossed("promised_delivery_timestamp", "actual_delivery_timestamp")
    per_restaurant = timed.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, minutes)).alias("_late_minutes"),
    )
    names = restaurants.groupBy("restaurant_id").agg(
        F.min("restaurant_name").alias("restaurant_name"), F.min("cuisine_type").alias("cuisine_type")
    )
    return (
        per_restaurant.where(F.col("delivered_orders") >= minimum_orders)
        .join(names, "restaurant_id", "left")
        .select(
            "restaurant_id",
            "restaurant_name",
            "cuisine_type",
            "delivered_orders",
            "late_orders",
            pct("late_orders", "delivered_orders").alias("late_share_pct"),
            round2(ratio("_late_minutes", "late_orders")).alias("average_minutes_late"),
        )
        .orderBy(F.desc("late_share_pct"), "restaurant_id")
    )


def refunds_by_restaurant(
    orders: DataFrame, refunds: DataFrame, restaurants: DataFrame, minimum_orders: int = 20
) -> DataFrame:
    """Per restaurant with at least ``minimum_orders`` current orders: orders, orders
    with a refund, their share, the refunded amount and refund per order, highest
    share first — kitchens behind missing-item and quality refunds.

    Refunds are summed per order before they meet the orders (so an order with
    several refunds counts once), orders are then aggregated per restaurant id,
    and names are attached last.  Refunds of unknown orders are ignored.
    """
    per_order = refunds.groupBy("order_id").agg(
        F.sum("refund_amount").alias("_amount"), F.lit(True).alias("_refunded")
    )
    per_restaurant = (
        orders.select("order_id", "restaurant_id")
        .join(per_order, "order_id", "left")
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.coalesce("_refunded", F.lit(False))).alias("refunded_orders"),
            F.coalesce(F.sum("_amount"), F.lit(0)).alias("_amount"),
        )
    )
    names = restaurants.groupBy("restaurant_id").agg(F.min("restaurant_name").alias("restaurant_name"))
    return (
        per_restaurant.where(F.col("orders") >= minimum_orders)
        .join(names, "restaurant_id", "left")
        .select(
            "restaurant_id",
            "restaurant_name",
            "orders",
            "refunded_orders",
            pct("refunded_orders", "orders").alias("refund_share_pct"),
            round2("_amount").alias("refunded_amount"),
            round2(ratio("_amount", "orders")).alias("refund_per_order"),
        )
        .orderBy(F.desc("refund_share_pct"), "restaurant_id")
    )


def prep_time_by_city_and_peak(orders: DataFrame, events: DataFrame, cities: DataFrame) -> DataFrame:
    """Preparation time per city and demand window (``PEAK`` order hours 11–14 and
    18–21, else ``NON_PEAK``): orders, mean, p75, p90 and variance of minutes from
    acceptance to pick-up, to locate kitchen bottlenecks by place and hour.

    Statistics are aggregated by city id first; names join the few result rows.
    Sorted by city name, then window.
    """
    d = prep_minutes(
        orders.select("order_id", "city_id", "order_timestamp", "order_status"), events
    ).select("city_id", demand_window().alias("demand_window"), "prep")
    return (
        prep_time_stats(d, "city_id", "demand_window")
        .join(city_names(cities), "city_id", "left")
        .select(
            "city_id",
            "city_name",
            "country",
            "demand_window",
            "orders",
            "average_prep_minutes",
            "p75_prep_minutes",
            "p90_prep_minutes",
            "variance_prep_minutes",
        )
        .orderBy("city_name", "city_id", "demand_window")
    )


PREP_TIME_PERCENTILES_SQL = f"""
WITH {q.CUR},
ms AS (SELECT order_id, min(event_timestamp) FILTER (WHERE event_type = 'RESTAURANT_ACCEPTED') AS a,
              min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS p
       FROM delivery_events GROUP BY order_id),
d AS (SELECT r.cuisine_type, {q.minutes_crossed('ms.a', 'ms.p')} AS prep
      FROM cur JOIN ms USING (order_id) LEFT JOIN restaurants r USING (restaurant_id)
      WHERE {q.DELIVERED} AND ms.a IS NOT NULL AND ms.p IS NOT NULL)
SELECT cuisine_type, count(*) AS orders, {q.mean2('prep')} AS average_prep_minutes,
       quantile_cont(prep, 0.75)::DOUBLE AS p75_prep_minutes, quantile_cont(prep, 0.9)::DOUBLE AS p90_prep_minutes,
       ((count(*)::HUGEINT * sum(prep::HUGEINT * prep) - sum(prep)::HUGEINT * sum(prep))::DOUBLE
         / nullif((count(*)::HUGEINT * (count(*) - 1))::DOUBLE, 0)) AS variance_prep_minutes
FROM d GROUP BY cuisine_type
"""


PREP_TIME_BY_CITY_AND_PEAK_SQL = f"""
WITH {q.CUR},
ms AS (SELECT order_id, min(event_timestamp) FILTER (WHERE event_type = 'RESTAURANT_ACCEPTED') AS a,
              min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS p
       FROM delivery_events GROUP BY order_id),
d AS (SELECT cur.city_id,
             CASE WHEN hour(order_timestamp) BETWEEN 11 AND 14 OR hour(order_timestamp) BETWEEN 18 AND 21
                  THEN 'PEAK' ELSE 'NON_PEAK' END AS demand_window,
             {q.minutes_crossed('ms.a', 'ms.p')} AS prep
      FROM cur JOIN ms USING (order_id)
      WHERE {q.DELIVERED} AND ms.a IS NOT NULL AND ms.p IS NOT NULL),
s AS (SELECT city_id, demand_window, count(*) AS orders, {q.mean2('prep')} AS average_prep_minutes,
             quantile_cont(prep, 0.75)::DOUBLE AS p75_prep_minutes, quantile_cont(prep, 0.9)::DOUBLE AS p90_prep_minutes,
             ((count(*)::HUGEINT * sum(prep::HUGEINT * prep) - sum(prep)::HUGEINT * sum(prep))::DOUBLE
               / nullif((count(*)::HUGEINT * (count(*) - 1))::DOUBLE, 0)) AS variance_prep_minutes
      FROM d GROUP BY city_id, demand_window)
SELECT s.city_id, c.city_name, c.country, demand_window, orders, average_prep_minutes,
       p75_prep_minutes, p90_prep_minutes, variance_prep_minutes
FROM s LEFT JOIN cities c USING (city_id)
"""


PREP_TIME_BY_RESTAURANT_SQL = f"""
WITH {q.CUR},
ms AS (SELECT order_id, min(event_timestamp) FILTER (WHERE event_type = 'RESTAURANT_ACCEPTED') AS a,
              min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS p
       FROM delivery_events GROUP BY order_id),
d AS (SELECT cur.restaurant_id, {q.minutes_crossed('ms.a', 'ms.p')} AS prep
      FROM cur JOIN ms USING (order_id)
      WHERE {q.DELIVERED} AND ms.a IS NOT NULL AND ms.p IS NOT NULL),
s AS (SELECT restaurant_id, count(*) AS orders, {q.mean2('prep')} AS average_prep_minutes,
             quantile_cont(prep, 0.75)::DOUBLE AS p75_prep_minutes, quantile_cont(prep, 0.9)::DOUBLE AS p90_prep_minutes,
             ((count(*)::HUGEINT * sum(prep::HUGEINT * prep) - sum(prep)::HUGEINT * sum(prep))::DOUBLE
               / nullif((count(*)::HUGEINT * (count(*) - 1))::DOUBLE, 0)) AS variance_prep_minutes
      FROM d GROUP BY restaurant_id HAVING count(*) >= 20),
n AS (SELECT restaurant_id, min(restaurant_name) AS restaurant_name, min(cuisine_type) AS cuisine_type
      FROM restaurants GROUP BY restaurant_id)
SELECT s.restaurant_id, n.restaurant_name, n.cuisine_type, orders, average_prep_minutes,
       p75_prep_minutes, p90_prep_minutes, variance_prep_minutes
FROM s LEFT JOIN n USING (restaurant_id)
"""


LATE_SHARE_BY_RESTAURANT_SQL = f"""
WITH {q.CUR},
t AS (SELECT restaurant_id, actual_delivery_timestamp > promised_delivery_timestamp AS late,
             {q.minutes_crossed('promised_delivery_timestamp', 'actual_delivery_timestamp')} AS m
      FROM cur WHERE {q.DELIVERED} AND actual_delivery_timestamp IS NOT NULL AND promised_delivery_timestamp IS NOT NULL),
s AS (SELECT restaurant_id, count(*) AS delivered_orders, count_if(late) AS late_orders,
             sum(m) FILTER (WHERE late) AS lm
      FROM t GROUP BY restaurant_id HAVING count(*) >= 20),
n AS (SELECT restaurant_id, min(restaurant_name) AS restaurant_name, min(cuisine_type) AS cuisine_type
      FROM restaurants GROUP BY restaurant_id)
SELECT s.restaurant_id, n.restaurant_name, n.cuisine_type, delivered_orders, late_orders,
       {q.pct('late_orders', 'delivered_orders')} AS late_share_pct, {q.ratio2('lm', 'late_orders')} AS average_minutes_late
FROM s LEFT JOIN n USING (restaurant_id)
"""


REFUNDS_BY_RESTAURANT_SQL = f"""
WITH {q.CUR},
r AS (SELECT order_id, sum(refund_amount) AS amt FROM refunds GROUP BY order_id),
s AS (SELECT cur.restaurant_id, count(*) AS orders, count(r.order_id) AS refunded_orders, coalesce(sum(r.amt), 0) AS amt
      FROM cur LEFT JOIN r ON r.order_id = cur.order_id GROUP BY cur.restaurant_id HAVING count(*) >= 20),
n AS (SELECT restaurant_id, min(restaurant_name) AS restaurant_name FROM restaurants GROUP BY restaurant_id)
SELECT s.restaurant_id, n.restaurant_name, orders, refunded_orders,
       {q.pct('refunded_orders', 'orders')} AS refund_share_pct, {q.r2('amt')} AS refunded_amount,
       {q.ratio2('amt', 'orders')} AS refund_per_order
FROM s LEFT JOIN n USING (restaurant_id)
"""


QUOTE_DAYS = 7


def quoted_prep_accuracy(orders: DataFrame, restaurant_status: DataFrame, events: DataFrame) -> DataFrame:
    """The preparation time that each restaurant last quoted before an order against the real one.

    A quote holds for seven days. Orders and quotes meet in weeks of one restaurant, each of
    which begins with the last quote of the week before, so no task has to sort all the orders
    of a busy restaurant. Quotes for the same moment go to the highest availability_id.
    """
    week = lambda at: F.floor(F.unix_date(F.to_date(at)) / QUOTE_DAYS).alias("week")
    quote = F.struct("snapshot_at", "availability_id", F.col("estimated_prep_time_min").alias("minutes"))
    quotes = restaurant_status.where("estimated_prep_time_min IS NOT NULL").select(
        "restaurant_id", week("snapshot_at"), F.col("snapshot_at").alias("at"), quote.alias("quote")
    )
    carried = quotes.groupBy("restaurant_id", "week").agg(F.max("quote").alias("quote"))
    carried = carried.select("restaurant_id", (F.col("week") + 1).alias("week"), F.col("quote.snapshot_at").alias("at"), "quote")

    times = order_milestones(events, {"accepted_at": "RESTAURANT_ACCEPTED", "picked_up_at": "ORDER_PICKED_UP"})
    timed = orders.where(delivered()).join(times, "order_id").select(
        "restaurant_id", week("order_timestamp"), F.col("order_timestamp").alias("at"),
        minutes_crossed("accepted_at", "picked_up_at").alias("actual"),
    )
    rows = timed.where("actual IS NOT NULL").unionByName(quotes.unionByName(carried), allowMissingColumns=True)
    earlier = Window.partitionBy("restaurant_id", "week").orderBy("at")  # rows of the same moment included
    known = rows.withColumn("last", F.max("quote").over(earlier)).where(
        F.col("actual").isNotNull() & (F.col("last.snapshot_at") >= F.col("at") - F.make_dt_interval(F.lit(QUOTE_DAYS)))
    )
    error = F.col("actual") - F.col("last.minutes")
    return known.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("last.minutes").alias("average_quoted_minutes"),
        F.avg("actual").alias("average_actual_minutes"),
        F.avg(error).alias("average_error_minutes"),
        F.avg(F.abs(error)).alias("average_absolute_error_minutes"),
    )


QUOTED_PREP_ACCURACY_SQL = f"""
WITH {q.CUR},
e AS (SELECT order_id, min(event_timestamp) FILTER (WHERE event_type = 'RESTAURANT_ACCEPTED') AS a,
             min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS p FROM delivery_events GROUP BY order_id),
o AS (SELECT cur.order_id, restaurant_id, order_timestamp, {q.minutes_crossed('a', 'p')} AS actual
      FROM cur JOIN e USING (order_id) WHERE {q.DELIVERED} AND a IS NOT NULL AND p IS NOT NULL),
j AS (SELECT o.*, s.estimated_prep_time_min AS quoted FROM o JOIN restaurant_status s ON s.restaurant_id = o.restaurant_id
        AND s.estimated_prep_time_min IS NOT NULL AND s.snapshot_at <= order_timestamp
        AND s.snapshot_at >= order_timestamp - INTERVAL 7 DAY
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY snapshot_at DESC, availability_id DESC) = 1)
SELECT restaurant_id, count(*) AS orders, avg(quoted) AS average_quoted_minutes, avg(actual) AS average_actual_minutes,
       avg(actual - quoted) AS average_error_minutes, avg(abs(actual - quoted)) AS average_absolute_error_minutes
FROM j GROUP BY restaurant_id
"""
