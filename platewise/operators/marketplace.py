"""Marketplace health: volume, engagement, supply, concentration and margin per market and city.

Every operator aggregates the fact table by an id first and attaches names
afterwards, so joins see one row per market or city.  Markets and cities form a
small catalogue (a few dozen rows), which Spark broadcasts by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import cancelled, delivered, exact_mean, pct, ratio, round2
from platewise.operators import derive as derive_sql
from platewise.operators import sqltext as q


def market_names(cities: DataFrame) -> DataFrame:
    """``market_id → country``; all cities of a market carry the same name."""
    return cities.groupBy("market_id").agg(F.min("country").alias("country"))


def city_names(cities: DataFrame) -> DataFrame:
    """``city_id → city_name, country`` for the small side of a join."""
    return cities.select("city_id", "city_name", "country")


def _order_health(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(delivered()).alias("_delivered"),
        F.count_if(cancelled()).alias("_cancelled"),
        F.sum("total_paid").alias("_paid_sum"),
        F.count("total_paid").alias("_paid_count"),
    )


def market_health(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Per market: orders, active users, orders per active user, delivered and
    cancelled rates, and mean order value (cancelled orders included)."""
    h = _order_health(orders, "market_id").join(market_names(cities), "market_id")
    return h.select(
        "country",
        "orders",
        "active_users",
        round2(ratio("orders", "active_users")).alias("orders_per_active_user"),
        pct("_delivered", "orders").alias("delivered_rate_pct"),
        pct("_cancelled", "orders").alias("cancellation_rate_pct"),
        round2(F.try_divide(F.col("_paid_sum").cast("double"), F.col("_paid_count"))).alias(
            "average_order_value"
        ),
    ).orderBy(F.desc("orders"), "country")


MARKET_HEALTH_SQL = f"""
WITH {q.CUR}, {q.MARKETS},
h AS (SELECT market_id, count(*) AS orders, count(DISTINCT user_id) AS active_users,
             count_if({q.DELIVERED}) AS d, count_if({q.CANCELLED}) AS c,
             sum(total_paid) AS ps, count(total_paid) AS pc
      FROM cur GROUP BY market_id)
SELECT mk.country, orders, active_users, {q.ratio2('orders', 'active_users')} AS orders_per_active_user,
       {q.pct('d', 'orders')} AS delivered_rate_pct, {q.pct('c', 'orders')} AS cancellation_rate_pct,
       {q.ratio2('ps', 'pc')} AS average_order_value
FROM h JOIN mk USING (market_id)
"""


def market_growth(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Per market: orders in its first and last month with orders, and the growth between them."""
    monthly = orders.groupBy(
        "market_id", F.trunc(F.to_date("order_timestamp"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))
    ends = monthly.groupBy("market_id").agg(
        F.min_by("n", "month").alias("first_month_orders"),
        F.max_by("n", "month").alias("last_month_orders"),
    )
    return (
        ends.join(market_names(cities), "market_id")
        .select(
            "country",
            "first_month_orders",
            "last_month_orders",
            pct(F.col("last_month_orders") - F.col("first_month_orders"), "first_month_orders")
            .alias("endpoint_growth_pct"),
        )
        .orderBy(F.desc("endpoint_growth_pct"), "country")
    )


MARKET_GROWTH_SQL = f"""
WITH {q.CUR}, {q.MARKETS},
m AS (SELECT market_id, date_trunc('month', order_timestamp)::DATE AS month, count(*) AS n
      FROM cur GROUP BY ALL),
e AS (SELECT market_id, arg_min(n, month) AS f, arg_max(n, month) AS l FROM m GROUP BY market_id)
SELECT mk.country, f AS first_month_orders, l AS last_month_orders,
       {q.pct('l - f', 'f')} AS endpoint_growth_pct
FROM e JOIN mk USING (market_id)
"""


def city_engagement(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city with orders: orders, active users, orders per user, delivered and cancelled rates."""
    h = _order_health(orders, "city_id").join(city_names(cities), "city_id")
    return h.select(
        "city_id",
        "city_name",
        "country",
        "orders",
        "active_users",
        round2(ratio("orders", "active_users")).alias("orders_per_active_user"),
        pct("_delivered", "orders").alias("delivered_rate_pct"),
        pct("_cancelled", "orders").alias("cancellation_rate_pct"),
    ).orderBy(F.desc("orders_per_active_user"), "city_id")


CITY_ENGAGEMENT_SQL = f"""
WITH {q.CUR},
h AS (SELECT city_id, count(*) AS orders, count(DISTINCT user_id) AS active_users,
             count_if({q.DELIVERED}) AS d, count_if({q.CANCELLED}) AS c
      FROM cur GROUP BY city_id)
SELECT city_id, city_name, country, orders, active_users,
       {q.ratio2('orders', 'active_users')} AS orders_per_active_user,
       {q.pct('d', 'orders')} AS delivered_rate_pct, {q.pct('c', 'orders')} AS cancellation_rate_pct
FROM h JOIN cities USING (city_id)
"""


def city_supply_demand(
    orders: DataFrame, restaurants: DataFrame, couriers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Per city: demand (orders, active users) against supply (restaurants, couriers).

    Offboarded supply counts.  Cities lacking orders, restaurants or couriers drop out.
    """
    demand = orders.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("active_users")
    )
    rest = restaurants.groupBy("city_id").agg(
        F.count_distinct("restaurant_id").alias("restaurants")
    )
    part = couriers.groupBy("city_id").agg(F.count_distinct("partner_id").alias("partners"))
    j = (
        demand.join(rest, "city_id")
        .join(part, "city_id")
        .join(city_names(cities), "city_id")
        .where((F.col("orders") > 0) & (F.col("restaurants") > 0) & (F.col("partners") > 0))
    )
    return j.select(
        "city_id",
        "city_name",
        "country",
        "orders",
        "active_users",
        "restaurants",
        "partners",
        round2(F.try_divide(F.lit(1000.0) * F.col("restaurants"), F.col("active_users"))).alias(
            "restaurants_per_1k_active_users"
        ),
        round2(F.try_divide(F.lit(1000.0) * F.col("partners"), F.col("active_users"))).alias(
            "partners_per_1k_active_users"
        ),
        round2(ratio("orders", "restaurants")).alias("orders_per_restaurant"),
        round2(ratio("orders", "partners")).alias("orders_per_partner"),
    ).orderBy(F.desc("orders"), "city_id")


CITY_SUPPLY_DEMAND_SQL = f"""
WITH {q.CUR},
d AS (SELECT city_id, count(*) AS orders, count(DISTINCT user_id) AS active_users FROM cur GROUP BY city_id),
r AS (SELECT city_id, count(DISTINCT restaurant_id) AS restaurants FROM restaurants GROUP BY city_id),
p AS (SELECT city_id, count(DISTINCT partner_id) AS partners FROM couriers GROUP BY city_id)
SELECT city_id, city_name, country, orders, active_users, restaurants, partners,
       {q.r2('1000.0::DOUBLE * restaurants / nullif(active_users, 0)')} AS restaurants_per_1k_active_users,
       {q.r2('1000.0::DOUBLE * partners / nullif(active_users, 0)')} AS partners_per_1k_active_users,
       {q.ratio2('orders', 'restaurants')} AS orders_per_restaurant,
       {q.ratio2('orders', 'partners')} AS orders_per_partner
FROM d JOIN r USING (city_id) JOIN p USING (city_id) JOIN cities USING (city_id)
WHERE orders > 0 AND restaurants > 0 AND partners > 0
"""


def demand_concentration(orders: DataFrame, top: int = 10) -> DataFrame:
    """One row: share of orders taken by the ``top`` busiest restaurants, the median
    orders per ordering restaurant, and the number of ordering restaurants.

    The top restaurants come from a distributed top-k (each partition keeps its
    own top ``top``); they are tagged and unioned with all counts, and one global
    aggregate reads both, so no row-numbering over the whole table and no join.
    """
    counts = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    leaders = counts.orderBy(F.desc("n"), "restaurant_id").limit(top)
    tagged = counts.select(F.lit(False).alias("_top"), "n").unionByName(
        leaders.select(F.lit(True).alias("_top"), "n")
    )
    body = ~F.col("_top")
    return tagged.agg(
        pct(
            F.coalesce(F.sum(F.when(F.col("_top"), F.col("n"))), F.lit(0)),
            F.sum(F.when(body, F.col("n"))),
        ).alias("top_10_restaurant_order_share_pct"),
        F.median(F.when(body, F.col("n"))).cast("double").alias("restaurant_median_orders"),
        F.count_if(body).alias("ordering_restaurant_count"),
    )


DEMAND_CONCENTRATION_SQL = f"""
WITH {q.CUR},
c AS (SELECT restaurant_id, count(*) AS n FROM cur GROUP BY restaurant_id),
t AS (SELECT n FROM c ORDER BY n DESC, restaurant_id LIMIT 10)
SELECT {q.pct('coalesce((SELECT sum(n) FROM t), 0)', '(SELECT sum(n) FROM c)')} AS top_10_restaurant_order_share_pct,
       (SELECT median(n)::DOUBLE FROM c) AS restaurant_median_orders,
       (SELECT count(*) FROM c) AS ordering_restaurant_count
"""


def restaurant_concentration(orders: DataFrame, key: str, top: int = 20) -> DataFrame:
    """Per value of ``key``: orders, ordering restaurants, orders of the ``top`` busiest
    restaurants (``_top``, ties to the lower id) and the Herfindahl index of restaurant
    order shares (``hhi``).

    The index is computed as Σn² / N², which equals Σ(n/N)² exactly in integers.
    The top-k per group is a rank filter, which Spark evaluates with a partial
    per-partition limit before the exchange, so a group never ships all its
    restaurants to one task.
    """
    counts = orders.groupBy(key, "restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    return concentration_of(counts, key, top)


def concentration_of(counts: DataFrame, key: str, top: int = 20, null_group: bool = False) -> DataFrame:
    """:func:`restaurant_concentration` from per-restaurant order counts ``key, restaurant_id, n``.

    With ``null_group`` a null ``key`` is reported as a group of its own;
    otherwise it is left out.
    """
    per_group = counts.groupBy(key).agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("restaurants"),
        F.sum(F.col("n") * F.col("n")).alias("_sq"),
    )
    rank = Window.partitionBy(key).orderBy(F.desc("n"), "restaurant_id")
    leaders = (
        counts.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") <= top)
        .groupBy(F.col(key).alias("_key"))
        .agg(F.sum("n").alias("_top"))
    )
    same = per_group[key].eqNullSafe(leaders["_key"]) if null_group else per_group[key] == leaders["_key"]
    return per_group.join(leaders, same).select(
        key,
        "orders",
        "restaurants",
        "_top",
        F.try_divide(
            F.col("_sq").cast("double"), (F.col("orders") * F.col("orders")).cast("double")
        ).alias("hhi"),
    )


def market_concentration(orders: DataFrame, cities: DataFrame, top: int = 20) -> DataFrame:
    """Per market: orders, ordering restaurants, the share of its ``top`` busiest
    restaurants, and the Herfindahl index of restaurant order shares."""
    return (
        restaurant_concentration(orders, "market_id", top)
        .join(market_names(cities), "market_id")
        .select(
            "country",
            "orders",
            "restaurants",
            pct("_top", "orders").alias("top_20_share_pct"),
            "hhi",
        )
        .orderBy(F.desc("hhi"), "country")
    )


def city_concentration(orders: DataFrame, cities: DataFrame, top: int = 20) -> DataFrame:
    """Per city: orders, ordering restaurants, the share of its ``top`` busiest
    restaurants and the Herfindahl index of restaurant order shares — how far a
    city's demand depends on a few kitchens.  Sorted by index, highest first."""
    return (
        restaurant_concentration(orders, "city_id", top)
        .join(city_names(cities), "city_id", "left")
        .select(
            "city_id",
            "city_name",
            "country",
            "orders",
            "restaurants",
            pct("_top", "orders").alias("top_20_share_pct"),
            "hhi",
        )
        .orderBy(F.desc("hhi"), "city_id")
    )


def cuisine_concentration(orders: DataFrame, restaurants: DataFrame, top: int = 20) -> DataFrame:
    """Per cuisine (as stored; restaurants without one form a null group): orders,
    ordering restaurants, the share of the ``top`` busiest restaurants and the
    Herfindahl index of restaurant order shares.

    Orders are counted per restaurant before the cuisine is attached, so the
    join sees one row per restaurant however busy it is.  Sorted by index,
    highest first.
    """
    per_restaurant = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    # One cuisine per restaurant id, even if the export repeats an id.
    cuisines = restaurants.groupBy("restaurant_id").agg(F.min("cuisine_type").alias("cuisine_type"))
    counts = per_restaurant.join(cuisines, "restaurant_id", "left")
    return (
        concentration_of(counts, "cuisine_type", top, null_group=True)
        .select(
            "cuisine_type",
            "orders",
            "restaurants",
            pct("_top", "orders").alias("top_20_share_pct"),
            "hhi",
        )
        .orderBy(F.desc("hhi"), F.asc_nulls_last("cuisine_type"))
    )


MARKET_CONCENTRATION_SQL = f"""
WITH {q.CUR}, {q.MARKETS},
c AS (SELECT market_id, restaurant_id, count(*) AS n FROM cur GROUP BY ALL),
p AS (SELECT market_id, sum(n)::BIGINT AS orders, count(*) AS restaurants, sum(n * n) AS sq FROM c GROUP BY market_id),
t AS (SELECT market_id, sum(n) AS top FROM (
        SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY n DESC, restaurant_id) AS rk FROM c)
      WHERE rk <= 20 GROUP BY market_id)
SELECT mk.country, orders, restaurants, {q.pct('top', 'orders')} AS top_20_share_pct,
       sq::DOUBLE / (orders * orders)::DOUBLE AS hhi
FROM p JOIN t USING (market_id) JOIN mk USING (market_id)
"""


def _margin_aggs(margin: str = "contribution_margin") -> list:
    return [
        F.count(F.lit(1)).alias("orders"),
        round2(F.sum(margin)).alias("total_contribution_margin"),
        round2(exact_mean(margin)).alias("contribution_margin_per_order"),
        pct(F.count_if(F.col(margin) < 0), F.count(F.lit(1))).alias("negative_margin_share_pct"),
    ]


def market_margin(orders: DataFrame, financials: DataFrame, cities: DataFrame) -> DataFrame:
    """Per market: orders with financials, total and per-order contribution margin,
    and the share of orders with a negative margin."""
    j = orders.select("order_id", "market_id").join(
        financials.select("order_id", "contribution_margin"), "order_id"
    )
    per_market = j.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("contribution_margin").alias("_sum"),
        F.count("contribution_margin").alias("_cnt"),
        F.count_if(F.col("contribution_margin") < 0).alias("_neg"),
    )
    return (
        per_market.join(market_names(cities), "market_id")
        .groupBy("country")
        .agg(
            F.sum("_n").alias("orders"),
            F.sum("_sum").alias("_sum"),
            F.sum("_cnt").alias("_cnt"),
            F.sum("_neg").alias("_neg"),
        )
        .select(
            "country",
            "orders",
            round2("_sum").alias("total_contribution_margin"),
            round2(F.try_divide(F.col("_sum").cast("double"), F.col("_cnt"))).alias(
                "contribution_margin_per_order"
            ),
            pct("_neg", "orders").alias("negative_margin_share_pct"),
        )
        .orderBy(F.desc("total_contribution_margin"), "country")
    )


def market_scorecard(
    orders: DataFrame, restaurants: DataFrame, financials: DataFrame, cities: DataFrame
) -> DataFrame:
    """Side-by-side market scorecard: demand, reliability, supply and margin, no composite score."""
    demand = _order_health(orders, "market_id")
    supply = restaurants.groupBy("market_id").agg(
        F.count_distinct("restaurant_id").alias("restaurants")
    )
    margin = (
        orders.select("order_id", "market_id")
        .join(financials.select("order_id", "contribution_margin"), "order_id")
        .groupBy("market_id")
        .agg(
            round2(exact_mean("contribution_margin")).alias("contribution_margin_per_order"),
            pct(F.count_if(F.col("contribution_margin") < 0), F.count(F.lit(1))).alias(
                "negative_margin_share_pct"
            ),
        )
    )
    return (
        demand.join(supply, "market_id")
        .join(margin, "market_id", "left")
        .join(market_names(cities), "market_id")
        .select(
            "country",
            "orders",
            round2(ratio("orders", "active_users")).alias("orders_per_active_user"),
            pct("_delivered", "orders").alias("delivered_rate_pct"),
            pct("_cancelled", "orders").alias("cancellation_rate_pct"),
            "restaurants",
            "contribution_margin_per_order",
            "negative_margin_share_pct",
        )
        .orderBy(F.desc("orders"), "country")
    )


def approx_active_users(orders: DataFrame, cities: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per market and month: exact order count and approximate distinct ordering diners.

    Uses HyperLogLog sketches (``hll_sketch_agg``, 2^``lg_k`` buckets, about 1%
    error).  The sketch keeps small groups as an exact list of hashed ids, merges
    map-side, and stays a few kilobytes per group however long the history is;
    sketches of days or months can be stored and unioned later.
    """
    return (
        orders.groupBy("market_id", F.trunc(F.to_date("order_timestamp"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("active_users"),
        )
        .join(market_names(cities), "market_id")
        .select("country", "month", "orders", "active_users")
        .orderBy("country", "month")
    )


_FIN = f"{q.CUR}, {q.MARKETS}, {derive_sql.REDEMPTIONS}, {derive_sql.FINANCIALS}"

MARKET_MARGIN_SQL = f"""
WITH {_FIN},
j AS (SELECT mk.country, f.contribution_margin AS m FROM cur JOIN fin f USING (order_id) JOIN mk USING (market_id))
SELECT country, count(*) AS orders, {q.r2('sum(m)')} AS total_contribution_margin,
       {q.mean2('m')} AS contribution_margin_per_order,
       {q.pct('count_if(m < 0)', 'count(*)')} AS negative_margin_share_pct
FROM j GROUP BY country
"""

MARKET_SCORECARD_SQL = f"""
WITH {_FIN},
h AS (SELECT market_id, count(*) AS orders, count(DISTINCT user_id) AS active_users,
             count_if({q.DELIVERED}) AS d, count_if({q.CANCELLED}) AS c FROM cur GROUP BY market_id),
r AS (SELECT market_id, count(DISTINCT restaurant_id) AS restaurants FROM restaurants GROUP BY market_id),
g AS (SELECT cur.market_id, {q.mean2('f.contribution_margin')} AS cm,
             {q.pct('count_if(f.contribution_margin < 0)', 'count(*)')} AS neg
      FROM cur JOIN fin f USING (order_id) GROUP BY cur.market_id)
SELECT mk.country, orders, {q.ratio2('orders', 'active_users')} AS orders_per_active_user,
       {q.pct('d', 'orders')} AS delivered_rate_pct, {q.pct('c', 'orders')} AS cancellation_rate_pct,
       restaurants, g.cm AS contribution_margin_per_order, g.neg AS negative_margin_share_pct
FROM h JOIN r USING (market_id) LEFT JOIN g USING (market_id) JOIN mk USING (market_id)
"""


CITY_CONCENTRATION_SQL = f"""
WITH {q.CUR},
c AS (SELECT city_id, restaurant_id, count(*) AS n FROM cur GROUP BY ALL),
p AS (SELECT city_id, sum(n)::BIGINT AS orders, count(*) AS restaurants, sum(n * n) AS sq FROM c GROUP BY city_id),
t AS (SELECT city_id, sum(n) AS top FROM (
        SELECT city_id, n, row_number() OVER (PARTITION BY city_id ORDER BY n DESC, restaurant_id) AS rk FROM c)
      WHERE rk <= 20 GROUP BY city_id)
SELECT p.city_id, ci.city_name, ci.country, orders, restaurants, {q.pct('top', 'orders')} AS top_20_share_pct,
       sq::DOUBLE / (orders * orders)::DOUBLE AS hhi
FROM p JOIN t USING (city_id) LEFT JOIN cities ci USING (city_id)
"""


CUISINE_CONCENTRATION_SQL = f"""
WITH {q.CUR},
rc AS (SELECT restaurant_id, min(cuisine_type) AS cuisine_type FROM restaurants GROUP BY restaurant_id),
c AS (SELECT rc.cuisine_type, cur.restaurant_id, count(*) AS n FROM cur LEFT JOIN rc USING (restaurant_id) GROUP BY ALL),
p AS (SELECT cuisine_type, sum(n)::BIGINT AS orders, count(*) AS restaurants, sum(n * n) AS sq FROM c GROUP BY cuisine_type),
t AS (SELECT cuisine_type, sum(n) AS top FROM (
        SELECT cuisine_type, n, row_number() OVER (PARTITION BY cuisine_type ORDER BY n DESC, restaurant_id) AS rk FROM c)
      WHERE rk <= 20 GROUP BY cuisine_type)
SELECT p.cuisine_type, orders, restaurants, {q.pct('top', 'orders')} AS top_20_share_pct,
       sq::DOUBLE / (orders * orders)::DOUBLE AS hhi
FROM p JOIN t ON p.cuisine_type IS NOT DISTINCT FROM t.cuisine_type
"""
