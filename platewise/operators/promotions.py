"""Promotions: redemption mix, diner dependence, promoted against organic baskets and
margins, reach, catalogue, matched-strata comparison and redemption audit.

Redemptions are the derived table of :func:`attribute_promotions` (at most one
per order).  An order is PROMOTED when it has a redemption, else ORGANIC, even
when it carries a discount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import (
    delivered,
    demand_window,
    exact_mean,
    midnight,
    pct,
    ratio,
    round2,
    round3,
    value_band,
)
from platewise.operators import derive
from platewise.operators import sqltext as q


def _with_group(orders: DataFrame, redemptions: DataFrame) -> DataFrame:
    r = redemptions.select("order_id", F.col("discount_amount").alias("_redeemed"))
    return orders.join(r, "order_id", "left").withColumn(
        "order_group", F.when(F.col("_redeemed").isNotNull(), "PROMOTED").otherwise("ORGANIC")
    )


def redemption_mix(redemptions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Redemptions by promotion type and discount type: rows, distinct orders, share of
    all redemptions and total discount."""
    p = promotions.select("promotion_id", "promotion_type", "discount_type")
    g = (
        redemptions.join(p, "promotion_id")
        .groupBy("promotion_type", "discount_type")
        .agg(
            F.count(F.lit(1)).alias("redemption_count"),
            F.count_distinct("order_id").alias("redeemed_orders"),
            round2(F.sum("discount_amount")).alias("total_discount_amount"),
        )
    )
    return g.select(
        "promotion_type",
        "discount_type",
        "redemption_count",
        "redeemed_orders",
        pct("redemption_count", F.sum("redemption_count").over(Window.partitionBy())).alias(
            "redemption_share_pct"
        ),
        "total_discount_amount",
    ).orderBy(F.desc("redemption_count"), "promotion_type", "discount_type")


_RED = f"{q.CUR}, {derive.REDEMPTIONS}"

REDEMPTION_MIX_SQL = f"""
WITH {_RED}, j AS (SELECT red.*, p.promotion_type, p.discount_type FROM red JOIN promotions p USING (promotion_id))
SELECT promotion_type, discount_type, count(*) AS redemption_count, count(DISTINCT order_id) AS redeemed_orders,
       {q.pct('count(*)', '(SELECT count(*) FROM j)')} AS redemption_share_pct,
       {q.r2('sum(discount_amount)')} AS total_discount_amount
FROM j GROUP BY 1, 2
"""

DEPENDENCE_SEGMENTS = (
    "NO_ORDERS",
    "PROMOTION_DEPENDENT",
    "PROMOTION_USER_NOT_DEPENDENT",
    "ORGANIC_ONLY",
)


def promotion_dependence(
    diners: DataFrame, orders: DataFrame, redemptions: DataFrame, dependent_share: float = 0.5
) -> DataFrame:
    """Diners by reliance on promotions (first match): NO_ORDERS; PROMOTION_DEPENDENT
    (≥ 2 orders and promoted share ≥ ``dependent_share``); PROMOTION_USER_NOT_DEPENDENT
    (any promoted order); ORGANIC_ONLY.  All statuses count."""
    per_user = (
        _with_group(orders.select("order_id", "user_id"), redemptions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.count_if(F.col("order_group") == "PROMOTED").alias("_promoted"),
        )
    )
    u = diners.select("user_id").join(per_user, "user_id", "left").select(
        F.coalesce("_orders", F.lit(0)).alias("n"),
        F.coalesce("_promoted", F.lit(0)).alias("p"),
    )
    share = F.try_divide(F.col("p").cast("double"), F.col("n"))
    segment = (
        F.when(F.col("n") == 0, DEPENDENCE_SEGMENTS[0])
        .when((F.col("n") >= 2) & (share >= dependent_share), DEPENDENCE_SEGMENTS[1])
        .when(F.col("p") >= 1, DEPENDENCE_SEGMENTS[2])
        .otherwise(DEPENDENCE_SEGMENTS[3])
    )
    g = u.groupBy(segment.alias("user_promotion_segment")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("n").alias("_orders"),
        F.avg(share).alias("_share"),
    )
    return g.select(
        "user_promotion_segment",
        "users",
        pct("users", F.sum("users").over(Window.partitionBy())).alias("user_share_pct"),
        round2(ratio("_orders", "users")).alias("average_orders"),
        round3("_share").alias("average_promo_order_share"),
    ).orderBy(F.desc("users"), "user_promotion_segment")


PROMOTION_DEPENDENCE_SQL = f"""
WITH {_RED},
pu AS (SELECT user_id, count(*) AS n, count(red.order_id) AS p FROM cur LEFT JOIN red USING (order_id)
       WHERE user_id IS NOT NULL GROUP BY user_id),
u AS (SELECT coalesce(pu.n, 0) AS n, coalesce(pu.p, 0) AS p, pu.p::DOUBLE / nullif(pu.n, 0) AS s
      FROM diners d LEFT JOIN pu USING (user_id)),
g AS (SELECT CASE WHEN n = 0 THEN 'NO_ORDERS' WHEN n >= 2 AND s >= 0.5 THEN 'PROMOTION_DEPENDENT'
                  WHEN p >= 1 THEN 'PROMOTION_USER_NOT_DEPENDENT' ELSE 'ORGANIC_ONLY' END AS seg, n, s FROM u)
SELECT seg AS user_promotion_segment, count(*) AS users, {q.pct('count(*)', '(SELECT count(*) FROM diners)')} AS user_share_pct,
       {q.ratio2('sum(n)', 'count(*)')} AS average_orders, {q.r3('avg(s)')} AS average_promo_order_share
FROM g GROUP BY 1
"""


def promoted_basket(orders: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Promoted against organic orders, any status: basket size, amount paid, redeemed
    discount (0 for organic) and delivered rate."""
    j = _with_group(
        orders.select("order_id", "subtotal", "total_paid", "order_status"), redemptions
    )
    redeemed = F.coalesce(F.col("_redeemed"), F.lit(0).cast("decimal(10,2)"))
    return j.groupBy("order_group").agg(
        F.count(F.lit(1)).alias("orders"),
        round2(exact_mean("subtotal")).alias("average_subtotal"),
        round2(exact_mean("total_paid")).alias("average_total_paid"),
        round2(exact_mean(redeemed)).alias("average_promotion_discount"),
        pct(F.count_if(delivered()), F.count(F.lit(1))).alias("delivered_rate_pct"),
    )


_GROUPED = (
    "grp AS (SELECT cur.*, red.discount_amount AS redeemed, "
    "CASE WHEN red.order_id IS NOT NULL THEN 'PROMOTED' ELSE 'ORGANIC' END AS order_group "
    "FROM cur LEFT JOIN red USING (order_id))"
)

PROMOTED_BASKET_SQL = f"""
WITH {_RED}, {_GROUPED}
SELECT order_group, count(*) AS orders, {q.mean2('subtotal')} AS average_subtotal,
       {q.mean2('total_paid')} AS average_total_paid, {q.mean2('coalesce(redeemed, 0)')} AS average_promotion_discount,
       {q.pct(f'count_if({q.DELIVERED})', 'count(*)')} AS delivered_rate_pct
FROM grp GROUP BY 1
"""


def promoted_margin(orders: DataFrame, redemptions: DataFrame, financials: DataFrame) -> DataFrame:
    """Promoted against organic orders with financials: mean margin, negative-margin
    share and mean promotion cost."""
    j = _with_group(orders.select("order_id"), redemptions).join(
        financials.select("order_id", "contribution_margin", "promotion_cost"), "order_id"
    )
    return j.groupBy("order_group").agg(
        F.count(F.lit(1)).alias("orders"),
        round2(exact_mean("contribution_margin")).alias("average_contribution_margin"),
        pct(F.count_if(F.col("contribution_margin") < 0), F.count(F.lit(1))).alias(
            "negative_margin_share_pct"
        ),
        round2(exact_mean("promotion_cost")).alias("average_promotion_cost"),
    )


PROMOTED_MARGIN_SQL = f"""
WITH {_RED}, {derive.FINANCIALS}, {_GROUPED}
SELECT order_group, count(*) AS orders, {q.mean2('f.contribution_margin')} AS average_contribution_margin,
       {q.pct('count_if(f.contribution_margin < 0)', 'count(*)')} AS negative_margin_share_pct,
       {q.mean2('f.promotion_cost')} AS average_promotion_cost
FROM grp JOIN fin f USING (order_id) GROUP BY 1
"""


def promotion_reach(orders: DataFrame, redemptions: DataFrame) -> DataFrame:
    """One row: share of orders promoted, and share of ordering diners with a promoted order."""
    j = _with_group(orders.select("order_id", "user_id"), redemptions)
    promoted = F.col("order_group") == "PROMOTED"
    n = F.count(F.lit(1))
    k = F.count_if(promoted)
    users = F.count_distinct("user_id")
    promoted_users = F.count_distinct(F.when(promoted, F.col("user_id")))
    return j.agg(
        n.alias("orders"),
        k.alias("promoted_orders"),
        pct(k, n).alias("promoted_order_share_pct"),
        users.alias("ordering_users"),
        promoted_users.alias("promoted_users"),
        pct(promoted_users, users).alias("promoted_user_share_pct"),
    )


PROMOTION_REACH_SQL = f"""
WITH {_RED}, {_GROUPED}
SELECT count(*) AS orders, count_if(order_group = 'PROMOTED') AS promoted_orders,
       {q.pct("count_if(order_group = 'PROMOTED')", 'count(*)')} AS promoted_order_share_pct,
       count(DISTINCT user_id) AS ordering_users,
       count(DISTINCT user_id) FILTER (WHERE order_group = 'PROMOTED') AS promoted_users,
       {q.pct("count(DISTINCT user_id) FILTER (WHERE order_group = 'PROMOTED')", 'count(DISTINCT user_id)')} AS promoted_user_share_pct
FROM grp
"""


def promotion_catalog(promotions: DataFrame) -> DataFrame:
    """Catalogue promotions per discount type, as stored."""
    return promotions.groupBy("discount_type").agg(F.count(F.lit(1)).alias("promotions"))


PROMOTION_CATALOG_SQL = "SELECT discount_type, count(*) AS promotions FROM promotions GROUP BY 1"


def promotion_matched_comparison(
    orders: DataFrame, restaurants: DataFrame, redemptions: DataFrame, financials: DataFrame
) -> DataFrame:
    """Promoted against organic margin within strata of market, restaurant price band and
    order value band, keeping strata that hold both kinds of order.

    Orders are summed per (market, restaurant, value band, group) before meeting
    the restaurant table, so a restaurant with a large share of orders arrives as
    a handful of rows.  The gap is the difference of the two rounded means.
    """
    j = _with_group(
        orders.select("order_id", "market_id", "restaurant_id", "total_paid"), redemptions
    ).join(financials.select("order_id", "contribution_margin"), "order_id")
    promoted = F.col("order_group") == "PROMOTED"
    m = F.col("contribution_margin")
    partial = j.groupBy(
        "market_id", "restaurant_id", value_band().alias("order_value_segment")
    ).agg(
        F.count_if(promoted).alias("_pn"),
        F.count_if(~promoted).alias("_on"),
        F.sum(F.when(promoted, m)).alias("_ps"),
        F.sum(F.when(~promoted, m)).alias("_os"),
    )
    s = (
        partial.join(restaurants.select("restaurant_id", "price_band"), "restaurant_id")
        .groupBy("market_id", "price_band", "order_value_segment")
        .agg(
            F.sum("_pn").alias("promoted_orders"),
            F.sum("_on").alias("organic_orders"),
            F.sum("_ps").alias("_ps"),
            F.sum("_os").alias("_os"),
        )
        .where((F.col("promoted_orders") > 0) & (F.col("organic_orders") > 0))
    )
    pm = round2(ratio("_ps", "promoted_orders"))
    om = round2(ratio("_os", "organic_orders"))
    return s.select(
        "market_id",
        "price_band",
        "order_value_segment",
        "promoted_orders",
        "organic_orders",
        pm.alias("promoted_margin"),
        om.alias("organic_margin"),
        round2(pm - om).alias("margin_gap"),
    ).orderBy("market_id", "price_band", "order_value_segment")


_BAND = "CASE WHEN total_paid < 20 THEN 'LOW_VALUE' WHEN total_paid <= 40 THEN 'MEDIUM_VALUE' ELSE 'HIGH_VALUE' END"

PROMOTION_MATCHED_COMPARISON_SQL = f"""
WITH {_RED}, {derive.FINANCIALS}, {_GROUPED},
s AS (SELECT grp.market_id, r.price_band, {_BAND} AS order_value_segment,
             count_if(order_group = 'PROMOTED') AS pn, count_if(order_group = 'ORGANIC') AS onn,
             sum(f.contribution_margin) FILTER (WHERE order_group = 'PROMOTED') AS ps,
             sum(f.contribution_margin) FILTER (WHERE order_group = 'ORGANIC') AS os
      FROM grp JOIN fin f USING (order_id) JOIN restaurants r USING (restaurant_id) GROUP BY 1, 2, 3)
SELECT market_id, price_band, order_value_segment, pn AS promoted_orders, onn AS organic_orders,
       {q.ratio2('ps', 'pn')} AS promoted_margin, {q.ratio2('os', 'onn')} AS organic_margin,
       {q.r2(f"{q.ratio2('ps', 'pn')} - {q.ratio2('os', 'onn')}")} AS margin_gap
FROM s WHERE pn > 0 AND onn > 0
"""


def redemption_audit(
    redemptions: DataFrame, orders: DataFrame, promotions: DataFrame, tolerance: str = "0.011"
) -> DataFrame:
    """Count redemptions that break promotion rules: unknown order or promotion,
    redeemed outside the live dates, basket below the minimum (a null minimum
    passes), a non-positive amount, or more than the order's discount + ``tolerance``.
    A rule whose inputs are null does not flag."""
    o = orders.select(
        "order_id",
        F.lit(True).alias("_order"),
        "order_timestamp",
        "subtotal",
        F.col("discount_amount").alias("_order_discount"),
    )
    p = promotions.select(
        "promotion_id",
        F.lit(True).alias("_promo"),
        "start_date",
        "end_date",
        "minimum_order_value",
    )
    j = redemptions.join(o, "order_id", "left").join(p, "promotion_id", "left")
    rules = [
        F.col("_order").isNull(),
        F.col("_promo").isNull(),
        F.col("order_timestamp") < midnight("start_date"),
        F.col("order_timestamp") > midnight("end_date"),
        F.col("subtotal") < F.col("minimum_order_value"),
        F.col("discount_amount") <= 0,
        F.col("discount_amount") > F.col("_order_discount") + F.lit(tolerance).cast("decimal(10,3)"),
    ]
    bad = None
    for r in rules:
        r = F.coalesce(r, F.lit(False))
        bad = r if bad is None else bad | r
    return j.agg(F.count_if(bad).alias("invalid_promotion_redemptions"))


REDEMPTION_AUDIT_SQL = f"""
WITH {_RED}
SELECT count_if(o.order_id IS NULL OR p.promotion_id IS NULL
                OR coalesce(o.order_timestamp < p.start_date::TIMESTAMP, false)
                OR coalesce(o.order_timestamp > p.end_date::TIMESTAMP, false)
                OR coalesce(o.subtotal < p.minimum_order_value, false)
                OR coalesce(red.discount_amount <= 0, false)
                OR coalesce(red.discount_amount > o.discount_amount + 0.011, false)) AS invalid_promotion_redemptions
FROM red LEFT JOIN cur o USING (order_id) LEFT JOIN promotions p USING (promotion_id)
"""

# The same comparison read as promotion margin impact and as a root cause.
PROMOTION_MARGIN_IMPACT_SQL = PROMOTED_MARGIN_SQL
PROMOTION_ROOT_CAUSE_SQL = PROMOTED_MARGIN_SQL


def promotion_incrementality(orders: DataFrame, redemptions: DataFrame) -> DataFrame:
    """How many orders promotions bring the month after, per market, and what each costs.

    A diner's month with a redeemed promotion is compared with months of other diners without
    one, in the same month and market, who ordered as often in that month and the one before.
    Both sides are summed per such stratum before they meet. The first and last month have no
    neighbour and are left out.
    """
    month = lambda at: F.year(at) * 12 + F.month(at)
    done = orders.where(delivered())
    edges = done.agg(F.min("order_timestamp").alias("a"), F.max("order_timestamp").alias("b"))
    first, last = (edges.select(month(c)).scalar() for c in ("a", "b"))
    used = redemptions.select("order_id", F.col("discount_amount").alias("redeemed"))
    monthly = done.where("user_id IS NOT NULL").join(used, "order_id", "left").groupBy(
        "user_id", month("order_timestamp").alias("month")
    ).agg(
        F.min(F.struct("order_timestamp", "order_id", "market_id")).alias("first"),
        F.count(F.lit(1)).alias("orders"),
        F.count("redeemed").alias("promoted"),
        F.sum("redeemed").alias("cost"),
    )
    # Each month also tells its neighbours how often the diner ordered.
    offset = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("offset")
    known = lambda when, column: F.max(F.when(F.col("offset") == when, F.col(column)))
    pairs = monthly.select("*", offset).groupBy("user_id", (F.col("month") + F.col("offset")).alias("month")).agg(
        known(0, "first").alias("first"), known(0, "promoted").alias("promoted"), known(0, "cost").alias("cost"),
        known(0, "orders").alias("now"),
        F.coalesce(known(1, "orders"), F.lit(0)).alias("before"),
        F.coalesce(known(-1, "orders"), F.lit(0)).alias("after"),
    ).where(F.col("now").isNotNull() & (F.col("month") > first) & (F.col("month") < last))
    stratum = ["month", "market_id", "before", "now"]
    pairs = pairs.withColumn("market_id", F.col("first.market_id"))
    organic = pairs.where("promoted = 0").groupBy(stratum).agg(F.avg("after").alias("expected"))
    promoted = pairs.where("promoted > 0").groupBy(stratum).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("after").alias("after"), F.sum("cost").alias("cost")
    )
    matched = F.col("expected").isNotNull()
    summed = promoted.join(organic, stratum, "left").groupBy("market_id").agg(
        F.sum("pairs").alias("promoted_pairs"),
        F.coalesce(F.sum(F.when(matched, F.col("pairs"))), F.lit(0)).alias("matched_pairs"),
        F.round(F.coalesce(F.sum(F.col("after") - F.col("pairs") * F.col("expected")), F.lit(0.0)), 4).alias("incremental_orders"),
        F.coalesce(F.sum(F.when(matched, F.col("cost"))), F.lit(0)).cast("decimal(18,2)").alias("promotion_cost"),
    )
    each = F.when(F.col("incremental_orders") > 0, F.col("promotion_cost").cast("double") / F.col("incremental_orders"))
    return summed.withColumn("cost_per_incremental_order", each)


PROMOTION_INCREMENTALITY_SQL = f"""
WITH {_RED},
d AS (SELECT user_id, order_id, market_id, order_timestamp AS ts, date_trunc('month', order_timestamp)::DATE AS m, red.discount_amount AS r
      FROM cur LEFT JOIN red USING (order_id) WHERE {q.DELIVERED}),
p AS (SELECT user_id, m, arg_min(market_id, (ts, order_id)) AS market_id, count(*) AS n, count(r) AS promoted, sum(r) AS cost
      FROM d WHERE user_id IS NOT NULL GROUP BY user_id, m),
w AS (SELECT p.*, coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS after FROM p
      LEFT JOIN p b ON b.user_id = p.user_id AND b.m = p.m - INTERVAL 1 MONTH
      LEFT JOIN p a ON a.user_id = p.user_id AND a.m = p.m + INTERVAL 1 MONTH
      WHERE p.m > (SELECT min(m) FROM d) AND p.m < (SELECT max(m) FROM d)),
o AS (SELECT m, market_id, before, n, avg(after) AS expected FROM w WHERE promoted = 0 GROUP BY ALL),
s AS (SELECT market_id, count(*) AS promoted_pairs, count(expected) AS matched_pairs,
             (round(coalesce(sum(after - expected), 0), 4) + 0.0)::DOUBLE AS incremental_orders,
             coalesce(sum(cost) FILTER (WHERE expected IS NOT NULL), 0)::DECIMAL(18,2) AS promotion_cost
      FROM w LEFT JOIN o USING (m, market_id, before, n) WHERE promoted > 0 GROUP BY market_id)
SELECT *, CASE WHEN incremental_orders > 0 THEN promotion_cost::DOUBLE / incremental_orders END AS cost_per_incremental_order FROM s
"""


def promotion_return_by_type(
    orders: DataFrame, restaurants: DataFrame, promotions: DataFrame, redemptions: DataFrame, financials: DataFrame
) -> DataFrame:
    """Promotion types ranked by the margin of their orders over organic orders of the same
    market, restaurant price band and demand window.

    Orders are summed per restaurant before they meet its price band, and each stratum's
    organic mean is one row before promoted orders meet it.
    """
    used = redemptions.join(promotions.select("promotion_id", "promotion_type"), "promotion_id").select("order_id", "promotion_type")
    summed = (
        orders.select("order_id", "market_id", "restaurant_id", demand_window().alias("window"))
        .join(financials.select("order_id", "contribution_margin"), "order_id")
        .join(used, "order_id", "left")
        .groupBy("market_id", "restaurant_id", "window", "promotion_type")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("contribution_margin").alias("margin"))
    )
    known = restaurants.select("restaurant_id", "price_band", F.lit(True).alias("known"))
    rows = summed.join(known, "restaurant_id", "left").groupBy("market_id", "price_band", "known", "window", "promotion_type").agg(
        F.sum("n").alias("n"), F.sum("margin").alias("margin")
    )
    stratum = ["market_id", "price_band", "window"]
    organic_mean = (F.col("margin").cast("double") / F.col("n")).alias("organic")
    organic = rows.where("promotion_type IS NULL AND known").select(*stratum, organic_mean)
    matched = F.col("organic").isNotNull()
    mean = lambda c: F.try_divide(F.sum(F.when(matched, c)), F.sum(F.when(matched, F.col("n"))))
    found = rows.where("promotion_type IS NOT NULL").join(organic, stratum, "left").groupBy("promotion_type").agg(
        F.sum("n").alias("promoted_orders"),
        F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("matched_orders"),
        mean(F.col("margin").cast("double")).alias("promoted_margin"),
        mean(F.col("n") * F.col("organic")).alias("organic_margin"),
    )
    gap = F.col("promoted_margin") - F.col("organic_margin")
    # A window over one row for each promotion type.
    rank = F.row_number().over(Window.orderBy(F.col("margin_gap").desc_nulls_last(), "promotion_type"))
    return found.withColumn("margin_gap", gap).withColumn("return_rank", F.when(gap.isNotNull(), rank))


PROMOTION_RETURN_BY_TYPE_SQL = f"""
WITH {_RED}, {derive.FINANCIALS},
o AS (SELECT cur.market_id, r.restaurant_id AS known, price_band, contribution_margin AS m, promotion_type AS t,
             CASE WHEN hour(order_timestamp) BETWEEN 11 AND 14 OR hour(order_timestamp) BETWEEN 18 AND 21 THEN 'PEAK' ELSE 'NON_PEAK' END AS w
      FROM cur JOIN fin USING (order_id) LEFT JOIN restaurants r USING (restaurant_id) LEFT JOIN red USING (order_id)
      LEFT JOIN promotions USING (promotion_id)),
s AS (SELECT market_id, price_band, w, avg(m) AS organic FROM o WHERE t IS NULL AND known IS NOT NULL GROUP BY ALL),
g AS (SELECT t AS promotion_type, count(*) AS promoted_orders, count(organic) AS matched_orders,
             avg(m) FILTER (WHERE organic IS NOT NULL) AS promoted_margin, avg(organic) AS organic_margin
      FROM o LEFT JOIN s USING (market_id, price_band, w) WHERE t IS NOT NULL GROUP BY t)
SELECT *, promoted_margin - organic_margin AS margin_gap,
       CASE WHEN organic_margin IS NOT NULL THEN row_number() OVER (ORDER BY promoted_margin - organic_margin DESC NULLS LAST, promotion_type) END::INT AS return_rank
FROM g
"""
