"""Customer experience: ratings against lateness, tickets, refunds, coverage and root causes.

Ratings, tickets and refunds are reduced to one row per order before meeting
the orders.  An order's rating is the mean of its rating rows, exact copies
counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import (
    LATENESS_BANDS,
    delivered,
    is_late,
    lateness_band,
    lateness_band_order,
    pct,
    ratio,
    round2,
)
from platewise.operators import sqltext as q
from platewise.operators.orders import order_ratings, order_refunds, repeated_within


def _late_group(c):
    return F.when(F.coalesce(c, F.lit(False)), "LATE").otherwise("ON_TIME_OR_EARLY")


def rating_by_lateness(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and share of ratings ≤ 3 for late against on-time rated delivered orders.
    An order with no delivery time counts as on time."""
    j = orders.where(delivered()).select("order_id", is_late().alias("_late")).join(
        order_ratings(ratings), "order_id"
    )
    return (
        j.groupBy(_late_group(F.col("_late")).alias("delivery_group"))
        .agg(
            F.count(F.lit(1)).alias("rated_orders"),
            round2(F.avg("order_rating")).alias("average_rating"),
            pct(F.count_if(F.col("order_rating") <= 3), F.count(F.lit(1))).alias(
                "low_rating_share_pct"
            ),
        )
        .orderBy("delivery_group")
    )


_ORDER_RATINGS = (
    "orat AS (SELECT order_id, sum(rating)::DOUBLE / count(rating) AS r "
    "FROM (SELECT DISTINCT * FROM ratings) GROUP BY order_id)"
)

RATING_BY_LATENESS_SQL = f"""
WITH {q.CUR}, {_ORDER_RATINGS}
SELECT CASE WHEN coalesce(actual_delivery_timestamp > promised_delivery_timestamp, false) THEN 'LATE'
            ELSE 'ON_TIME_OR_EARLY' END AS delivery_group,
       count(*) AS rated_orders, {q.r2('avg(r)')} AS average_rating,
       {q.pct('count_if(r <= 3)', 'count(*)')} AS low_rating_share_pct
FROM cur JOIN orat USING (order_id) WHERE {q.DELIVERED} GROUP BY 1
"""


def issue_mix(issues: DataFrame) -> DataFrame:
    """Tickets by issue type and severity (null its own group) with each pair's share."""
    return (
        issues.groupBy("issue_type", "severity")
        .agg(F.count(F.lit(1)).alias("issue_count"))
        .select(
            "issue_type",
            "severity",
            "issue_count",
            pct("issue_count", F.sum("issue_count").over(Window.partitionBy())).alias(
                "issue_share_pct"
            ),
        )
        .orderBy(F.desc("issue_count"), "issue_type", "severity")
    )


ISSUE_MIX_SQL = f"""
SELECT issue_type, severity, count(*) AS issue_count,
       {q.pct('count(*)', '(SELECT count(*) FROM order_issues)')} AS issue_share_pct
FROM order_issues GROUP BY 1, 2
"""


def refunds_by_issue(issues: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per issue type: tickets, tickets whose order was refunded, incidence and amounts.

    Each ticket carries its order's whole refunded total, so an order with two
    tickets counts its refunds twice.
    """
    j = issues.select("order_id", "issue_type").join(order_refunds(refunds), "order_id", "left")
    refunded = F.coalesce(F.col("refunded"), F.lit(0).cast("decimal(20,2)"))
    n = F.count(F.lit(1))
    return (
        j.groupBy("issue_type")
        .agg(
            n.alias("issue_rows"),
            F.count_if(refunded > 0).alias("issues_with_refund"),
            F.sum(refunded).alias("_total"),
        )
        .select(
            "issue_type",
            "issue_rows",
            "issues_with_refund",
            pct("issues_with_refund", "issue_rows").alias("refund_incidence_pct"),
            round2("_total").alias("total_refund_amount"),
            round2(ratio("_total", "issue_rows")).alias("refund_amount_per_issue"),
        )
        .orderBy(F.desc("total_refund_amount"), "issue_type")
    )


REFUNDS_BY_ISSUE_SQL = f"""
WITH r AS (SELECT order_id, sum(refund_amount) AS s FROM refunds GROUP BY order_id),
j AS (SELECT i.issue_type, coalesce(r.s, 0) AS s FROM order_issues i LEFT JOIN r USING (order_id))
SELECT issue_type, count(*) AS issue_rows, count_if(s > 0) AS issues_with_refund,
       {q.pct('count_if(s > 0)', 'count(*)')} AS refund_incidence_pct,
       {q.r2('sum(s)')} AS total_refund_amount, {q.ratio2('sum(s)', 'count(*)')} AS refund_amount_per_issue
FROM j GROUP BY 1
"""


def _ticketed(issues: DataFrame) -> DataFrame:
    return issues.select("order_id").distinct().withColumn("_ticket", F.lit(True))


def issues_by_rating(ratings: DataFrame, issues: DataFrame) -> DataFrame:
    """Share of rated orders with a ticket, for orders rated ≤ 3 on average against the rest.
    Every rated order counts, whatever its status."""
    j = order_ratings(ratings).join(_ticketed(issues), "order_id", "left")
    group = F.when(F.col("order_rating") <= 3, "LOW_RATING_1_TO_3").otherwise("RATING_4_TO_5")
    return (
        j.groupBy(group.alias("rating_group"))
        .agg(
            F.count(F.lit(1)).alias("rated_orders"),
            F.count_if(F.coalesce("_ticket", F.lit(False))).alias("orders_with_issue"),
        )
        .select(
            "rating_group",
            "rated_orders",
            "orders_with_issue",
            pct("orders_with_issue", "rated_orders").alias("issue_incidence_pct"),
        )
        .orderBy("rating_group")
    )


ISSUES_BY_RATING_SQL = f"""
WITH {_ORDER_RATINGS},
j AS (SELECT CASE WHEN r <= 3 THEN 'LOW_RATING_1_TO_3' ELSE 'RATING_4_TO_5' END AS g,
             order_id IN (SELECT order_id FROM order_issues) AS t FROM orat)
SELECT g AS rating_group, count(*) AS rated_orders, count_if(t) AS orders_with_issue,
       {q.pct('count_if(t)', 'count(*)')} AS issue_incidence_pct FROM j GROUP BY 1
"""


def rating_coverage(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: delivered orders, how many have a rating, and the coverage rate."""
    rated = ratings.select("order_id").distinct().withColumn("_rated", F.lit(True))
    j = orders.where(delivered()).select("order_id").join(rated, "order_id", "left")
    n = F.count(F.lit(1))
    k = F.count_if(F.coalesce("_rated", F.lit(False)))
    return j.agg(
        n.alias("delivered_orders"), k.alias("rated_orders"), pct(k, n).alias("rating_coverage_pct")
    )


RATING_COVERAGE_SQL = f"""
WITH {q.CUR},
j AS (SELECT order_id IN (SELECT order_id FROM ratings) AS rated FROM cur WHERE {q.DELIVERED})
SELECT count(*) AS delivered_orders, count_if(rated) AS rated_orders,
       {q.pct('count_if(rated)', 'count(*)')} AS rating_coverage_pct FROM j
"""


def issue_rate(orders: DataFrame, issues: DataFrame) -> DataFrame:
    """One row: all current orders, orders with a ticket, and the share."""
    j = orders.select("order_id").join(_ticketed(issues), "order_id", "left")
    n = F.count(F.lit(1))
    k = F.count_if(F.coalesce("_ticket", F.lit(False)))
    return j.agg(n.alias("orders"), k.alias("orders_with_issue"), pct(k, n).alias("issue_rate_pct"))


ISSUE_RATE_SQL = f"""
WITH {q.CUR}, j AS (SELECT order_id IN (SELECT order_id FROM order_issues) AS t FROM cur)
SELECT count(*) AS orders, count_if(t) AS orders_with_issue, {q.pct('count_if(t)', 'count(*)')} AS issue_rate_pct FROM j
"""


def refund_mix(refunds: DataFrame) -> DataFrame:
    """Refund count and exact amount per refund type, plus a total row with a null type."""
    return (
        refunds.rollup("refund_type")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            F.sum("refund_amount").cast("decimal(20,2)").alias("refund_amount"),
        )
        .orderBy(F.asc_nulls_last("refund_type"))
    )


REFUND_MIX_SQL = """
SELECT refund_type, count(*) AS refunds, sum(refund_amount)::DECIMAL(20,2) AS refund_amount
FROM refunds GROUP BY ROLLUP (refund_type)
"""


def lateness_root_cause(orders: DataFrame, ratings: DataFrame, firsts: DataFrame) -> DataFrame:
    """Lateness against ratings and against 90-day repeat.

    Ratings are split by each rated delivered order's lateness; repeat by the
    lateness of the user's first delivered order (no cutoff).  Orders without a
    delivery time drop out, and only groups present on both sides are kept.
    """
    rated = (
        orders.where(delivered())
        .select("order_id", is_late().alias("is_late"))
        .join(order_ratings(ratings), "order_id")
        .where(F.col("is_late").isNotNull())
        .groupBy("is_late")
        .agg(
            F.count(F.lit(1)).alias("rated_orders"),
            round2(F.avg("order_rating")).alias("average_rating"),
        )
    )
    repeat = (
        firsts.where(F.col("first_is_late").isNotNull())
        .groupBy(F.col("first_is_late").alias("is_late"))
        .agg(
            pct(F.count_if(repeated_within("first_at", "next_at", 90)), F.count(F.lit(1))).alias(
                "repeat_90d_rate_pct"
            ),
            F.count(F.lit(1)).alias("first_order_users"),
        )
    )
    return (
        rated.join(repeat, "is_late")
        .select(
            _late_group(F.col("is_late")).alias("delivery_group"),
            "rated_orders",
            "average_rating",
            "repeat_90d_rate_pct",
            "first_order_users",
        )
        .orderBy("delivery_group")
    )


LATENESS_ROOT_CAUSE_SQL = f"""
WITH {q.CUR}, {_ORDER_RATINGS}, {q.FIRSTS},
a AS (SELECT actual_delivery_timestamp > promised_delivery_timestamp AS l, count(*) AS rated_orders,
             {q.r2('avg(r)')} AS average_rating
      FROM cur JOIN orat USING (order_id) WHERE {q.DELIVERED} AND actual_delivery_timestamp IS NOT NULL GROUP BY 1),
b AS (SELECT first_is_late AS l, {q.pct(f"count_if({q.repeated(90)})", 'count(*)')} AS repeat_90d_rate_pct,
             count(*) AS first_order_users FROM firsts WHERE first_is_late IS NOT NULL GROUP BY 1)
SELECT CASE WHEN l THEN 'LATE' ELSE 'ON_TIME_OR_EARLY' END AS delivery_group, rated_orders, average_rating,
       repeat_90d_rate_pct, first_order_users
FROM a JOIN b USING (l)
"""

def rating_by_lateness_degree(
    orders: DataFrame, ratings: DataFrame, firsts: DataFrame
) -> DataFrame:
    """Mean rating and 90-day repeat by how many minutes late delivered orders were.

    Lateness is minute boundaries crossed from promise to delivery.  Repeat is
    measured on orders that were their user's first delivered order.
    """
    # An order without a promise time falls in the last band.
    band = F.coalesce(lateness_band(), F.lit(LATENESS_BANDS[-1]))
    f = firsts.select(
        F.col("first_order_id").alias("order_id"),
        F.lit(True).alias("_first"),
        repeated_within("first_at", "next_at", 90).alias("_kept"),
    )
    j = (
        orders.where(delivered() & F.col("actual_delivery_timestamp").isNotNull())
        .select("order_id", band.alias("lateness_band"))
        .join(order_ratings(ratings), "order_id", "left")
        .join(f, "order_id", "left")
    )
    first = F.coalesce("_first", F.lit(False))
    return (
        j.groupBy("lateness_band")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("order_rating").alias("rated_orders"),
            round2(F.avg("order_rating")).alias("average_rating"),
            F.count_if(first).alias("first_orders"),
            pct(F.count_if(first & F.col("_kept")), F.count_if(first)).alias("repeat_90d_rate_pct"),
        )
        .orderBy(lateness_band_order())
    )


_LATE_MIN = q.minutes_crossed("promised_delivery_timestamp", "actual_delivery_timestamp")

RATING_BY_LATENESS_DEGREE_SQL = f"""
WITH {q.CUR}, {_ORDER_RATINGS}, {q.FIRSTS},
j AS (SELECT CASE WHEN {_LATE_MIN} <= 0 THEN 'ON_TIME' WHEN {_LATE_MIN} <= 10 THEN 'LATE_1_10'
                  WHEN {_LATE_MIN} <= 20 THEN 'LATE_11_20' ELSE 'LATE_OVER_20' END AS lateness_band,
             orat.r, firsts.first_order_id IS NOT NULL AS is_first, {q.repeated(90)} AS kept
      FROM cur LEFT JOIN orat USING (order_id) LEFT JOIN firsts ON firsts.first_order_id = cur.order_id
      WHERE {q.DELIVERED} AND actual_delivery_timestamp IS NOT NULL)
SELECT lateness_band, count(*) AS orders, count(r) AS rated_orders, {q.r2('avg(r)')} AS average_rating,
       count_if(is_first) AS first_orders, {q.pct('count_if(is_first AND kept)', 'count_if(is_first)')} AS repeat_90d_rate_pct
FROM j GROUP BY 1
"""
