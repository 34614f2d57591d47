"""Retention and cohorts, anchored on each diner's first delivered order.

All operators read :func:`first_delivered_orders`: per user, the first delivered
order by (time, id) and the next strictly later delivered order.  A user is
retained at n days when that next order falls within n × 24 hours; an order at
the same instant as the first does not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import delivered, lateness_band, lateness_band_order, pct
from platewise.operators import derive
from platewise.operators import sqltext as q
from platewise.operators.marketplace import market_names
from platewise.operators.orders import repeated_within

DEFAULT_CUTOFF = "2025-10-01 00:00:00"


def first_to_second_conversion(orders: DataFrame) -> DataFrame:
    """One row: users with a delivered order, users with two or more, and the rate, from orders alone."""
    per_user = (
        orders.where(delivered() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("first_order_users"),
        F.count_if(F.col("n") >= 2).alias("repeat_users"),
    ).select(
        "first_order_users",
        "repeat_users",
        pct("repeat_users", "first_order_users").alias("first_to_second_rate_pct"),
    )


FIRST_TO_SECOND_CONVERSION_SQL = f"""
WITH {q.CUR},
u AS (SELECT user_id, count(*) AS n FROM cur WHERE {q.DELIVERED} AND user_id IS NOT NULL GROUP BY user_id)
SELECT count(*) AS first_order_users, count_if(n >= 2) AS repeat_users,
       {q.pct('count_if(n >= 2)', 'count(*)')} AS first_to_second_rate_pct FROM u
"""


def _cutoff(cutoff: str):
    return F.lit(cutoff).cast("timestamp_ntz")


def repeat_retention(firsts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Share of first-time diners ordering again within 30, 60 and 90 days,
    for first orders at or before ``cutoff``."""
    e = firsts.where(F.col("first_at") <= _cutoff(cutoff))
    n = F.count(F.lit(1))
    return e.agg(
        n.alias("eligible_first_order_users"),
        *[
            pct(F.count_if(repeated_within("first_at", "next_at", d)), n).alias(
                f"retention_{d}d_pct"
            )
            for d in (30, 60, 90)
        ],
    )


REPEAT_RETENTION_SQL = f"""
WITH {q.CUR}, {q.FIRSTS}
SELECT count(*) AS eligible_first_order_users,
       {q.pct(f"count_if({q.repeated(30)})", 'count(*)')} AS retention_30d_pct,
       {q.pct(f"count_if({q.repeated(60)})", 'count(*)')} AS retention_60d_pct,
       {q.pct(f"count_if({q.repeated(90)})", 'count(*)')} AS retention_90d_pct
FROM firsts WHERE first_at <= TIMESTAMP '{DEFAULT_CUTOFF}'
"""


def cohort_retention(
    firsts: DataFrame, cities: DataFrame, cutoff: str = DEFAULT_CUTOFF, minimum_users: int = 50
) -> DataFrame:
    """90-day repeat rate per market and month of the first delivered order, for
    cohorts of at least ``minimum_users``."""
    e = firsts.where(F.col("first_at") <= _cutoff(cutoff)).select(
        F.col("first_market_id").alias("market_id"),
        F.trunc(F.to_date("first_at"), "month").alias("cohort_month"),
        repeated_within("first_at", "next_at", 90).alias("_kept"),
    )
    return (
        e.join(market_names(cities), "market_id")
        .groupBy("country", "cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cohort_users"),
            pct(F.count_if("_kept"), F.count(F.lit(1))).alias("retention_90d_pct"),
        )
        .where(F.col("cohort_users") >= minimum_users)
        .orderBy("cohort_month", "country")
    )


COHORT_RETENTION_SQL = f"""
WITH {q.CUR}, {q.MARKETS}, {q.FIRSTS}
SELECT mk.country, date_trunc('month', first_at)::DATE AS cohort_month, count(*) AS cohort_users,
       {q.pct(f"count_if({q.repeated(90)})", 'count(*)')} AS retention_90d_pct
FROM firsts JOIN mk ON mk.market_id = firsts.first_market_id
WHERE first_at <= TIMESTAMP '{DEFAULT_CUTOFF}'
GROUP BY 1, 2 HAVING count(*) >= 50
"""


def short_horizon_retention(firsts: DataFrame, issues: DataFrame) -> DataFrame:
    """7- and 14-day repeat of first-time diners by their first experience:
    ISSUE (the first order has a ticket), else LATE, else GOOD."""
    ticketed = issues.select(F.col("order_id").alias("first_order_id")).distinct().withColumn(
        "_ticket", F.lit(True)
    )
    experience = (
        F.when(F.col("_ticket"), "ISSUE")
        .when(F.coalesce(F.col("first_is_late"), F.lit(False)), "LATE")
        .otherwise("GOOD")
    )
    n = F.count(F.lit(1))
    return (
        firsts.join(ticketed, "first_order_id", "left")
        .groupBy(experience.alias("first_experience"))
        .agg(
            n.alias("first_order_users"),
            pct(F.count_if(repeated_within("first_at", "next_at", 7)), n).alias("retention_7d_pct"),
            pct(F.count_if(repeated_within("first_at", "next_at", 14)), n).alias(
                "retention_14d_pct"
            ),
        )
        .orderBy("first_experience")
    )


SHORT_HORIZON_RETENTION_SQL = f"""
WITH {q.CUR}, {q.FIRSTS},
g AS (SELECT CASE WHEN first_order_id IN (SELECT order_id FROM order_issues) THEN 'ISSUE'
                  WHEN coalesce(first_is_late, false) THEN 'LATE' ELSE 'GOOD' END AS first_experience, *
      FROM firsts)
SELECT first_experience, count(*) AS first_order_users,
       {q.pct(f"count_if({q.repeated(7)})", 'count(*)')} AS retention_7d_pct,
       {q.pct(f"count_if({q.repeated(14)})", 'count(*)')} AS retention_14d_pct
FROM g GROUP BY 1
"""


def retention_by_lateness_degree(firsts: DataFrame, orders: DataFrame) -> DataFrame:
    """7- and 14-day repeat of first-time diners by how late their first delivered
    order was (bands of minutes past the promise), to size what each extra late
    minute costs in repeat business.  A first order without a delivery or promise
    time forms a null band.

    The first orders are one row per user; they meet the current orders on
    ``order_id`` to read the two timestamps, then aggregate into a few bands.
    """
    times = orders.select(
        F.col("order_id").alias("first_order_id"),
        lateness_band().alias("lateness_band"),
    )
    n = F.count(F.lit(1))
    return (
        firsts.join(times, "first_order_id", "left")
        .groupBy("lateness_band")
        .agg(
            n.alias("first_order_users"),
            pct(F.count_if(repeated_within("first_at", "next_at", 7)), n).alias("retention_7d_pct"),
            pct(F.count_if(repeated_within("first_at", "next_at", 14)), n).alias("retention_14d_pct"),
        )
        .orderBy(F.asc_nulls_last(lateness_band_order()))
    )


_BAND = (
    "CASE WHEN {m} <= 0 THEN 'ON_TIME' WHEN {m} <= 10 THEN 'LATE_1_10' "
    "WHEN {m} <= 20 THEN 'LATE_11_20' WHEN {m} IS NOT NULL THEN 'LATE_OVER_20' END"
).format(m=q.minutes_crossed("o.promised_delivery_timestamp", "o.actual_delivery_timestamp"))

RETENTION_BY_LATENESS_DEGREE_SQL = f"""
WITH {q.CUR}, {q.FIRSTS},
g AS (SELECT {_BAND} AS lateness_band, firsts.*
      FROM firsts LEFT JOIN cur o ON o.order_id = firsts.first_order_id)
SELECT lateness_band, count(*) AS first_order_users,
       {q.pct(f"count_if({q.repeated(7)})", 'count(*)')} AS retention_7d_pct,
       {q.pct(f"count_if({q.repeated(14)})", 'count(*)')} AS retention_14d_pct
FROM g GROUP BY 1
"""


def cohort_lifetime_value(orders: DataFrame, financials: DataFrame) -> DataFrame:
    """Activity, orders and cumulative margin per diner of each market's monthly cohorts.

    A diner joins the cohort of their first delivered order, by time and id. Every cohort has
    a row for each month up to the last one with any delivered order, idle months included.
    Orders are summed per diner and month before they meet the diner's cohort.
    """
    month = F.trunc(F.to_date("order_timestamp"), "month")
    done = orders.where(delivered() & F.col("user_id").isNotNull()).join(
        financials.select("order_id", "contribution_margin"), "order_id", "left"
    )
    monthly = done.groupBy("user_id", month.alias("month")).agg(
        F.min(F.struct("order_timestamp", "order_id", "market_id")).alias("first"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("contribution_margin").alias("margin"),
    )
    # A diner has at most one row a month, so this window is small for every diner.
    first = F.min("first").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since_first")
    active = (
        monthly.withColumn("joined", first)
        .select("*", F.col("joined.market_id").alias("market_id"),
                F.trunc(F.to_date("joined.order_timestamp"), "month").alias("cohort_month"))
        .groupBy("market_id", "cohort_month", since)
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("orders").alias("orders"), F.sum("margin").alias("margin"))
    )
    last = orders.where(delivered()).agg(F.max(month)).scalar()
    start = active.where("months_since_first = 0").select("market_id", "cohort_month", F.col("active_users").alias("cohort_users"))
    months = F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))
    grid = start.select("*", F.explode(months).alias("months_since_first"))
    whole = grid.join(active, ["market_id", "cohort_month", "months_since_first"], "left")
    margin = F.coalesce("margin", F.lit(0)).cast("decimal(18,2)")
    so_far = F.sum(margin).over(Window.partitionBy("market_id", "cohort_month").orderBy("months_since_first"))
    return whole.select(
        "market_id", "cohort_month", "months_since_first", "cohort_users",
        F.coalesce("active_users", F.lit(0)).alias("active_users"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        margin.alias("margin"),
        (so_far.cast("double") / F.col("cohort_users")).alias("cumulative_margin_per_user"),
    )


COHORT_LIFETIME_VALUE_SQL = f"""
WITH {q.CUR}, {derive.REDEMPTIONS}, {derive.FINANCIALS},
d AS (SELECT user_id, order_id, market_id, order_timestamp AS ts, date_trunc('month', order_timestamp)::DATE AS m,
             contribution_margin AS margin FROM cur LEFT JOIN fin USING (order_id) WHERE {q.DELIVERED} AND user_id IS NOT NULL),
c AS (SELECT user_id, market_id AS mk, m AS cm FROM d QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, order_id) = 1),
n AS (SELECT mk, cm, count(*) AS cohort_users FROM c GROUP BY mk, cm),
a AS (SELECT mk, cm, date_diff('month', cm, m) AS k, count(DISTINCT user_id) AS u, count(*) AS o, sum(margin) AS s
      FROM d JOIN c USING (user_id) GROUP BY 1, 2, 3),
g AS (SELECT mk, cm, cohort_users, unnest(range(0, date_diff('month', cm, (SELECT max(order_timestamp)::DATE FROM cur WHERE {q.DELIVERED})) + 1)) AS k FROM n)
SELECT mk AS market_id, cm AS cohort_month, k::INT AS months_since_first, cohort_users, coalesce(u, 0) AS active_users,
       coalesce(o, 0) AS orders, coalesce(s, 0)::DECIMAL(18,2) AS margin,
       sum(coalesce(s, 0)) OVER (PARTITION BY mk, cm ORDER BY k)::DOUBLE / cohort_users AS cumulative_margin_per_user
FROM g LEFT JOIN a USING (mk, cm, k)
"""
