"""Customer behaviour: activation, order frequency, channels, mobility and membership.

All operators start from one row per diner with its delivered-order count
(:func:`user_delivered_counts`), so every grouping is over diners, not orders.
Activated means at least one delivered order; repeat means at least two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import days_between, pct, ratio, round2
from platewise.operators import sqltext as q

FREQUENCY_BANDS = (
    "ZERO_ORDER",
    "ONE_ORDER",
    "LOW_FREQUENCY_2_3",
    "MEDIUM_FREQUENCY_4_9",
    "HIGH_FREQUENCY_10_PLUS",
)


def frequency_band(n: str = "delivered_orders"):
    c = F.col(n)
    return (
        F.when(c == 0, FREQUENCY_BANDS[0])
        .when(c == 1, FREQUENCY_BANDS[1])
        .when(c <= 3, FREQUENCY_BANDS[2])
        .when(c <= 9, FREQUENCY_BANDS[3])
        .otherwise(FREQUENCY_BANDS[4])
    )


def _band_order(col: str):
    return F.array_position(F.array(*[F.lit(b) for b in FREQUENCY_BANDS]), F.col(col))


def _funnel(counts: DataFrame, *keys) -> DataFrame:
    n = F.col("delivered_orders")
    return counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(n >= 1).alias("activated_users"),
        F.count_if(n >= 2).alias("repeat_users"),
        F.sum(n).cast("bigint").alias("delivered_orders"),
    )


def activation_funnel(counts: DataFrame) -> DataFrame:
    """One row: diners, activated and repeat diners, activation and first-to-second rates."""
    return _funnel(counts).select(
        "users",
        "activated_users",
        "repeat_users",
        pct("activated_users", "users").alias("activation_rate_pct"),
        pct("repeat_users", "activated_users").alias("first_to_second_rate_pct"),
    )


# Delivered-order count per diner as a named CTE; needs ``cur``.
USER_COUNTS = (
    "uc AS (SELECT d.*, coalesce(c.n, 0) AS delivered_orders FROM diners d LEFT JOIN "
    f"(SELECT user_id, count(*) AS n FROM cur WHERE {q.DELIVERED} AND user_id IS NOT NULL GROUP BY user_id) c "
    "USING (user_id))"
)

ACTIVATION_FUNNEL_SQL = f"""
WITH {q.CUR}, {USER_COUNTS},
f AS (SELECT count(*) AS users, count_if(delivered_orders >= 1) AS a, count_if(delivered_orders >= 2) AS r FROM uc)
SELECT users, a AS activated_users, r AS repeat_users, {q.pct('a', 'users')} AS activation_rate_pct,
       {q.pct('r', 'a')} AS first_to_second_rate_pct FROM f
"""


def frequency_bands(counts: DataFrame) -> DataFrame:
    """Diners in five delivered-order bands with their share and mean orders, in band order."""
    by_band = counts.groupBy(frequency_band().alias("frequency_segment")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("delivered_orders").alias("_orders"),
    )
    everyone = Window.partitionBy()
    return by_band.select(
        "frequency_segment",
        "users",
        pct("users", F.sum("users").over(everyone)).alias("user_share_pct"),
        round2(ratio("_orders", "users")).alias("average_delivered_orders"),
    ).orderBy(_band_order("frequency_segment"))


_BAND_SQL = (
    "CASE WHEN delivered_orders = 0 THEN 'ZERO_ORDER' WHEN delivered_orders = 1 THEN 'ONE_ORDER' "
    "WHEN delivered_orders <= 3 THEN 'LOW_FREQUENCY_2_3' WHEN delivered_orders <= 9 THEN 'MEDIUM_FREQUENCY_4_9' "
    "ELSE 'HIGH_FREQUENCY_10_PLUS' END"
)

FREQUENCY_BANDS_SQL = f"""
WITH {q.CUR}, {USER_COUNTS},
b AS (SELECT {_BAND_SQL} AS frequency_segment, count(*) AS users, sum(delivered_orders) AS o FROM uc GROUP BY 1)
SELECT frequency_segment, users, {q.pct('users', '(SELECT count(*) FROM uc)')} AS user_share_pct,
       {q.ratio2('o', 'users')} AS average_delivered_orders FROM b
"""


def channel_quality(counts: DataFrame) -> DataFrame:
    """Per acquisition channel: diners, activation, repeat, delivered orders and orders per diner."""
    return (
        _funnel(counts, "acquisition_channel")
        .select(
            "acquisition_channel",
            "users",
            "activated_users",
            "repeat_users",
            "delivered_orders",
            pct("activated_users", "users").alias("activation_rate_pct"),
            pct("repeat_users", "activated_users").alias("repeat_rate_pct"),
            round2(ratio("delivered_orders", "users")).alias("orders_per_user"),
        )
        .orderBy(F.desc("orders_per_user"), "acquisition_channel")
    )


CHANNEL_QUALITY_SQL = f"""
WITH {q.CUR}, {USER_COUNTS},
f AS (SELECT acquisition_channel, count(*) AS users, count_if(delivered_orders >= 1) AS a,
             count_if(delivered_orders >= 2) AS r, sum(delivered_orders)::BIGINT AS o FROM uc GROUP BY 1)
SELECT acquisition_channel, users, a AS activated_users, r AS repeat_users, o AS delivered_orders,
       {q.pct('a', 'users')} AS activation_rate_pct, {q.pct('r', 'a')} AS repeat_rate_pct,
       {q.ratio2('o', 'users')} AS orders_per_user FROM f
"""


def mobility_comparison(counts: DataFrame) -> DataFrame:
    """Activation, repeat and order depth of diners who use the sister ride service against the rest."""
    return (
        _funnel(counts, "is_mobility_user")
        .select(
            "is_mobility_user",
            "users",
            pct("activated_users", "users").alias("activation_rate_pct"),
            pct("repeat_users", "activated_users").alias("repeat_rate_pct"),
            round2(ratio("delivered_orders", "users")).alias("average_delivered_orders"),
        )
        .orderBy(F.asc_nulls_last("is_mobility_user"))
    )


MOBILITY_COMPARISON_SQL = f"""
WITH {q.CUR}, {USER_COUNTS},
f AS (SELECT is_mobility_user, count(*) AS users, count_if(delivered_orders >= 1) AS a,
             count_if(delivered_orders >= 2) AS r, sum(delivered_orders) AS o FROM uc GROUP BY 1)
SELECT is_mobility_user, users, {q.pct('a', 'users')} AS activation_rate_pct, {q.pct('r', 'a')} AS repeat_rate_pct,
       {q.ratio2('o', 'users')} AS average_delivered_orders FROM f
"""


def membership_comparison(counts: DataFrame) -> DataFrame:
    """Activation, repeat and order depth per membership status; non-members form NO_MEMBERSHIP."""
    return (
        _funnel(
            counts, F.coalesce("membership_status", F.lit("NO_MEMBERSHIP")).alias("membership_group")
        )
        .select(
            "membership_group",
            "users",
            "delivered_orders",
            pct("activated_users", "users").alias("activation_rate_pct"),
            pct("repeat_users", "activated_users").alias("repeat_rate_pct"),
            round2(ratio("delivered_orders", "users")).alias("average_delivered_orders"),
        )
        .orderBy(F.desc("average_delivered_orders"), "membership_group")
    )


MEMBERSHIP_COMPARISON_SQL = f"""
WITH {q.CUR}, {USER_COUNTS},
f AS (SELECT coalesce(membership_status, 'NO_MEMBERSHIP') AS membership_group, count(*) AS users,
             count_if(delivered_orders >= 1) AS a, count_if(delivered_orders >= 2) AS r,
             sum(delivered_orders)::BIGINT AS o FROM uc GROUP BY 1)
SELECT membership_group, users, o AS delivered_orders, {q.pct('a', 'users')} AS activation_rate_pct,
       {q.pct('r', 'a')} AS repeat_rate_pct, {q.ratio2('o', 'users')} AS average_delivered_orders FROM f
"""


def customer_segments(counts: DataFrame) -> DataFrame:
    """Frequency segments with their share of diners and their delivered orders."""
    by_band = counts.groupBy(frequency_band().alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("delivered_orders").cast("bigint").alias("delivered_orders"),
    )
    everyone = Window.partitionBy()
    return by_band.select(
        "customer_segment",
        "users",
        pct("users", F.sum("users").over(everyone)).alias("user_share_pct"),
        "delivered_orders",
        round2(ratio("delivered_orders", "users")).alias("orders_per_user"),
    ).orderBy(_band_order("customer_segment"))


CUSTOMER_SEGMENTS_SQL = f"""
WITH {q.CUR}, {USER_COUNTS},
b AS (SELECT {_BAND_SQL} AS customer_segment, count(*) AS users, sum(delivered_orders)::BIGINT AS o FROM uc GROUP BY 1)
SELECT customer_segment, users, {q.pct('users', '(SELECT count(*) FROM uc)')} AS user_share_pct,
       o AS delivered_orders, {q.ratio2('o', 'users')} AS orders_per_user FROM b
"""


def time_to_second_order(firsts: DataFrame) -> DataFrame:
    """Calendar days from each diner's first to second delivered order, summarised in one row.

    The second order is the next by (time, id), so two orders at the same
    instant give 0 days.
    """
    days = days_between("first_at", "second_at")
    s = firsts.where(F.col("second_at").isNotNull()).select(days.alias("days"))
    return s.agg(
        F.count(F.lit(1)).alias("users_with_second_order"),
        round2(F.try_divide(F.sum("days").cast("double"), F.count("days"))).alias(
            "average_days_to_second_order"
        ),
        F.median("days").cast("double").alias("median_days_to_second_order"),
        pct(F.count_if(F.col("days") <= 30), F.count(F.lit(1))).alias("repeat_within_30_days_pct"),
        pct(F.count_if(F.col("days") <= 90), F.count(F.lit(1))).alias("repeat_within_90_days_pct"),
    )


TIME_TO_SECOND_ORDER_SQL = f"""
WITH {q.CUR}, {q.FIRSTS},
s AS (SELECT date_diff('day', first_at::DATE, second_at::DATE) AS days FROM firsts WHERE second_at IS NOT NULL)
SELECT count(*) AS users_with_second_order, {q.mean2('days')} AS average_days_to_second_order,
       median(days)::DOUBLE AS median_days_to_second_order,
       {q.pct('count_if(days <= 30)', 'count(*)')} AS repeat_within_30_days_pct,
       {q.pct('count_if(days <= 90)', 'count(*)')} AS repeat_within_90_days_pct
FROM s
"""
