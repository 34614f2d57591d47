"""Text fragments for the reference SQL kept beside each operator.

Every operator that has an exactly stated result carries a SQL statement over the
raw exports (registered as views under their table names).  The statements are
run by an independent SQL engine in the tests and must agree with the Spark
operator row for row.  These fragments keep the rounding and ratio conventions
identical on both sides: ratios in doubles, ``round(x, 2)`` on the double, a
null ratio when the divisor is zero, and ``+ 0.0`` to normalise negative zero.
"""

from __future__ import annotations

from platewise.operators.orders import CURRENT_ORDERS_SQL

# Current orders as a named CTE.
CUR = f"cur AS ({CURRENT_ORDERS_SQL})"
# Market names as a named CTE.
MARKETS = "mk AS (SELECT market_id, min(country) AS country FROM cities GROUP BY market_id)"
# Status predicates, null status counted as neither.
DELIVERED = "coalesce(upper(trim(order_status)) = 'DELIVERED', false)"
CANCELLED = "coalesce(upper(trim(order_status)) = 'CANCELLED', false)"


def r2(x: str) -> str:
    return f"(round(({x})::DOUBLE, 2) + 0.0)"


def r3(x: str) -> str:
    return f"(round(({x})::DOUBLE, 3) + 0.0)"


def ratio(a: str, b: str) -> str:
    return f"(({a})::DOUBLE / nullif({b}, 0))"


def ratio2(a: str, b: str) -> str:
    return r2(ratio(a, b))


def pct(a: str, b: str) -> str:
    return f"(round(100.0::DOUBLE * ({a}) / nullif({b}, 0), 2) + 0.0)"


def mean(x: str) -> str:
    return f"(sum({x})::DOUBLE / nullif(count({x}), 0))"


def mean2(x: str) -> str:
    return r2(mean(x))


def minutes_crossed(a: str, b: str) -> str:
    return f"date_diff('minute', {a}, {b})"


def elapsed_minutes(a: str, b: str) -> str:
    return f"(date_diff('microsecond', {a}, {b})::DOUBLE / 60000000.0::DOUBLE)"


# Per user: first delivered order by (time, id), next strictly later delivered time,
# and the second order by (time, id).  Needs the ``cur`` CTE.
FIRSTS = (
    "dl AS (SELECT user_id, order_id, order_timestamp AS ts, market_id, "
    "actual_delivery_timestamp > promised_delivery_timestamp AS is_late "
    f"FROM cur WHERE {DELIVERED} AND user_id IS NOT NULL), "
    "fo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, order_id) AS rn "
    "FROM dl) WHERE rn <= 2), "
    "firsts AS (SELECT f.user_id, f.order_id AS first_order_id, f.ts AS first_at, "
    "f.market_id AS first_market_id, f.is_late AS first_is_late, "
    "(SELECT min(d.ts) FROM dl d WHERE d.user_id = f.user_id AND d.ts > f.ts) AS next_at, "
    "s.ts AS second_at "
    "FROM fo f LEFT JOIN fo s ON s.user_id = f.user_id AND s.rn = 2 WHERE f.rn = 1)"
)


def repeated(n: int) -> str:
    return f"coalesce(next_at <= first_at + INTERVAL {n} DAY, false)"
