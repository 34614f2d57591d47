"""Delivery operations: timeliness, peak load, milestone coverage, stage times, courier
load, event arrival lag, percentile dashboards and lifecycle checks of the event log.

Event types match exactly.  Redelivered copies of an event never change a
minimum or a distinct count, and events of orders missing from the order feed
are ignored by joining to current orders on order_id (both sides partitioned by
order_id, so the join needs no further exchange of the orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.contracts import DELIVERED_LIFECYCLE
from platewise.functions import (
    cancelled,
    delivered,
    demand_window,
    elapsed_minutes,
    is_late,
    minutes_crossed,
    pct,
    round2,
)
from platewise.operators import sqltext as q
from platewise.operators.orders import order_milestones


def _int_mean(c):
    return round2(F.try_divide(F.sum(c).cast("double"), F.count(c)))


def _timeliness_aggs() -> list:
    duration = minutes_crossed("order_timestamp", "actual_delivery_timestamp")
    eta = minutes_crossed("promised_delivery_timestamp", "actual_delivery_timestamp")
    late = F.col("actual_delivery_timestamp") > F.col("promised_delivery_timestamp")
    return [
        F.count(F.lit(1)).alias("delivered_orders"),
        _int_mean(duration).alias("average_delivery_minutes"),
        _int_mean(eta).alias("average_eta_error_minutes"),
        pct(F.count_if(late), F.count(F.lit(1))).alias("late_rate_pct"),
        F.median(duration).cast("double").alias("median_delivery_minutes"),
    ]


def delivery_timeliness(orders: DataFrame) -> DataFrame:
    """One row over delivered orders: count, mean and median delivery minutes, mean
    signed ETA error and late rate.  Orders without a delivery time count only in
    the totals."""
    return (
        orders.where(delivered())
        .agg(*_timeliness_aggs())
        .select(
            "delivered_orders",
            "average_delivery_minutes",
            "median_delivery_minutes",
            "average_eta_error_minutes",
            "late_rate_pct",
        )
    )


_DUR = q.minutes_crossed("order_timestamp", "actual_delivery_timestamp")
_ETA = q.minutes_crossed("promised_delivery_timestamp", "actual_delivery_timestamp")

DELIVERY_TIMELINESS_SQL = f"""
WITH {q.CUR}
SELECT count(*) AS delivered_orders, {q.mean2(_DUR)} AS average_delivery_minutes,
       median({_DUR})::DOUBLE AS median_delivery_minutes, {q.mean2(_ETA)} AS average_eta_error_minutes,
       {q.pct('count_if(actual_delivery_timestamp > promised_delivery_timestamp)', 'count(*)')} AS late_rate_pct
FROM cur WHERE {q.DELIVERED}
"""


def peak_comparison(orders: DataFrame) -> DataFrame:
    """Delivery time, ETA error and late rate in peak (11–14, 18–21) against other hours."""
    return (
        orders.where(delivered())
        .groupBy(demand_window().alias("demand_window"))
        .agg(*_timeliness_aggs())
        .select(
            "demand_window",
            "delivered_orders",
            "average_delivery_minutes",
            "average_eta_error_minutes",
            "late_rate_pct",
        )
        .orderBy("demand_window")
    )


_PEAK = (
    "CASE WHEN hour(order_timestamp) BETWEEN 11 AND 14 OR hour(order_timestamp) BETWEEN 18 AND 21 "
    "THEN 'PEAK' ELSE 'NON_PEAK' END"
)

PEAK_COMPARISON_SQL = f"""
WITH {q.CUR}
SELECT {_PEAK} AS demand_window, count(*) AS delivered_orders, {q.mean2(_DUR)} AS average_delivery_minutes,
       {q.mean2(_ETA)} AS average_eta_error_minutes,
       {q.pct('count_if(actual_delivery_timestamp > promised_delivery_timestamp)', 'count(*)')} AS late_rate_pct
FROM cur WHERE {q.DELIVERED} GROUP BY 1
"""

KEY_MILESTONES = ("PARTNER_ASSIGNED", "ORDER_PICKED_UP", "ORDER_DELIVERED", "ORDER_CANCELLED")


def milestone_coverage(events: DataFrame, orders: DataFrame) -> DataFrame:
    """For four key milestones: orders with the event and their share of all orders.

    Always four rows; a milestone no order reached shows 0.  The per-milestone
    counts and the order total are aggregated separately, folded into one row by
    a global aggregate over those few rows, and spread back to one row per
    milestone, so the whole report is one lazy plan with no join.
    """
    known = orders.select("order_id")
    hits = (
        events.where(F.col("event_type").isin(list(KEY_MILESTONES)))
        .select("order_id", "event_type")
        .join(known, "order_id", "left_semi")
        .groupBy("event_type")
        .agg(F.count_distinct("order_id").alias("n"))
        .select("event_type", "n", F.lit(None).cast("bigint").alias("_total"))
    )
    total = known.agg(F.count(F.lit(1)).alias("_total")).select(
        F.lit(None).cast("string").alias("event_type"), F.lit(None).cast("bigint").alias("n"), "_total"
    )
    wide = hits.unionByName(total).agg(
        *[
            F.coalesce(F.max(F.when(F.col("event_type") == t, F.col("n"))), F.lit(0)).cast("bigint").alias(f"_n{i}")
            for i, t in enumerate(KEY_MILESTONES)
        ],
        F.max("_total").alias("_t"),
    )
    per_milestone = F.inline(
        F.array(
            *[
                F.struct(F.lit(t).alias("event_type"), F.col(f"_n{i}").alias("orders_with_event"))
                for i, t in enumerate(KEY_MILESTONES)
            ]
        )
    )
    return wide.select(per_milestone, "_t").select(
        "event_type", "orders_with_event", pct("orders_with_event", "_t").alias("coverage_pct")
    )


MILESTONE_COVERAGE_SQL = f"""
WITH {q.CUR},
n AS (SELECT unnest(['PARTNER_ASSIGNED', 'ORDER_PICKED_UP', 'ORDER_DELIVERED', 'ORDER_CANCELLED']) AS event_type),
c AS (SELECT event_type, count(DISTINCT order_id) AS k FROM delivery_events
      WHERE order_id IN (SELECT order_id FROM cur) GROUP BY event_type)
SELECT n.event_type, coalesce(c.k, 0) AS orders_with_event,
       {q.pct('coalesce(c.k, 0)', '(SELECT count(*) FROM cur)')} AS coverage_pct
FROM n LEFT JOIN c USING (event_type)
"""


def lifecycle_stage_times(events: DataFrame, orders: DataFrame) -> DataFrame:
    """For delivered orders with all five milestones: mean preparation (accepted →
    picked up), courier assignment (requested → assigned) and travel (picked up →
    delivered) minutes.  The stages overlap, so they need not add up."""
    ms = order_milestones(events)
    j = (
        orders.where(delivered())
        .select("order_id")
        .join(ms, "order_id")
        .where(
            F.col("accepted_at").isNotNull()
            & F.col("requested_at").isNotNull()
            & F.col("assigned_at").isNotNull()
            & F.col("picked_up_at").isNotNull()
            & F.col("delivered_at").isNotNull()
        )
    )
    return j.agg(
        F.count(F.lit(1)).alias("complete_delivered_orders"),
        _int_mean(minutes_crossed("accepted_at", "picked_up_at")).alias("average_prep_minutes"),
        _int_mean(minutes_crossed("requested_at", "assigned_at")).alias(
            "average_assignment_minutes"
        ),
        _int_mean(minutes_crossed("picked_up_at", "delivered_at")).alias("average_travel_minutes"),
    )


_MILESTONES_SQL = (
    "ms AS (SELECT order_id, "
    "min(event_timestamp) FILTER (WHERE event_type = 'RESTAURANT_ACCEPTED') AS a, "
    "min(event_timestamp) FILTER (WHERE event_type = 'PARTNER_REQUESTED') AS rq, "
    "min(event_timestamp) FILTER (WHERE event_type = 'PARTNER_ASSIGNED') AS asg, "
    "min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS p, "
    "min(event_timestamp) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS dl "
    "FROM delivery_events GROUP BY order_id)"
)

LIFECYCLE_STAGE_TIMES_SQL = f"""
WITH {q.CUR}, {_MILESTONES_SQL},
j AS (SELECT ms.* FROM cur JOIN ms USING (order_id)
      WHERE {q.DELIVERED} AND a IS NOT NULL AND rq IS NOT NULL AND asg IS NOT NULL AND p IS NOT NULL AND dl IS NOT NULL)
SELECT count(*) AS complete_delivered_orders, {q.mean2(q.minutes_crossed('a', 'p'))} AS average_prep_minutes,
       {q.mean2(q.minutes_crossed('rq', 'asg'))} AS average_assignment_minutes,
       {q.mean2(q.minutes_crossed('p', 'dl'))} AS average_travel_minutes
FROM j
"""


def bottleneck_root_cause(events: DataFrame, orders: DataFrame) -> DataFrame:
    """The stage-time summary as a root-cause view, with the preparation column named
    ``average_preparation_minutes``."""
    return lifecycle_stage_times(events, orders).withColumnRenamed(
        "average_prep_minutes", "average_preparation_minutes"
    )


def courier_hourly_load(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per courier and hour: distinct orders picked up and delivered.

    The (courier, hour, type, order) tuples are made distinct first and then
    counted with map-side partial aggregation, so a pooled account holding a
    large share of events is split across many tasks rather than one.
    """
    kinds = ("ORDER_PICKED_UP", "ORDER_DELIVERED")
    x = (
        events.where(F.col("partner_id").isNotNull() & F.col("event_type").isin(list(kinds)))
        .join(orders.select("order_id"), "order_id", "left_semi")
        .select(
            "partner_id",
            F.date_trunc("hour", "event_timestamp").cast("timestamp_ntz").alias("hour"),
            "event_type",
            "order_id",
        )
        .distinct()
    )
    return x.groupBy("partner_id", "hour").agg(
        F.count_if(F.col("event_type") == kinds[0]).alias("picked_up_orders"),
        F.count_if(F.col("event_type") == kinds[1]).alias("delivered_orders"),
    )


COURIER_HOURLY_LOAD_SQL = f"""
WITH {q.CUR}
SELECT partner_id, date_trunc('hour', event_timestamp) AS hour,
       count(DISTINCT order_id) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS picked_up_orders,
       count(DISTINCT order_id) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS delivered_orders
FROM delivery_events
WHERE partner_id IS NOT NULL AND event_type IN ('ORDER_PICKED_UP', 'ORDER_DELIVERED')
  AND order_id IN (SELECT order_id FROM cur)
GROUP BY 1, 2
"""

def courier_daily_utilisation(events: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Per courier and day: orders delivered, busy minutes (from the courier's first
    pick-up of each of those orders to its first delivery of it, minute boundaries),
    the first and last event the courier logged that day, the span between them and
    the busy share of that span — fleet capacity by city, pooled account included.

    Only events that name a courier and belong to a known order count; the day of
    a trip is the day of its delivery.  Trips are first reduced per (courier,
    order), so a pooled account's events spread over many tasks; both per-day
    results are aggregated before they meet, and the courier's city (the lowest
    city id listed for it) is attached last.
    """
    e = (
        events.where(F.col("partner_id").isNotNull())
        .join(orders.select("order_id"), "order_id", "left_semi")
        .select("partner_id", "order_id", "event_type", "event_timestamp")
    )
    trips = (
        e.where(F.col("event_type").isin("ORDER_PICKED_UP", "ORDER_DELIVERED"))
        .groupBy("partner_id", "order_id")
        .agg(
            F.min(F.when(F.col("event_type") == "ORDER_PICKED_UP", F.col("event_timestamp"))).alias("_picked"),
            F.min(F.when(F.col("event_type") == "ORDER_DELIVERED", F.col("event_timestamp"))).alias("_delivered"),
        )
        .where(F.col("_delivered").isNotNull())
    )
    busy = F.when(F.col("_picked") <= F.col("_delivered"), minutes_crossed("_picked", "_delivered"))
    work = trips.groupBy("partner_id", F.to_date("_delivered").alias("day")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.coalesce(F.sum(busy), F.lit(0)).cast("bigint").alias("busy_minutes"),
    )
    span = e.where(F.col("event_timestamp").isNotNull()).groupBy(
        "partner_id", F.to_date("event_timestamp").alias("day")
    ).agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    home = couriers.groupBy("partner_id").agg(F.min("city_id").alias("city_id"))
    span_minutes = minutes_crossed("first_event_at", "last_event_at")
    return (
        span.join(work, ["partner_id", "day"], "left")
        .join(home, "partner_id", "left")
        .select(
            "partner_id",
            "city_id",
            "day",
            F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
            F.coalesce("busy_minutes", F.lit(0)).cast("bigint").alias("busy_minutes"),
            "first_event_at",
            "last_event_at",
            span_minutes.alias("span_minutes"),
            pct(F.coalesce("busy_minutes", F.lit(0)), span_minutes).alias("utilisation_pct"),
        )
    )


COURIER_DAILY_UTILISATION_SQL = f"""
WITH {q.CUR},
e AS (SELECT partner_id, order_id, event_type, event_timestamp FROM delivery_events
      WHERE partner_id IS NOT NULL AND order_id IN (SELECT order_id FROM cur)),
t AS (SELECT partner_id, order_id,
             min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS p,
             min(event_timestamp) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS d
      FROM e WHERE event_type IN ('ORDER_PICKED_UP', 'ORDER_DELIVERED') GROUP BY 1, 2),
w AS (SELECT partner_id, d::DATE AS day, count(*) AS n,
             coalesce(sum(CASE WHEN p <= d THEN {q.minutes_crossed('p', 'd')} END), 0) AS busy
      FROM t WHERE d IS NOT NULL GROUP BY 1, 2),
s AS (SELECT partner_id, event_timestamp::DATE AS day, min(event_timestamp) AS f, max(event_timestamp) AS l
      FROM e WHERE event_timestamp IS NOT NULL GROUP BY 1, 2),
h AS (SELECT partner_id, min(city_id) AS city_id FROM couriers GROUP BY 1)
SELECT s.partner_id, h.city_id, s.day, coalesce(w.n, 0)::BIGINT AS delivered_orders,
       coalesce(w.busy, 0)::BIGINT AS busy_minutes, f AS first_event_at, l AS last_event_at,
       {q.minutes_crossed('f', 'l')} AS span_minutes,
       {q.pct('coalesce(w.busy, 0)', q.minutes_crossed('f', 'l'))} AS utilisation_pct
FROM s LEFT JOIN w USING (partner_id, day) LEFT JOIN h USING (partner_id)
"""


LAG_BANDS = ("UNDER_1_MIN", "UNDER_10_MIN", "UNDER_1_HOUR", "LATER")


def event_arrival_lag(events: DataFrame) -> DataFrame:
    """How late events reach the platform: per event type and lag band, first arrivals
    and how many of them were redelivered."""
    first = events.groupBy("event_id").agg(
        F.min(F.struct("received_at", "event_type", "event_timestamp")).alias("e"),
        F.count(F.lit(1)).alias("copies"),
    )
    lag = F.timestamp_diff("MICROSECOND", "e.event_timestamp", "e.received_at")
    band = (
        F.when(lag < 60_000_000, LAG_BANDS[0])
        .when(lag < 600_000_000, LAG_BANDS[1])
        .when(lag < 3_600_000_000, LAG_BANDS[2])
        .otherwise(LAG_BANDS[3])
    )
    return first.groupBy(F.col("e.event_type").alias("event_type"), band.alias("lag_band")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("copies") > 1).alias("redelivered")
    )


EVENT_ARRIVAL_LAG_SQL = """
WITH f AS (SELECT event_id, arg_min(event_type, received_at) AS event_type,
                  date_diff('microsecond', arg_min(event_timestamp, received_at), min(received_at)) AS lag,
                  count(*) AS copies
           FROM delivery_events GROUP BY event_id)
SELECT event_type, CASE WHEN lag < 60000000 THEN 'UNDER_1_MIN' WHEN lag < 600000000 THEN 'UNDER_10_MIN'
                        WHEN lag < 3600000000 THEN 'UNDER_1_HOUR' ELSE 'LATER' END AS lag_band,
       count(*) AS events, count_if(copies > 1) AS redelivered
FROM f GROUP BY 1, 2
"""


def approx_delivery_percentiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact delivered-order count and approximate p50, p90 and p99 of elapsed
    delivery minutes.  Uses mergeable quantile sketches with rank error 1/``accuracy``,
    so memory per city stays fixed however many orders it has."""
    m = elapsed_minutes("order_timestamp", "actual_delivery_timestamp")
    q3 = F.percentile_approx(m, [0.5, 0.9, 0.99], accuracy)
    return (
        orders.where(delivered() & F.col("actual_delivery_timestamp").isNotNull())
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("orders"), q3.alias("_q"))
        .select(
            "city_id",
            "orders",
            F.col("_q")[0].alias("p50_minutes"),
            F.col("_q")[1].alias("p90_minutes"),
            F.col("_q")[2].alias("p99_minutes"),
        )
    )


def event_sequence_check(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose event log breaks the delivery lifecycle, with one flag per rule.

    Events are taken once per event_id and ordered by (time, id).  The log is dealt out by
    order once; copies, steps and orders all meet within that.  Rules:
    ``no_events``; ``first_not_placed`` (the first event is not ORDER_PLACED);
    ``wrong_terminal`` (the last event's type or time does not match a
    delivered or cancelled status); ``broken_sequence`` (a delivered order does
    not have exactly the eight lifecycle steps in order); ``cancelled_with_delivery``;
    ``event_before_placement``; ``wrong_partner`` (one of a delivered order's last
    four steps names another courier than the order).  Steps are numbered with a
    window partitioned by order, so no order's events are ever collected into an
    array and the check stays linear in the log.
    """
    lifecycle = F.array(*[F.lit(t) for t in DELIVERED_LIFECYCLE])
    tail = list(DELIVERED_LIFECYCLE[4:])
    o = orders.select(
        "order_id",
        "order_status",
        "delivery_partner_id",
        "order_timestamp",
        "actual_delivery_timestamp",
        "cancelled_at",
    )
    copy = F.struct("received_at", "partner_id", "event_type", "event_timestamp")
    ev = events.repartition("order_id").groupBy("order_id", "event_id").agg(F.min(copy).alias("e"))
    ev = ev.select("order_id", "event_id", "e.*").join(o, "order_id")
    step = Window.partitionBy("order_id").orderBy("event_timestamp", "event_id")
    ev = ev.withColumn("_step", F.row_number().over(step))
    per_order = ev.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.struct("event_timestamp", "event_id", "event_type")).alias("_first"),
        F.max(F.struct("event_timestamp", "event_id", "event_type")).alias("_last"),
        F.count_if(
            F.coalesce(F.array_position(lifecycle, F.col("event_type")) != F.col("_step"), F.lit(True))
        ).alias("_misplaced"),
        F.count_if(F.col("event_type") == "ORDER_DELIVERED").alias("_delivery_events"),
        F.count_if(F.col("event_timestamp") < F.col("order_timestamp")).alias("_early"),
        F.count_if(
            F.col("event_type").isin(tail)
            & ~F.col("partner_id").eqNullSafe(F.col("delivery_partner_id"))
        ).alias("_foreign"),
    )
    j = o.join(per_order, "order_id", "left")
    is_d, is_c = delivered(), cancelled()
    has = F.col("events").isNotNull()
    last_type, last_at = F.col("_last.event_type"), F.col("_last.event_timestamp")
    flags = {
        "no_events": ~has,
        "first_not_placed": has & (F.col("_first.event_type") != "ORDER_PLACED"),
        "wrong_terminal": has
        & (
            (is_d & ((last_type != "ORDER_DELIVERED") | ~last_at.eqNullSafe(F.col("actual_delivery_timestamp"))))
            | (is_c & ((last_type != "ORDER_CANCELLED") | ~last_at.eqNullSafe(F.col("cancelled_at"))))
        ),
        "broken_sequence": has & is_d & ((F.col("events") != 8) | (F.col("_misplaced") > 0)),
        "cancelled_with_delivery": has & is_c & (F.col("_delivery_events") > 0),
        "event_before_placement": has & (F.col("_early") > 0),
        "wrong_partner": has & is_d & (F.col("_foreign") > 0),
    }
    out = j.select(
        "order_id",
        "order_status",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        *[F.coalesce(c, F.lit(False)).alias(name) for name, c in flags.items()],
    )
    any_flag = None
    for name in flags:
        any_flag = F.col(name) if any_flag is None else any_flag | F.col(name)
    return out.where(any_flag)


# The stage-time summary under its root-cause column names.
BOTTLENECK_ROOT_CAUSE_SQL = LIFECYCLE_STAGE_TIMES_SQL.replace(
    "AS average_prep_minutes", "AS average_preparation_minutes"
)


#: Stages of a delivery in order, each from one milestone to the next.
LATE_STAGES = {
    "ACCEPTANCE": ("placed_at", "accepted_at"),
    "PREPARATION": ("accepted_at", "picked_up_at"),
    "TRAVEL": ("picked_up_at", "delivered_at"),
}


def late_stage_attribution(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Late orders per city by the stage that overran most against the city's on-time orders.

    Stage times are kept in microseconds, so sums are exact and ties go to the earlier stage.
    Only fully tracked delivered orders count; cities without on-time ones have no norm and
    are left out.
    """
    milestones = {"placed_at": "ORDER_PLACED", "accepted_at": "RESTAURANT_ACCEPTED",
                  "picked_up_at": "ORDER_PICKED_UP", "delivered_at": "ORDER_DELIVERED"}
    times = order_milestones(events, milestones).dropna()
    spans = [F.timestamp_diff("MICROSECOND", a, b).alias(stage) for stage, (a, b) in LATE_STAGES.items()]
    timed = orders.where(delivered() & F.col("actual_delivery_timestamp").isNotNull()).join(times, "order_id")
    timed = timed.select("city_id", is_late().alias("late"), *spans)
    norms = timed.where(~F.col("late")).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(stage).alias(f"{stage}_sum") for stage in LATE_STAGES)
    )
    # Comparing n * time - sum compares the overruns without rounding.
    overrun = lambda stage: F.col(stage).cast("decimal(19,0)") * F.col("n") - F.col(f"{stage}_sum")
    ranked = [
        F.struct(overrun(stage).alias("scaled"), F.lit(-i).alias("place"), F.lit(stage).alias("stage"))
        for i, stage in enumerate(LATE_STAGES)
    ]
    blamed = timed.where("late").join(norms, "city_id").select("city_id", "n", F.greatest(*ranked).alias("most"))
    counted = blamed.groupBy("city_id", "most.stage", "n").agg(
        F.count(F.lit(1)).alias("late_orders"), F.sum("most.scaled").cast("double").alias("scaled")
    )
    city = Window.partitionBy("city_id")
    return counted.select(
        "city_id",
        "stage",
        "late_orders",
        (100.0 * F.col("late_orders") / F.sum("late_orders").over(city)).alias("late_share_pct"),
        (F.col("scaled") / F.col("n") / 60_000_000 / F.col("late_orders")).alias("average_overrun_minutes"),
    )


_SPANS = ", ".join(f"{q.elapsed_minutes(a, b)} AS {stage}" for stage, (a, b) in LATE_STAGES.items())

LATE_STAGE_ATTRIBUTION_SQL = f"""
WITH {q.CUR},
e AS (SELECT order_id, min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PLACED') AS placed_at,
             min(event_timestamp) FILTER (WHERE event_type = 'RESTAURANT_ACCEPTED') AS accepted_at,
             min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS picked_up_at,
             min(event_timestamp) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS delivered_at
      FROM delivery_events GROUP BY order_id),
t AS (SELECT city_id, actual_delivery_timestamp > promised_delivery_timestamp AS late, {_SPANS}
      FROM cur JOIN e USING (order_id)
      WHERE {q.DELIVERED} AND actual_delivery_timestamp IS NOT NULL AND placed_at IS NOT NULL AND accepted_at IS NOT NULL
        AND picked_up_at IS NOT NULL AND delivered_at IS NOT NULL),
n AS (SELECT city_id, avg(ACCEPTANCE) AS a, avg(PREPARATION) AS p, avg(TRAVEL) AS v FROM t WHERE NOT late GROUP BY city_id),
o AS (SELECT city_id, ACCEPTANCE - a AS a, PREPARATION - p AS p, TRAVEL - v AS v FROM t JOIN n USING (city_id) WHERE late),
b AS (SELECT city_id, greatest(a, p, v) AS overrun,
             CASE WHEN a >= p AND a >= v THEN 'ACCEPTANCE' WHEN p >= v THEN 'PREPARATION' ELSE 'TRAVEL' END AS stage FROM o)
SELECT city_id, stage, count(*) AS late_orders, 100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS late_share_pct,
       avg(overrun) AS average_overrun_minutes
FROM b GROUP BY city_id, stage
"""
