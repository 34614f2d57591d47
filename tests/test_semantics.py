"""Hand-computed cases for the rules that are easy to get subtly wrong."""

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from platewise.functions import minutes_crossed, round2
from platewise.operators import delivery, derive, restaurants, retention
from platewise.operators.customers import time_to_second_order
from platewise.operators.orders import current_orders, first_delivered_orders, restaurant_order_metrics
from tests.builders import T0, table

MIN = dt.timedelta(minutes=1)
DAY = dt.timedelta(days=1)


def test_current_orders_keep_latest_version_and_collapse_copies(spark):
    orders = table(spark, "food_orders", [
        dict(order_id=1, updated_at=T0, order_status="DELIVERED", discount_amount=Decimal("0.00")),
        dict(order_id=1, updated_at=T0 + DAY, order_status="CANCELLED"),
        dict(order_id=1, updated_at=T0 + DAY, order_status="CANCELLED"),
        dict(order_id=2, updated_at=T0, order_status=None),
    ])
    got = {r.order_id: r.order_status for r in current_orders(orders).collect()}
    assert got == {1: "CANCELLED", 2: None}


def test_minutes_count_boundaries_crossed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 10, 0, 59), dt.datetime(2025, 1, 1, 10, 1, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(minutes_crossed("a", "b")).first()[0] == 1


def test_round2_agrees_with_sql_rounding_of_doubles(spark):
    values = [1.005, 0.285, 2.675, -0.001, -2.675] + [k / 1000 - 50 for k in range(0, 100001, 37)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    con = duckdb.connect()
    want = [r[0] for r in con.execute(
        "SELECT round(x, 2) + 0.0 FROM (SELECT unnest(?::DOUBLE[]) AS x)", [values]).fetchall()]
    assert got == want
    assert got[:2] == [1.0, 0.28]


def _orders_for_user(spark, times, user=10):
    return table(spark, "food_orders", [
        dict(order_id=i + 1, user_id=user, order_timestamp=t, promised_delivery_timestamp=t + 30 * MIN,
             actual_delivery_timestamp=t + 20 * MIN)
        for i, t in enumerate(times)
    ])


def test_repeat_needs_a_strictly_later_order_within_the_horizon(spark):
    same_instant = _orders_for_user(spark, [T0, T0, T0 + 40 * DAY], user=1)
    exactly_30 = _orders_for_user(spark, [T0, T0 + 30 * DAY], user=2)
    a_second_late = _orders_for_user(spark, [T0, T0 + 30 * DAY + dt.timedelta(seconds=1)], user=3)
    orders = same_instant.unionByName(exactly_30.withColumn("order_id", F.col("order_id") + 10)).unionByName(
        a_second_late.withColumn("order_id", F.col("order_id") + 20)
    )
    firsts = first_delivered_orders(orders)
    row = retention.repeat_retention(firsts).first()
    assert row.eligible_first_order_users == 3
    assert row.retention_30d_pct == round(100 / 3, 2)
    assert row.retention_60d_pct == 100.0


def test_second_order_at_the_same_instant_is_zero_days(spark):
    firsts = first_delivered_orders(_orders_for_user(spark, [T0, T0, T0 + 5 * DAY]))
    row = time_to_second_order(firsts).first()
    assert row.users_with_second_order == 1
    assert row.median_days_to_second_order == 0.0


def test_cutoff_compares_with_midnight(spark):
    cutoff = dt.datetime(2025, 10, 1)
    orders = _orders_for_user(spark, [cutoff], user=1).unionByName(
        _orders_for_user(spark, [cutoff + MIN], user=2).withColumn("order_id", F.lit(9).cast("bigint"))
    )
    assert retention.repeat_retention(first_delivered_orders(orders)).first().eligible_first_order_users == 1


def test_promotion_ends_at_midnight_of_its_end_date_and_null_minimum_is_ineligible(spark):
    promos = table(spark, "promotions", [
        dict(promotion_id=1, end_date=dt.date(2025, 3, 3)),
        dict(promotion_id=2, minimum_order_value=None),
    ])
    orders = table(spark, "food_orders", [
        dict(order_id=1, order_timestamp=dt.datetime(2025, 3, 3, 0, 0, 0)),
        dict(order_id=2, order_timestamp=dt.datetime(2025, 3, 3, 12, 0, 0)),
    ])
    pairs = {(r.order_id, r.promotion_id) for r in derive.eligible_promotions(orders, promos).collect()}
    assert pairs == {(1, 1)}


def test_attribution_takes_the_largest_amount_then_the_lowest_id(spark):
    promos = table(spark, "promotions", [
        dict(promotion_id=5, discount_type="FIXED_AMOUNT", discount_value=Decimal("3.00")),
        dict(promotion_id=3, discount_type=" percentage ", discount_value=Decimal("15.00")),
        dict(promotion_id=4, discount_type="PERCENTAGE", discount_value=Decimal("50.00"), maximum_discount=Decimal("3.00")),
    ])
    orders = table(spark, "food_orders", [
        dict(order_id=1, subtotal=Decimal("20.00"), discount_amount=Decimal("3.00")),
        dict(order_id=2, subtotal=Decimal("20.00"), discount_amount=Decimal("0.00")),
    ])
    rows = derive.attribute_promotions(orders, promos).collect()
    assert [(r.order_id, r.promotion_id, r.discount_amount) for r in rows] == [(1, 3, Decimal("3.00"))]


def test_financials_follow_the_rate_card(spark):
    orders = table(spark, "food_orders", [
        dict(order_id=1, subtotal=Decimal("20.00"), delivery_fee=Decimal("2.00"), total_paid=Decimal("23.00"),
             actual_delivery_timestamp=T0 + 25 * MIN),
    ])
    empty_red = spark.createDataFrame([], "order_id bigint, promotion_id bigint, discount_amount decimal(10,2)")
    refunds = table(spark, "refunds", [dict(refund_id=1, order_id=1, refund_amount=Decimal("5.00"))])
    issues = table(spark, "order_issues", [dict(issue_id=1, order_id=1), dict(issue_id=2, order_id=1)])
    f = derive.build_order_financials(orders, empty_red, refunds, issues).first()
    assert f.restaurant_commission == Decimal("4.40")
    assert f.delivery_revenue == Decimal("1.84")
    assert f.service_fee == Decimal("1.10")
    assert f.delivery_partner_cost == Decimal("12.90")  # 2.40 + 0.42 × 25
    assert f.payment_processing_cost == Decimal("0.97")  # 0.029 × 23 + 0.30 = 0.967
    assert f.support_cost == Decimal("5.52")  # 0.12 + 2 × 2.25 + 0.18 × 5
    assert f.contribution_margin == Decimal("-12.05")


def test_milestone_coverage_always_has_four_rows(spark):
    orders = table(spark, "food_orders", [dict(order_id=1), dict(order_id=2)])
    events = table(spark, "delivery_events", [
        dict(event_id=1, order_id=1, event_type="ORDER_DELIVERED"),
        dict(event_id=1, order_id=1, event_type="ORDER_DELIVERED", received_at=T0 + MIN),
        dict(event_id=2, order_id=99, event_type="ORDER_PICKED_UP"),
    ])
    got = {r.event_type: (r.orders_with_event, r.coverage_pct) for r in delivery.milestone_coverage(events, orders).collect()}
    assert got == {
        "PARTNER_ASSIGNED": (0, 0.0),
        "ORDER_PICKED_UP": (0, 0.0),
        "ORDER_DELIVERED": (1, 50.0),
        "ORDER_CANCELLED": (0, 0.0),
    }


def test_restaurant_segments_thresholds(spark):
    rest = table(spark, "restaurants", [dict(restaurant_id=i, price_band="LOW") for i in range(1, 6)])
    rows = []
    oid = 0
    # restaurant 1: 20 orders, 3 cancelled (15%) -> HIGH_CANCELLATION unless top volume
    # restaurant 2: 20 orders, exactly 1 cancelled (5%) -> HIGH_VOLUME_STABLE (ties the p90)
    # restaurant 3: 2 orders; restaurant 4: 1 order; restaurant 5: none
    for rid, n, cancelled in ((1, 20, 3), (2, 20, 1), (3, 2, 0), (4, 1, 0)):
        for k in range(n):
            oid += 1
            rows.append(dict(order_id=oid, restaurant_id=rid, order_status="CANCELLED" if k < cancelled else "DELIVERED"))
    metrics = restaurant_order_metrics(rest, table(spark, "food_orders", rows))
    got = {r.restaurant_segment: r.restaurants for r in restaurants.restaurant_segments(metrics).collect()}
    assert got == {"ZERO_ORDER_SUPPLY": 1, "HIGH_VOLUME_STABLE": 1, "HIGH_CANCELLATION": 1, "LOW_VOLUME": 2}


def test_volume_tiers_give_equal_counts_the_same_tier(spark):
    rest = table(spark, "restaurants", [dict(restaurant_id=i, price_band="LOW") for i in range(1, 5)])
    rows = [dict(order_id=i, restaurant_id=1 if i <= 5 else 2) for i in range(1, 11)]
    metrics = restaurant_order_metrics(rest, table(spark, "food_orders", rows))
    tiers = {r.restaurant_id: r.volume_tier for r in restaurants.volume_tiers(metrics).collect()}
    assert tiers[1] == tiers[2]
    assert tiers[3] == tiers[4] == "LOW_VOLUME"


def test_approximate_thresholds_keep_segments_whole(spark, sf001):
    from platewise.sources import Marketplace

    m = Marketplace(spark, sf001)
    metrics = restaurant_order_metrics(m.restaurants, m.current_orders)
    exact = restaurants.restaurant_thresholds(metrics, None, p90=("orders", 0.9), median=("orders", 0.5))
    approx = restaurants.restaurant_thresholds(metrics, 10000, p90=("orders", 0.9), median=("orders", 0.5))
    exact, approx = (spark.range(1).select(*(c.alias(name) for name, c in t.items())).first() for t in (exact, approx))
    counts = sorted(r.orders for r in metrics.select("orders").collect())
    # a sketch returns an observed value next to the interpolated one
    for name in ("p90", "median"):
        assert approx[name] in counts
        assert abs(approx[name] - exact[name]) <= max(1.0, 0.01 * counts[-1])
    seg = restaurants.restaurant_segments(metrics, accuracy=10000).collect()
    assert sum(r.restaurants for r in seg) == len(counts)
    assert sum(r.orders for r in seg) == sum(counts)
    tiers = restaurants.volume_tiers(metrics, accuracy=10000).collect()
    assert len(tiers) == len(counts)


def test_derived_layer_checks_flag_hand_made_faults(spark):
    from platewise.quality import checks

    cols = ["order_id", *checks.FINANCIAL_COMPONENTS, "contribution_margin"]
    d = Decimal
    rows = [
        # clean: 4 revenues of 1 minus 4 costs of 0.5 gives 2
        (1, d("1"), d("1"), d("1"), d("1"), d("0.5"), d("0.5"), d("0.5"), d("0.5"), d("2.00")),
        # a negative cost, margin consistent with it
        (2, d("1"), d("1"), d("1"), d("1"), d("-0.5"), d("0.5"), d("0.5"), d("0.5"), d("3.00")),
        # margin off by 0.02
        (3, d("1"), d("1"), d("1"), d("1"), d("0.5"), d("0.5"), d("0.5"), d("0.5"), d("2.02")),
        # margin off by exactly the tolerance: not flagged
        (4, d("1"), d("1"), d("1"), d("1"), d("0.5"), d("0.5"), d("0.5"), d("0.5"), d("2.011")),
        # a null component: neither rule fires
        (5, None, d("1"), d("1"), d("1"), d("0.5"), d("0.5"), d("0.5"), d("0.5"), d("9.00")),
    ]
    fin = spark.createDataFrame(rows, ", ".join(f"{c} decimal(10,3)" if c != "order_id" else "order_id bigint" for c in cols))
    assert checks.dq_financial_values(fin).first()[0] == 1
    assert checks.dq_margin_reconciliation(fin).first()[0] == 1
    orders = table(spark, "food_orders", [dict(order_id=i) for i in (1, 2, 6, 7)] + [dict(order_id=None)])
    assert checks.dq_missing_financials(orders, fin).first()[0] == 3
    red = spark.createDataFrame([(1, 5, d("1.00")), (1, 5, d("2.00")), (1, 6, d("1.00")), (2, 5, d("1.00"))],
                                "order_id bigint, promotion_id bigint, discount_amount decimal(10,2)")
    assert [tuple(r) for r in checks.dq_redemption_pairs(red).collect()] == [(1, 5, 2)]


def test_an_unknown_discount_type_redeems_nothing(spark):
    orders = table(spark, "food_orders", [dict(order_id=1, subtotal=Decimal("40.00"), discount_amount=Decimal("9.00"))])
    promotions = table(spark, "promotions", [
        dict(promotion_id=1, discount_type="VOUCHER", discount_value=Decimal("5.00")),
        dict(promotion_id=2, discount_type="FIXED_AMOUNT", discount_value=Decimal("4.00")),
    ])
    found = derive.attribute_promotions(orders, promotions).collect()
    assert [(r.promotion_id, r.discount_amount) for r in found] == [(2, Decimal("4.00"))]
