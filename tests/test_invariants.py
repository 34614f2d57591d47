"""Properties that hold between reports on real-sized input: segments add up to their
population, related reports agree, horizons nest, derivations pass the checks written
for them, and results do not depend on how the data is partitioned."""

from pyspark.sql import functions as F

from platewise.operators.derive import price_orders
from platewise.plans import customers as pc
from platewise.plans import marketplace as pm
from platewise.plans import operations as po
from platewise.plans import quality as pq
from platewise.plans import sinks as ps
from platewise.quality import checks
from platewise.sources import Marketplace
from tests.compare import rows_of_spark


def test_segments_add_up_to_their_population(spark, sf001):
    m = Marketplace(spark, sf001)
    diners = m.diners.count()
    assert sum(r.users for r in pc.frequency_bands(spark, sf001).collect()) == diners
    assert sum(r.users for r in pc.customer_segments(spark, sf001).collect()) == diners
    assert sum(r.users for r in po.promotion_dependence(spark, sf001).collect()) == diners
    restaurants = m.restaurants.count()
    assert sum(r.restaurants for r in pc.restaurant_segments(spark, sf001).collect()) == restaurants
    orders = m.current_orders.count()
    assert sum(r.orders for r in pm.market_health(spark, sf001).collect()) == orders


def test_retention_horizons_nest(spark, sf001):
    r = pc.repeat_retention(spark, sf001).first()
    assert r.retention_30d_pct <= r.retention_60d_pct <= r.retention_90d_pct
    for row in pc.short_horizon_retention(spark, sf001).collect():
        assert row.retention_7d_pct <= row.retention_14d_pct
    for row in pc.retention_by_lateness_degree(spark, sf001).collect():
        assert row.retention_7d_pct <= row.retention_14d_pct
    firsts = sum(row.first_order_users for row in pc.retention_by_lateness_degree(spark, sf001).collect())
    assert firsts == pc.first_to_second_conversion(spark, sf001).first().first_order_users


def test_derivations_pass_their_own_checks(spark, sf001):
    m = Marketplace(spark, sf001)
    priced = price_orders(m.current_orders, m.order_lines).join(
        m.current_orders.select("order_id", "delivery_fee", "discount_amount"), "order_id"
    )
    assert priced.agg(F.count_if(checks.order_totals_rule())).first()[0] == 0
    assert po.redemption_audit(spark, sf001).first()[0] == 0
    assert pq.dq_margin_reconciliation(spark, sf001).first()[0] == 0
    assert pq.dq_missing_financials(spark, sf001).first()[0] == 0
    assert pq.dq_redemption_pairs(spark, sf001).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    jobs = (
        pm.market_health, pm.market_concentration, ps.build_order_financials, ps.attribute_promotions,
        pc.restaurant_segments, pc.cohort_retention, pc.prep_time_by_city_and_peak, po.event_sequence_check,
        pq.dq_foreign_keys,
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows_of_spark(job(spark, sf001)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_refunds_per_restaurant_add_up_to_refunds_of_known_orders(spark, sf001):
    from decimal import Decimal

    from platewise.operators.restaurants import refunds_by_restaurant

    m = Marketplace(spark, sf001)
    rows = refunds_by_restaurant(m.current_orders, m.refunds, m.restaurants, minimum_orders=0).collect()
    assert sum(r.orders for r in rows) == m.current_orders.count()
    known = m.refunds.join(m.current_orders.select("order_id"), "order_id", "left_semi")
    total = known.agg(F.sum("refund_amount")).first()[0] or Decimal(0)
    assert abs(sum(r.refunded_amount for r in rows) - float(total)) < 0.01 * len(rows) + 0.01
    assert sum(r.refunded_orders for r in rows) == known.select("order_id").distinct().count()
