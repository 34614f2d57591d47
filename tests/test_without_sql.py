"""Jobs whose results no single SQL statement states, checked by brute force in Python,
against exact answers within their stated error, or by injected faults."""

import bisect
import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from platewise.contracts import DELIVERED_LIFECYCLE
from platewise.plans import operations as po
from platewise.plans import quality as pq
from platewise.plans import sinks as ps
from platewise.plans import marketplace as pm
from platewise.operators.orders import CURRENT_ORDERS_SQL


def _fetch(folder, sql):
    con = duckdb.connect()
    for t in ("food_orders", "delivery_events", "couriers", "cities", "diners", "restaurants",
              "order_lines", "ratings", "order_issues", "refunds", "restaurant_status", "promotions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _status(s):
    return s.strip().upper() if s is not None else None


def brute_force_sequence_flags(folder):
    orders = {r[0]: r for r in _fetch(folder, f"SELECT order_id, order_status, delivery_partner_id, order_timestamp, "
                                                f"actual_delivery_timestamp, cancelled_at FROM ({CURRENT_ORDERS_SQL})")}
    events = defaultdict(dict)
    for eid, oid, pid, typ, ts in _fetch(folder, "SELECT event_id, order_id, partner_id, event_type, event_timestamp "
                                                 "FROM delivery_events ORDER BY received_at"):
        events[oid].setdefault(eid, (ts, eid, typ, pid))
    flagged = {}
    for oid, (_, status, partner, placed, actual, cancelled) in orders.items():
        evs = sorted(events.get(oid, {}).values(), key=lambda e: (e[0], e[1]))
        st = _status(status)
        f = dict(no_events=not evs, first_not_placed=False, wrong_terminal=False, broken_sequence=False,
                 cancelled_with_delivery=False, event_before_placement=False, wrong_partner=False)
        if evs:
            f["first_not_placed"] = evs[0][2] != "ORDER_PLACED"
            last = evs[-1]
            if st == "DELIVERED":
                f["wrong_terminal"] = last[2] != "ORDER_DELIVERED" or last[0] != actual
                f["broken_sequence"] = [e[2] for e in evs] != list(DELIVERED_LIFECYCLE)
                f["wrong_partner"] = any(e[2] in DELIVERED_LIFECYCLE[4:] and e[3] != partner for e in evs)
            elif st == "CANCELLED":
                f["wrong_terminal"] = last[2] != "ORDER_CANCELLED" or last[0] != cancelled
                f["cancelled_with_delivery"] = any(e[2] == "ORDER_DELIVERED" for e in evs)
            f["event_before_placement"] = any(e[0] < placed for e in evs)
        if any(f.values()):
            flagged[oid] = f
    return flagged


@pytest.mark.parametrize("where", ["odd", "sf001"])
def test_event_sequence_check_matches_brute_force(spark, request, where):
    folder = request.getfixturevalue(where)
    want = brute_force_sequence_flags(folder)
    rows = po.event_sequence_check(spark, folder).collect()
    got = {r.order_id: {k: r[k] for k in want[next(iter(want))]} for r in rows}
    assert got == want


def _exact_city_minutes(folder):
    rows = _fetch(folder, f"SELECT city_id, date_diff('microsecond', order_timestamp, actual_delivery_timestamp) "
                          f"/ 60000000.0 FROM ({CURRENT_ORDERS_SQL}) WHERE upper(trim(order_status)) = 'DELIVERED' "
                          f"AND actual_delivery_timestamp IS NOT NULL")
    by_city = defaultdict(list)
    for c, m in rows:
        by_city[c].append(m)
    return {c: sorted(v) for c, v in by_city.items()}


def test_approx_delivery_percentiles_within_one_percent_of_rank(spark, sf001):
    exact = _exact_city_minutes(sf001)
    for r in po.approx_delivery_percentiles(spark, sf001).collect():
        values = exact[r.city_id]
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes), (0.99, r.p99_minutes)):
            lo = bisect.bisect_left(values, got - 1e-9)
            hi = bisect.bisect_right(values, got + 1e-9) - 1
            assert lo <= hi, "reported value is not one of the city's values"
            target = q * n
            assert min(abs(k - target) for k in (lo, hi, lo + 1, hi + 1)) <= max(1, math.ceil(0.01 * n))


def test_approx_active_users_within_five_percent(spark, sf001):
    exact = {
        (c, m): (o, u)
        for c, m, o, u in _fetch(sf001, f"WITH cur AS ({CURRENT_ORDERS_SQL}), mk AS (SELECT market_id, min(country) AS country "
                                        f"FROM cities GROUP BY 1) SELECT country, date_trunc('month', order_timestamp)::DATE, "
                                        f"count(*), count(DISTINCT user_id) FROM cur JOIN mk USING (market_id) GROUP BY 1, 2")
    }
    rows = pm.approx_active_users(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        orders, users = exact[(r.country, r.month)]
        assert r.orders == orders
        assert abs(r.active_users - users) <= 0.05 * users


def test_foreign_keys_match_brute_force(spark, odd):
    got = {r.relationship: r.orphan_count for r in pq.dq_foreign_keys(spark, odd).collect()}
    want = _fetch(odd, "SELECT count(*) FROM food_orders o WHERE o.user_id IS NULL OR o.user_id NOT IN "
                       "(SELECT user_id FROM diners)")[0][0]
    assert got["food_orders.user_id -> diners.user_id"] == want
    want = _fetch(odd, "SELECT count(*) FROM delivery_events WHERE partner_id IS NOT NULL AND partner_id NOT IN "
                       "(SELECT partner_id FROM couriers)")[0][0]
    assert got["delivery_events.partner_id -> couriers.partner_id"] == want
    assert len(got) == 22


def test_audit_agrees_with_the_single_checks(spark, odd):
    audit = {r.check_name: r.violations for r in ps.data_quality_audit(spark, odd).collect()}
    assert audit["order_totals"] == pq.dq_order_totals(spark, odd).first()[0]
    assert audit["terminal_events"] == pq.dq_terminal_events(spark, odd).first()[0]
    assert audit["duplicate_items"] == pq.dq_duplicate_items(spark, odd).count()
    assert audit["vocabulary:order_status"] == sum(
        r.row_count for r in pq.dq_vocabularies(spark, odd).collect() if r.column_name == "order_status")


def test_validation_reports_every_table_and_finds_the_dirty_rows(spark, odd):
    report = ps.marketplace_validation(spark, odd).collect()
    tables = {r.table_name for r in report}
    assert {"cities", "diners", "restaurants", "couriers", "food_orders", "order_lines", "delivery_events",
            "restaurant_status", "ratings", "order_issues", "refunds", "promotions", "order_financials"} <= tables
    by_rule = {(r.table_name, r.rule): r.violations for r in report}
    assert by_rule[("food_orders", "order_totals")] == pq.dq_order_totals(spark, odd).first()[0]
    assert by_rule[("cities", "launch_before_market")] >= 1  # the exports carry one such city
    assert by_rule[("order_financials", "margin_reconciles")] == 0
    copies = _fetch(odd, "SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_events)) "
                         "- (SELECT count(*) FROM (SELECT DISTINCT event_id, received_at FROM delivery_events))")[0][0]
    assert by_rule[("delivery_events", "copies_share_key")] == copies
    null_users = _fetch(odd, f"WITH cur AS ({CURRENT_ORDERS_SQL}) SELECT count(*) FROM cur WHERE user_id IS NULL")[0][0]
    assert by_rule[("food_orders", "not_null:user_id")] == null_users
    assert sum(v for (t, r), v in by_rule.items() if t == "food_orders" and r.startswith("not_null:")) >= null_users
    assert all(v == 0 for (t, r), v in by_rule.items() if r == "schema_columns")
    unserved = _fetch(odd, f"WITH cur AS ({CURRENT_ORDERS_SQL}) SELECT count(*) FROM cur LEFT JOIN couriers p ON partner_id = delivery_partner_id "
                           "WHERE delivery_partner_id IS NOT NULL AND (partner_id IS NULL OR p.city_id != cur.city_id OR p.market_id != cur.market_id)")
    assert by_rule[("food_orders", "courier_geography")] == unserved[0][0]
    silent = _fetch(odd, "SELECT count(DISTINCT order_id) FROM food_orders WHERE order_id NOT IN (SELECT order_id FROM delivery_events)")
    assert by_rule[("food_orders", "has_events")] == silent[0][0]


def test_publishing_is_withheld_while_validation_fails(spark, odd):
    rows = ps.publish_validated_tables(spark, odd).collect()
    assert rows and not any(r.published for r in rows)
    assert sum(r.violations for r in rows) > 0


def brute_force_month_end(folder):
    """Each month's margins from the tables as they were at its close, and as they are now."""
    from platewise.operators.derive import BUILD_ORDER_FINANCIALS_SQL

    con = duckdb.connect()
    con.execute(f"CREATE VIEW promotions AS SELECT * FROM read_parquet('{folder}/promotions.parquet')")
    told = {"food_orders": "updated_at", "refunds": "refund_timestamp", "order_issues": "reported_at"}
    last = con.execute(f"SELECT max(order_timestamp) FROM read_parquet('{folder}/food_orders.parquet')").fetchone()[0]

    def margins(before):
        for t, at in told.items():
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet') WHERE {at} < TIMESTAMP '{before}'")
        return con.execute(
            f"SELECT order_id, market_id, date_trunc('month', order_timestamp)::DATE, contribution_margin "
            f"FROM ({CURRENT_ORDERS_SQL}) JOIN ({BUILD_ORDER_FINANCIALS_SQL}) USING (order_id)").fetchall()

    found = defaultdict(dict)
    for order, market, month, margin in margins("2100-01-01"):
        found[market, month].setdefault(order, [None, None])[1] = margin
    for n in range(2024 * 12, last.year * 12 + last.month):
        month = dt.date(n // 12, n % 12 + 1, 1)
        for order, market, placed, margin in margins(dt.date((n + 1) // 12, (n + 1) % 12 + 1, 1)):
            if placed == month:
                found[market, month].setdefault(order, [None, None])[0] = margin
    con.close()
    total = lambda values: sum((v for v in values if v is not None), Decimal(0))
    for (market, month), orders in found.items():
        then, now = zip(*orders.values())
        yield (market, month, len(then) - then.count(None), total(then), len(now) - now.count(None), total(now),
               total(now) - total(then), sum(a != b for a, b in orders.values()))


def test_month_end_close_equals_the_tables_of_each_close(spark, odd):
    assert {tuple(r) for r in ps.month_end_close(spark, odd).collect()} == set(brute_force_month_end(odd))


def test_preparation_times_are_predicted_from_the_past(spark, odd, tmp_path):
    folder = odd.removesuffix("odd") + "sf0.1"
    rows = ps.predict_prep_minutes(spark, folder).toPandas()
    assert rows.order_id.is_unique and (rows.predicted_minutes >= 0).all()
    known = rows.dropna()
    guess = _fetch(folder, f"""WITH cur AS ({CURRENT_ORDERS_SQL}), e AS (
        SELECT order_id, min(event_timestamp) FILTER (WHERE event_type = 'RESTAURANT_ACCEPTED') AS a,
               min(event_timestamp) FILTER (WHERE event_type = 'ORDER_PICKED_UP') AS p FROM delivery_events GROUP BY order_id)
        SELECT avg(date_diff('minute', a, p)) FROM cur JOIN e USING (order_id) WHERE order_timestamp < '2025-10-01'""")[0][0]
    error = (known.actual_minutes - known.predicted_minutes).abs().mean()
    assert error <= 0.95 * (known.actual_minutes - guess).abs().mean()


def test_predictions_rest_on_nothing_later(spark, odd, tmp_path):
    """The same predictions follow when all that was recorded after the cutoff is another story."""
    from platewise.operators import preparation
    from platewise.sources.tables import Marketplace

    m = Marketplace(spark, odd)
    cutoff = F.lit(preparation.DEFAULT_CUTOFF).cast("timestamp_ntz")
    other = m.delivery_events.withColumn("event_type", F.when(F.col("received_at") < cutoff, F.col("event_type")).otherwise("ORDER_PLACED"))
    placed = m.current_orders.where(F.col("order_timestamp") >= cutoff).select(
        "order_id", "restaurant_id", "order_timestamp", "promised_delivery_timestamp")
    found = []
    for i, events in enumerate((m.delivery_events, other)):
        preparation.train_prep_model(m.food_orders, events, str(tmp_path / str(i)))
        predicted = preparation.predict_prep_minutes(spark, placed, str(tmp_path / str(i)))
        found.append({r.order_id: r.predicted_minutes for r in predicted.collect()})
    assert found[0] == pytest.approx(found[1]) and found[0]
