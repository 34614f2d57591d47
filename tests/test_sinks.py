"""Upserts, streams and ingestion: idempotence, order-insensitivity, restarts, quarantine."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.contracts import TABLE_NAMES
from platewise.operators.marketplace import market_health, market_margin
from platewise.operators.orders import current_orders
from platewise.sources import Marketplace, ingest
from platewise.sources.derived import store_financials, store_order_mart, store_redemptions
from platewise.sources.tables import read_table
from platewise.sources.upserts import compact_orders, merge_order_batch, read_current_orders
from platewise.streaming import events as ev
from platewise.streaming import live
from tests.builders import T0, table
from tests.compare import rows_of_spark, rows_of_sql


def test_order_merge_is_idempotent_and_order_insensitive(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "food_orders")
    early = feed.where(F.col("updated_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    late = feed.where(F.col("updated_at") >= F.lit("2025-01-01").cast("timestamp_ntz"))
    want = rows_of_spark(current_orders(feed))
    for name, batches in (("forward", (early, late, early)), ("backward", (late, late, early))):
        path = str(tmp_path / name)
        for b in batches:
            merge_order_batch(path, b)
        assert rows_of_spark(read_current_orders(spark, path)) == want
    compact_orders(spark, path, str(tmp_path / "compact"))
    assert rows_of_spark(spark.read.parquet(str(tmp_path / "compact"))) == want


def test_a_merge_leaves_stored_files_alone(spark, tmp_path):
    path = tmp_path / "orders"
    moved = dict(order_id=1, order_timestamp=T0 + dt.timedelta(days=40), updated_at=T0 + dt.timedelta(days=40))
    merge_order_batch(str(path), table(spark, "food_orders", [dict(order_id=1), dict(order_id=2)]))
    before = {f: f.stat().st_mtime_ns for f in path.glob("part-*")}
    merge_order_batch(str(path), table(spark, "food_orders", [moved]))
    assert before.items() <= {f: f.stat().st_mtime_ns for f in path.glob("part-*")}.items()
    rows = {r.order_id: r.updated_at for r in read_current_orders(spark, str(path)).collect()}
    assert rows == {1: moved["updated_at"], 2: T0 + dt.timedelta(hours=1)}


def test_reports_read_a_maintained_current_order_table(spark, odd, tmp_path):
    path = str(tmp_path / "current")
    feed = read_table(spark, odd, "food_orders")
    for part in (feed.where(F.col("updated_at") >= "2025-06-01"), feed.where(F.col("updated_at") < "2025-06-01")):
        merge_order_batch(path, part)
    kept, derived = Marketplace(spark, odd, current_orders_table=path), Marketplace(spark, odd)
    assert rows_of_spark(kept.current_orders) == rows_of_spark(derived.current_orders)
    assert rows_of_spark(market_health(kept.current_orders, kept.cities)) == rows_of_spark(
        market_health(derived.current_orders, derived.cities)
    )


def _plan(df):
    """The plan that runs; one that has run also lists the first draft, which is cut off."""
    return df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]


def test_margin_reports_read_the_stored_financials(spark, odd, tmp_path):
    m = Marketplace(spark, odd)
    redemptions = store_redemptions(m, str(tmp_path / "redemptions"))
    assert rows_of_spark(redemptions) == rows_of_spark(m.redemptions)
    financials = store_financials(m, str(tmp_path / "financials"))
    assert rows_of_spark(financials) == rows_of_spark(m.financials)
    stored = Marketplace(spark, odd, financials_table=str(tmp_path / "financials"))
    fresh, kept = (market_margin(x.current_orders, x.financials, x.cities) for x in (m, stored))
    assert rows_of_spark(fresh) == rows_of_spark(kept)
    assert _plan(kept).count("FileScan") == 3 < _plan(fresh).count("FileScan")


def test_the_order_mart_is_joined_without_a_shuffle(spark, odd, tmp_path):
    name = f"mart_{uuid.uuid4().hex}"
    mart = store_order_mart(Marketplace(spark, odd), str(tmp_path / "mart"), name, buckets=4)
    assert mart.count() == read_table(spark, odd, "food_orders").select("order_id").distinct().count()
    repeat = mart.groupBy("order_id").agg(F.max("total_paid").alias("most"))
    assert "Exchange" not in _plan(mart.hint("merge").join(repeat, "order_id"))


def _split_event_log(spark, folder, out, parts=3):
    """Copy the event log into ``parts`` files in receipt order, as a feed would land."""
    log = read_table(spark, folder, "delivery_events")
    ranked = log.withColumn("_b", F.ntile(parts).over(Window.orderBy("received_at", "event_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"part{i}")
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(p)
        f = [n for n in os.listdir(p) if n.endswith(".parquet")][0]
        paths.append(os.path.join(p, f))
    return paths


def test_event_stream_survives_a_restart(spark, odd, tmp_path):
    parts = _split_event_log(spark, odd, str(tmp_path / "split"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, p in enumerate(parts[:2]):
        os.link(p, landing / f"delivery_events_{i}.parquet")
    ckpt, tbl = str(tmp_path / "ckpt"), str(tmp_path / "table")
    ev.ingest_events(spark, str(landing), tbl, ckpt, files_per_batch=1)
    # the job stops; the last file lands; the job restarts from its checkpoint
    os.link(parts[2], landing / "delivery_events_2.parquet")
    got = rows_of_spark(ev.ingest_events(spark, str(landing), tbl, ckpt, files_per_batch=1))
    assert got == rows_of_sql(odd, ev.DELIVERY_EVENTS_STREAM_SQL)


def test_milestone_stream_counts_redelivered_copies_once(spark, odd, tmp_path):
    parts = _split_event_log(spark, odd, str(tmp_path / "split"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, p in enumerate(parts):
        os.link(p, landing / f"delivery_events_{i}.parquet")
    got = rows_of_spark(ev.track_milestones(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1))
    assert got == rows_of_sql(odd, ev.ORDER_MILESTONES_STREAM_SQL)


def test_ingestion_quarantines_bad_rows_and_fails_on_a_missing_column(spark, tmp_path):
    src = tmp_path / "src"
    # made-up refunds: one good row, one with a null key, one with a null promised column
    good = dict(refund_id=1, order_id=1, user_id=1, refund_amount=Decimal("1.00"), refund_type="FULL", refund_reason="x",
                refund_timestamp=T0)
    rows = [good, {**good, "refund_id": None}, {**good, "refund_id": 3, "refund_reason": None}]
    table(spark, "refunds", rows).withColumn("extra", F.lit(1)).coalesce(1).write.parquet(str(src / "refunds.parquet"))
    out = str(tmp_path / "out")
    ingest.ingest_table(spark, str(src), "refunds", out)
    accepted = ingest.accepted_rows(spark, out, "refunds")
    assert [r.refund_id for r in accepted.collect()] == [1]
    assert accepted.columns == [f for f in read_table(spark, str(src), "refunds").columns]
    reasons = {r.refund_id: r.quarantine_reason for r in spark.read.parquet(f"{out}/refunds").where(
        "ingest_status = 'quarantined'").collect()}
    assert reasons[None].startswith("null_key")
    assert reasons[3] == "null_refund_reason"

    table(spark, "refunds", rows).drop("refund_reason").write.parquet(str(tmp_path / "bad" / "refunds.parquet"))
    with pytest.raises(ingest.MissingColumnError):
        ingest.ingest_table(spark, str(tmp_path / "bad"), "refunds", str(tmp_path / "out2"))


def test_publishing_writes_every_table_when_clean(spark, odd, tmp_path):
    clean = spark.createDataFrame([("food_orders", "order_totals", 0)], "table_name string, rule string, violations bigint")
    out = str(tmp_path / "published")
    rows = ingest.publish_tables(spark, odd, out, clean).collect()
    assert all(r.published for r in rows)
    assert spark.read.parquet(f"{out}/food_orders").count() == read_table(spark, odd, "food_orders").count()
    assert ingest.published_tables(spark, out) == sorted(TABLE_NAMES)


def test_publishing_as_csv_round_trips_and_withholds_on_violations(spark, odd, tmp_path):
    from platewise.sources import read_csv_export

    clean = spark.createDataFrame([("food_orders", "order_totals", 0)], "table_name string, rule string, violations bigint")
    out = str(tmp_path / "csv")
    assert all(r.published for r in ingest.publish_tables(spark, odd, out, clean, fmt="csv").collect())
    for name in ("diners", "order_lines"):
        assert rows_of_spark(read_csv_export(spark, out, name, multi_line=True)) == rows_of_spark(read_table(spark, odd, name))
    dirty = spark.createDataFrame([("food_orders", "order_totals", 2)], "table_name string, rule string, violations bigint")
    held = str(tmp_path / "held")
    rows = ingest.publish_tables(spark, odd, held, dirty, fmt="csv").collect()
    assert [(r.table_name, r.violations, r.published) for r in rows] == [("food_orders", 2, False)]
    assert not os.path.exists(held)
    assert ingest.published_tables(spark, held) == []


@pytest.mark.parametrize("name", ["food_orders", "diners", "delivery_events", "restaurants"])
def test_csv_exports_round_trip_exactly(spark, odd, tmp_path, name):
    from platewise.sources import read_csv_export, write_csv_export

    original = read_table(spark, odd, name)
    write_csv_export(original, str(tmp_path), name)
    back = read_csv_export(spark, str(tmp_path), name, multi_line=True)
    assert back.schema == original.schema
    assert rows_of_spark(back) == rows_of_spark(original)


def test_views_answer_ad_hoc_sql(spark, odd):
    from platewise.sources import Marketplace, register_views

    names = register_views(Marketplace(spark, odd))
    assert "current_orders" in names
    n = spark.sql("SELECT count(*) FROM current_orders").first()[0]
    assert n == spark.sql("SELECT count(DISTINCT order_id) FROM food_orders").first()[0]


def test_a_log_of_part_files_streams_like_a_single_file(spark, odd, tmp_path):
    folder = str(tmp_path / "exports")
    read_table(spark, odd, "delivery_events").repartition(3).write.parquet(f"{folder}/delivery_events.parquet")
    for track in (ev.ingest_events, ev.track_milestones):
        run = str(tmp_path / track.__name__)
        parts, whole = (track(spark, f, f"{run}-{i}/table", f"{run}-{i}/checkpoint") for i, f in enumerate((folder, odd)))
        assert rows_of_spark(parts) == rows_of_spark(whole) and not parts.isEmpty()
    with pytest.raises(AnalysisException):
        ev.table_stream(spark, str(tmp_path), "delivery_events")


def _land(spark, folder, name, rows, number):
    """Put made-up rows into the folder of a feed as its next file."""
    table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}_{number}.parquet")


def test_copies_of_an_event_in_two_months_are_one_row(spark, tmp_path):
    folder, run = str(tmp_path / "feed"), str(tmp_path / "run")
    later = T0 + dt.timedelta(days=40)
    _land(spark, folder, "delivery_events", [dict(event_id=1, received_at=later), dict(event_id=2)], 1)
    ev.ingest_events(spark, folder, f"{run}/table", f"{run}/checkpoint")
    _land(spark, folder, "delivery_events", [dict(event_id=1, event_timestamp=later, partner_id=5)], 2)
    rows = ev.ingest_events(spark, folder, f"{run}/table", f"{run}/checkpoint").collect()
    assert {(r.event_id, r.event_timestamp, r.partner_id, r.received_at, r.copies) for r in rows} == {
        (1, later, 5, T0, 2), (2, T0, None, T0, 1)}


def test_daily_sales_take_back_what_earlier_versions_added(spark, tmp_path):
    folder, run = str(tmp_path / "feed"), str(tmp_path / "run")
    hour, next_day = dt.timedelta(hours=1), T0 + dt.timedelta(days=1)

    def sales():
        live.keep_daily_sales(spark, folder, run)  # each call goes on where the last one stopped
        return {tuple(r) for r in live.daily_sales(spark, run).collect()}

    first = [dict(order_id=1), dict(order_id=2, order_status=" cancelled "), dict(order_id=2, order_status=" cancelled ")]
    _land(spark, folder, "food_orders", first, 1)
    assert sales() == {(1, T0.date(), 2, 1, 1, Decimal("46.00"))}
    # A later version moves order 1 to another market and day; an older one of order 2 changes nothing.
    moved = dict(order_id=1, market_id=2, order_timestamp=next_day, order_status=None, total_paid=Decimal("20.50"), updated_at=T0 + 2 * hour)
    _land(spark, folder, "food_orders", [moved, dict(order_id=2, updated_at=T0, total_paid=Decimal("1.00"))], 2)
    want = {(1, T0.date(), 1, 0, 1, Decimal("23.00")), (2, next_day.date(), 1, 0, 0, Decimal("20.50"))}
    assert sales() == want
    _land(spark, folder, "food_orders", [*first, moved], 3)
    assert sales() == want
    # A batch whose totals were written twice before a stop counts once.
    again = spark.read.parquet(f"{run}/totals").where("batch = 1")
    again.write.mode("append").parquet(f"{run}/totals")
    assert {tuple(r) for r in live.daily_sales(spark, run).collect()} == want


def test_late_orders_follow_both_feeds(spark, tmp_path):
    folder, run = str(tmp_path / "feed"), str(tmp_path / "run")
    minutes = lambda n: T0 + dt.timedelta(minutes=n)
    delivery = lambda order, event, at, received: dict(
        order_id=order, event_id=event, event_type="ORDER_DELIVERED", event_timestamp=minutes(at), received_at=minutes(received))

    def windows():
        live.keep_late_orders(spark, folder, run)
        return {tuple(r) for r in live.late_orders(spark, run).collect()}

    _land(spark, folder, "food_orders", [dict(order_id=1, promised_delivery_timestamp=minutes(29))], 1)
    _land(spark, folder, "delivery_events", [delivery(1, 1, 40, 50), delivery(2, 2, 10, 10)], 1)
    assert windows() == {(1, minutes(15), 1, 1)}
    # Order 2 becomes known, and a copy of order 1's delivery turns out to have been received earlier.
    _land(spark, folder, "food_orders", [dict(order_id=2, city_id=7, promised_delivery_timestamp=minutes(15))], 2)
    _land(spark, folder, "delivery_events", [delivery(1, 3, 20, 45), delivery(3, 4, 20, 45)], 2)
    assert windows() == {(1, minutes(15), 1, 0), (7, minutes(15), 1, 0)}


def test_live_totals_are_found_without_a_call_per_order(spark, tmp_path):
    """Spark's own joins and aggregates compare versions, so a large feed costs no Python time."""
    facts = "order_id BIGINT, version STRUCT<updated_at: INT, total: INT>, batch BIGINT"
    log = spark.createDataFrame([(1, (1, 10), 0), (2, (1, 5), 0), (None, (1, 7), 0), (1, (2, 30), 1), (2, (0, 9), 1), (None, (3, 8), 1)], facts)
    log.write.parquet(str(tmp_path / "log"))
    found = live.changes(spark.read.parquet(str(tmp_path / "log")), "order_id", 1)
    assert sorted((r.change, *r.version) for r in found.collect()) == [(-1, 1, 7), (-1, 1, 10), (1, 2, 30), (1, 3, 8)]
    assert "Python" not in _plan(found) and "Pandas" not in _plan(found)


def test_daily_sales_count_orders_with_missing_facts(spark, tmp_path):
    folder, run = str(tmp_path / "feed"), str(tmp_path / "run")
    _land(spark, folder, "food_orders", [dict(order_id=1, updated_at=None), dict(order_id=2, market_id=None, total_paid=None)], 1)
    live.keep_daily_sales(spark, folder, run)
    assert {tuple(r) for r in live.daily_sales(spark, run).collect()} == {
        (1, T0.date(), 1, 1, 0, Decimal("23.00")), (None, T0.date(), 1, 1, 0, None)}
