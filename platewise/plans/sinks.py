"""Jobs that write: ingestion with quarantine, the current-order upsert, tables derived from
orders, publishing, and the streaming jobs over the event log and the order feed.

Each run writes under a fresh folder inside the shared checkpoint folder the
session names (``spark.checkpoint.dir``), so runs never collide and a rerun
never overwrites an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.contracts import TABLE_NAMES
from platewise.operators import lifecycle, preparation
from platewise.quality import audit
from platewise.session import checkpoint_folder
from platewise.sources import Marketplace
from platewise.sources import ingest
from platewise.sources import derived, exchange
from platewise.sources.upserts import merge_order_batch, read_current_orders
from platewise.streaming import events, live


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/platewise/{job}/{uuid.uuid4().hex}"


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_raw_tables(spark, folder, run_folder(spark, "ingest"))


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order feed into a fresh current-order table and return the table."""
    path = f"{run_folder(spark, 'current_orders')}/table"
    merge_order_batch(path, Marketplace(spark, folder).food_orders)
    return read_current_orders(spark, path)


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current orders once, and count what breaks each audit check."""
    m = derived.store_orders(Marketplace(spark, folder), f"{run_folder(spark, 'audit')}/orders")
    return audit.data_quality_audit({t: m.table(t) for t in TABLE_NAMES}, m.current_orders)


def marketplace_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write orders and what derives from them once, and count what breaks each rule: declared
    columns (from file footers), rows and relationships."""
    m = derived.store_order_tables(Marketplace(spark, folder), run_folder(spark, "validation"))
    return audit.schema_violations(spark, folder).unionByName(
        audit.marketplace_validation({t: m.table(t) for t in TABLE_NAMES}, m.current_orders, m.financials, m.redemptions)
    )


def publish_validated_tables(spark: SparkSession, folder: str) -> DataFrame:
    report = marketplace_validation(spark, folder)
    return ingest.publish_tables(spark, folder, run_folder(spark, "published"), report)


def delivery_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "event_table")
    return events.ingest_events(spark, folder, f"{run}/table", f"{run}/checkpoint")


def order_milestones_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "milestones")
    return events.track_milestones(spark, folder, f"{run}/table", f"{run}/checkpoint")


def late_orders_live(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "late_orders")
    live.keep_late_orders(spark, folder, run)
    return live.late_orders(spark, run)


def daily_sales_live(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "daily_sales")
    live.keep_daily_sales(spark, folder, run)
    return live.daily_sales(spark, run)


def attribute_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the redemption table and return it."""
    return derived.store_redemptions(Marketplace(spark, folder), f"{run_folder(spark, 'redemptions')}/table")


def build_order_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Write the financials table and return it."""
    return derived.store_financials(Marketplace(spark, folder), f"{run_folder(spark, 'financials')}/table")


def order_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write orders, redemptions and financials, then the wide order table from them, and return it."""
    run = run_folder(spark, "order_mart")
    market = derived.store_order_tables(Marketplace(spark, folder), run)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return derived.store_order_mart(market, f"{run}/mart", f"order_mart_{uuid.uuid4().hex}", buckets)


def exchange_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    return exchange.exchange_tables(Marketplace(spark, folder), run_folder(spark, "csv"))


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Write the margin of every order as its month closed, and compare it with today's."""
    m = Marketplace(spark, folder)
    tables = (m.food_orders, m.promotions, m.refunds, m.order_issues)
    path = f"{run_folder(spark, 'month_end')}/closed"
    lifecycle.closed_margins(*tables).write.partitionBy("month").parquet(path)
    return lifecycle.month_end_close(spark.read.parquet(path), *tables)


def predict_prep_minutes(spark: SparkSession, folder: str, cutoff: str = preparation.DEFAULT_CUTOFF) -> DataFrame:
    """Train and store the preparation model, then predict every order placed since the cutoff."""
    m = Marketplace(spark, folder)
    path = run_folder(spark, "preparation")
    preparation.train_prep_model(m.food_orders, m.delivery_events, path, cutoff)
    placed = m.current_orders.where(F.col("order_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))
    found = preparation.predict_prep_minutes(spark, placed, path)
    return found.join(preparation.prep_minutes(m.delivery_events), "order_id", "left").select(
        "order_id", "restaurant_id", "predicted_minutes", "actual_minutes"
    )
