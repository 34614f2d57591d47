"""Live totals over orders that still change.

An order counts in one total at a time. When a later version or a late event moves it, what it
had added before is taken back. Every batch appends what its rows tell about orders to a plain
Parquet log, looks up there what was known about these orders before, and stores how much that
changes each total; reading adds the changes up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions import status
from platewise.operators import sqltext as q
from platewise.streaming.events import table_stream

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(time))


def changes(log: DataFrame, key: str, number: int) -> DataFrame:
    """What the batch ``number`` changes in the latest facts about each key.

    Besides ``key`` and ``batch``, each column of the log is one kind of fact: a struct that
    begins with what ranks it, or null where a row does not tell it. The greatest counts.
    Returned are the facts with ``change`` -1 for what was known about a key before (all null
    for a new key) and 1 for what is known now. Of earlier batches only rows about the keys of
    this one are sorted.
    """
    facts = [c for c in log.columns if c not in (key, "batch")]
    new, old = log.where(F.col("batch") == number), F.col("batch") < number
    touched = new.select(F.col(key).alias("touched"))
    earlier = log.where(old).join(touched, F.col(key).eqNullSafe(F.col("touched")), "left_semi")
    latest = new.union(earlier).groupBy(key).agg(
        F.struct(*(F.max(F.when(old, F.col(c))).alias(c) for c in facts)).alias("before"),
        F.struct(*(F.max(c).alias(c) for c in facts)).alias("now"),
    )
    sides = [
        F.struct(F.lit(change).alias("change"), *(F.col(f"{side}.{c}").alias(c) for c in facts))
        for change, side in ((-1, "before"), (1, "now"))
    ]
    return latest.where(~F.col("before").eqNullSafe(F.col("now"))).select(F.inline(F.array(*sides)))


def store_totals(rows: DataFrame, key: str, total: Callable[[DataFrame], DataFrame], path: str,
                 every: str | None) -> StreamingQuery:
    """Store how much each batch of a stream of facts adds to each total, under ``path``.

    Without ``every`` the query ends once all that has arrived is counted; with it, such as
    ``1 minute``, it goes on. A batch that is repeated after a stop is compared with the batches
    before it only, and stores the same rows under the same number once more, which
    :func:`read_totals` passes over.
    """
    spark, facts = rows.sparkSession, f"{path}/facts"

    def store(batch: DataFrame, number: int) -> None:
        numbered = batch.withColumn("batch", F.lit(number).cast("bigint"))
        numbered.write.mode("append").parquet(facts)
        found = changes(spark.read.schema(numbered.schema).parquet(facts), key, number)
        total(found).withColumn("batch", F.lit(number).cast("bigint")).write.mode("append").parquet(f"{path}/totals")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = rows.writeStream.foreachBatch(store).option("checkpointLocation", f"{path}/checkpoint").trigger(**trigger).start()
    if not every:
        query.awaitTermination()
    return query


def read_totals(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The totals stored under ``path`` as they are now; those without orders are left out."""
    stored = spark.read.parquet(f"{path}/totals").distinct()
    measures = [c for c in stored.columns if c not in (*keys, "batch")]
    return stored.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in measures)).where(F.col(measures[0]) > 0)


def _daily_totals(found: DataFrame) -> DataFrame:
    counted = lambda kind: F.sum(F.when(F.col("outcome") == kind, F.col("change")).otherwise(0))
    return found.where("version is not null").select("change", "version.*").groupBy("market_id", "order_date").agg(
        F.sum("change").alias("orders"),
        counted("DELIVERED").alias("delivered_orders"),
        counted("CANCELLED").alias("cancelled_orders"),
        F.sum(F.col("change") * F.col("total_paid")).alias("total_paid"),
    )


def keep_daily_sales(spark: SparkSession, folder: str, path: str, files_per_batch: int | None = None,
                     every: str | None = None) -> StreamingQuery:
    """Count the order feed in ``folder`` into daily sales per market, kept under ``path``."""
    version = F.struct(
        "updated_at", "market_id", F.to_date("order_timestamp").alias("order_date"), status().alias("outcome"), "total_paid"
    )
    versions = table_stream(spark, folder, "food_orders", files_per_batch).select("order_id", version.alias("version"))
    return store_totals(versions, "order_id", _daily_totals, path, every)


def daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Orders, their outcomes and the amount paid per market and day, as counted so far."""
    return read_totals(spark, path, ["market_id", "order_date"]).select(
        "market_id", "order_date", "orders", "delivered_orders", "cancelled_orders",
        F.col("total_paid").cast("decimal(18,2)").alias("total_paid"),
    )


WINDOW_MINUTES = 15


def _late_totals(found: DataFrame) -> DataFrame:
    both = found.select("change", "version.city_id", "version.promised", "delivery.delivered")
    both = both.where("city_id is not null and delivered is not null")
    window = F.floor(F.col("promised") / (WINDOW_MINUTES * 60_000_000)).alias("window")
    late = F.when(F.col("delivered") > F.col("promised"), F.col("change")).otherwise(0)
    return both.groupBy("city_id", window).agg(F.sum("change").alias("delivered_orders"), F.sum(late).alias("late_orders"))


def keep_late_orders(spark: SparkSession, folder: str, path: str, files_per_batch: int | None = None,
                     every: str | None = None) -> StreamingQuery:
    """Count delivered and late orders from the event log and the order feed in ``folder``.

    An order is delivered when its delivery event received first says so. Both streams may
    bring news of an order in any order.
    """
    version = F.struct("updated_at", "city_id", _micros("promised_delivery_timestamp").alias("promised"))
    versions = table_stream(spark, folder, "food_orders", files_per_batch).select("order_id", version.alias("version"))
    delivery = F.struct(
        (-_micros("received_at")).alias("received"), (-F.col("event_id")).alias("event"), _micros("event_timestamp").alias("delivered")
    )
    events = table_stream(spark, folder, "delivery_events", files_per_batch)
    deliveries = events.where(F.col("event_type") == "ORDER_DELIVERED").select("order_id", delivery.alias("delivery"))
    both = versions.unionByName(deliveries, allowMissingColumns=True)
    return store_totals(both, "order_id", _late_totals, path, every)


def late_orders(spark: SparkSession, path: str) -> DataFrame:
    """Delivered and late orders per city and 15-minute window of promised time, as counted so far."""
    start = F.timestamp_add("MINUTE", (F.col("window") * WINDOW_MINUTES).cast("int"), F.expr(_EPOCH))
    return read_totals(spark, path, ["city_id", "window"]).select(
        "city_id", start.alias("window_start"), "delivered_orders", "late_orders"
    )


# The totals once all orders and events have arrived.
DAILY_SALES_SQL = f"""
WITH {q.CUR}
SELECT market_id, order_timestamp::DATE AS order_date, count(*) AS orders,
       count_if({q.DELIVERED}) AS delivered_orders, count_if({q.CANCELLED}) AS cancelled_orders,
       sum(total_paid)::DECIMAL(18,2) AS total_paid
FROM cur GROUP BY 1, 2
"""

LATE_ORDERS_LIVE_SQL = """
WITH cur AS (SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
fd AS (SELECT order_id, arg_min(event_timestamp, (received_at, event_id)) AS delivered_at
       FROM delivery_events WHERE event_type = 'ORDER_DELIVERED' GROUP BY order_id),
j AS (SELECT city_id, promised_delivery_timestamp AS p, delivered_at FROM fd JOIN cur USING (order_id))
SELECT city_id, date_trunc('hour', p) + to_minutes((floor(minute(p) / 15) * 15)::BIGINT) AS window_start,
       count(*) AS delivered_orders, count_if(delivered_at > p) AS late_orders
FROM j GROUP BY 1, 2
"""
