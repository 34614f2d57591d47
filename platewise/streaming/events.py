"""Structured Streaming jobs over the courier event log.

The log arrives as Parquet files. Each job appends what it needs of every event to a Parquet
table through Spark's own file sink, whose log of committed files makes a restart resume
exactly. Reading such a table reduces it to one row per event or order, so late and repeated
events need no special care and no batch rewrites what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.contracts import EVENT_TYPES, column_names, schema_of

EVENT_COLUMNS = column_names("delivery_events")


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """An export in ``folder`` as a stream, read with its declared schema.

    Every file or folder of part files whose name begins with the table's name belongs to it.
    The read fails if there are none.
    """
    pattern = f"{folder.rstrip('/')}/{table}*.parquet"
    spark.read.schema(schema_of(table)).parquet(pattern)
    r = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(pattern)


def append_arrived(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append all rows that have arrived since the last run with this checkpoint."""
    sink = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    sink.trigger(availableNow=True).start().awaitTermination()


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event_id: its copy received first, and the number of ``copies``."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("e")
    found = log.groupBy("event_id").agg(first, F.count(F.lit(1)).alias("copies"))
    return found.select(*(c if c == "event_id" else F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS), "copies")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The event table at ``path``, without repeated copies."""
    return distinct_events(spark.read.schema(schema_of("delivery_events")).parquet(path))


def ingest_events(spark: SparkSession, folder: str, path: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the event log into the event table at ``path`` and return the table."""
    append_arrived(table_stream(spark, folder, "delivery_events", files_per_batch), path, checkpoint)
    return read_events(spark, path)


MILESTONE_COLUMNS = {
    "placed_at": "ORDER_PLACED",
    "accepted_at": "RESTAURANT_ACCEPTED",
    "assigned_at": "PARTNER_ASSIGNED",
    "picked_up_at": "ORDER_PICKED_UP",
    "delivered_at": "ORDER_DELIVERED",
    "cancelled_at": "ORDER_CANCELLED",
}

MILESTONE_EVENT_SCHEMA = "order_id BIGINT, event_id BIGINT, event_type STRING, event_timestamp TIMESTAMP_NTZ"


def order_milestones(log: DataFrame) -> DataFrame:
    """Per order, its earliest time of each milestone and the number of distinct events.

    Events are dealt out by order once; copies are dropped and milestones found within that.
    """
    times = [F.min(F.when(F.col("event_type") == t, F.col("event_timestamp"))).alias(c) for c, t in MILESTONE_COLUMNS.items()]
    events = log.repartition("order_id").groupBy("order_id", "event_id").agg(*times)
    return events.groupBy("order_id").agg(
        *(F.min(c).alias(c) for c in MILESTONE_COLUMNS), F.count(F.lit(1)).alias("events")
    )


def read_milestones(spark: SparkSession, path: str) -> DataFrame:
    """The milestones of every order whose events are stored at ``path``."""
    return order_milestones(spark.read.schema(MILESTONE_EVENT_SCHEMA).parquet(path))


def track_milestones(spark: SparkSession, folder: str, path: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream the events of known types into the table at ``path`` and return the orders' milestones."""
    events = table_stream(spark, folder, "delivery_events", files_per_batch)
    known = events.where(F.col("event_type").isin(list(EVENT_TYPES)))
    append_arrived(known.select("order_id", "event_id", "event_type", "event_timestamp"), path, checkpoint)
    return read_milestones(spark, path)


# The tables once the whole log has arrived.
DELIVERY_EVENTS_STREAM_SQL = """
SELECT event_id, arg_min_null(order_id, received_at) AS order_id, arg_min_null(partner_id, received_at) AS partner_id,
       arg_min_null(event_type, received_at) AS event_type, arg_min_null(event_timestamp, received_at) AS event_timestamp,
       arg_min_null(latitude, received_at) AS latitude, arg_min_null(longitude, received_at) AS longitude,
       min(received_at) AS received_at, count(*) AS copies
FROM delivery_events GROUP BY event_id
"""

ORDER_MILESTONES_STREAM_SQL = (
    "SELECT order_id, "
    + ", ".join(f"min(event_timestamp) FILTER (WHERE event_type = '{t}') AS {c}" for c, t in MILESTONE_COLUMNS.items())
    + ", count(DISTINCT event_id) AS events FROM delivery_events WHERE event_type IN ("
    + ", ".join(f"'{t}'" for t in EVENT_TYPES)
    + ") GROUP BY order_id"
)
