"""The current-order table: the order feed's batches, kept at one row per order.

A batch is reduced to its latest version of each order and appended as plain Parquet, so it
costs what it holds, however long the table has become. Reading keeps the version with the
greatest ``updated_at`` of each order. Batches may therefore arrive in any order or more than
once, and several writers may append at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.contracts import schema_of
from platewise.operators.orders import current_orders


def merge_order_batch(path: str, batch: DataFrame) -> None:
    """Add one batch of order versions to the table at ``path``."""
    current_orders(batch).write.mode("append").parquet(path)


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``: one row per order, in its latest version."""
    return current_orders(spark.read.schema(schema_of("food_orders")).parquet(path))


def compact_orders(spark: SparkSession, path: str, target: str) -> None:
    """Write the table to a new folder without superseded versions; merge into that one from then on."""
    read_current_orders(spark, path).write.parquet(target)


# The table after merging every version of the feed.
CURRENT_ORDERS_TABLE_SQL = (
    "SELECT * FROM food_orders "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"
)
