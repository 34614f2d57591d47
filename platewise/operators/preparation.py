"""Predict how long a restaurant will take to prepare an order, from orders of the past.

The model is a linear regression on what is known when an order is placed: the time promised to
the diner, the restaurant's own record and the demand window. It is trained on what had been
recorded before a cutoff and stored, so that later orders are predicted without training.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions import demand_window, elapsed_minutes, minutes_crossed
from platewise.operators.orders import current_orders, order_milestones

DEFAULT_CUTOFF = "2025-10-01 00:00:00"
#: A restaurant's record counts as much as the overall mean once it has this many orders.
TYPICAL_ORDERS = 50
FEATURES = ["promised_minutes", "usual_minutes", "peak"]


def prep_minutes(events: DataFrame) -> DataFrame:
    """Per order with both events, the minute boundaries from acceptance to pick-up."""
    times = order_milestones(events, {"accepted_at": "RESTAURANT_ACCEPTED", "picked_up_at": "ORDER_PICKED_UP"}).dropna()
    return times.select("order_id", minutes_crossed("accepted_at", "picked_up_at").alias("actual_minutes"))


def _features(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Orders with what the model looks at. A restaurant without a record is taken to be usual."""
    usual = records.where("restaurant_id IS NULL").select("minutes").scalar()
    known = records.where("restaurant_id IS NOT NULL").withColumnRenamed("minutes", "own")
    rows = orders.join(known, "restaurant_id", "left").select(
        orders["*"],
        elapsed_minutes("order_timestamp", "promised_delivery_timestamp").alias("promised_minutes"),
        F.coalesce("own", usual).alias("usual_minutes"),
        (demand_window() == "PEAK").cast("double").alias("peak"),
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def train_prep_model(food_orders: DataFrame, events: DataFrame, path: str, cutoff: str = DEFAULT_CUTOFF) -> None:
    """Train on orders and events recorded before ``cutoff`` and store the model under ``path``.

    Restaurants are reduced to one row each before they meet their orders again. Training fails
    if no order before the cutoff has a known preparation time.
    """
    before = F.lit(cutoff).cast("timestamp_ntz")
    orders = current_orders(food_orders.where(F.col("updated_at") < before)).where(F.col("order_timestamp") < before)
    past = orders.join(prep_minutes(events.where(F.col("received_at") < before)), "order_id")
    total = past.groupBy("restaurant_id").agg(F.sum("actual_minutes").alias("sum"), F.count(F.lit(1)).alias("n"))
    usual = past.agg(F.avg("actual_minutes").alias("minutes"))
    mean = usual.scalar()
    own = ((F.col("sum") + TYPICAL_ORDERS * mean) / (F.col("n") + TYPICAL_ORDERS)).alias("minutes")
    records = total.where("restaurant_id IS NOT NULL").select("restaurant_id", own)
    records = records.unionByName(usual.select(F.lit(None).cast("bigint").alias("restaurant_id"), "minutes"))
    records.write.parquet(f"{path}/restaurants")
    known = _features(past, past.sparkSession.read.parquet(f"{path}/restaurants"))
    LinearRegression(labelCol="actual_minutes", regParam=0.01, elasticNetParam=0.0).fit(known).write().save(f"{path}/regression")


def predict_prep_minutes(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """``orders`` with ``predicted_minutes`` by the model stored under ``path``; never negative."""
    model = LinearRegressionModel.load(f"{path}/regression")
    rows = model.transform(_features(orders, spark.read.parquet(f"{path}/restaurants")))
    return rows.select(*orders.columns, F.greatest("prediction", F.lit(0.0)).alias("predicted_minutes"))
