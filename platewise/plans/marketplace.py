"""Jobs over a folder of exports: marketplace health, concentration, margin and derivations.

Each job takes a Spark session and the folder holding the Parquet exports and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import derive
from platewise.operators import marketplace as ops
from platewise.operators import orders
from platewise.sources import Marketplace


def market_health(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.market_health(m.current_orders, m.cities)


def market_growth(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.market_growth(m.current_orders, m.cities)


def city_engagement(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.city_engagement(m.current_orders, m.cities)


def city_supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.city_supply_demand(m.current_orders, m.restaurants, m.couriers, m.cities)


def demand_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return ops.demand_concentration(Marketplace(spark, folder).current_orders)


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.market_concentration(m.current_orders, m.cities)


def city_concentration(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.city_concentration(m.current_orders, m.cities)


def cuisine_concentration(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.cuisine_concentration(m.current_orders, m.restaurants)


def market_margin(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.market_margin(m.current_orders, m.financials, m.cities)


def market_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.market_scorecard(m.current_orders, m.restaurants, m.financials, m.cities)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ops.approx_active_users(m.current_orders, m.cities)


def price_orders(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return derive.price_orders(m.current_orders, m.order_lines)


def eligible_promotions(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return derive.eligible_promotions(m.current_orders, m.promotions)


def order_timing(spark: SparkSession, folder: str) -> DataFrame:
    return derive.order_timing(Marketplace(spark, folder).current_orders)


def acceptance_rates(spark: SparkSession, folder: str) -> DataFrame:
    return derive.acceptance_rates(Marketplace(spark, folder).restaurant_status)


def order_supply_stress(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return derive.order_supply_stress(m.current_orders, derive.acceptance_rates(m.restaurant_status))


def assign_zones(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return derive.assign_zones(m.diners, m.cities)


def order_base(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return orders.order_base(m.current_orders, m.cities, m.diners, m.restaurants)


def item_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return orders.item_order_summary(Marketplace(spark, folder).order_lines)
