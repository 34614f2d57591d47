"""Jobs over a folder of exports: customer behaviour, retention and restaurant performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import customers as cust
from platewise.operators import lifecycle
from platewise.operators import restaurants as rest
from platewise.operators import retention as ret
from platewise.operators.orders import (
    first_delivered_orders,
    restaurant_order_metrics,
    user_delivered_counts,
)
from platewise.sources import Marketplace


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return user_delivered_counts(m.diners, m.current_orders)


def _firsts(m: Marketplace) -> DataFrame:
    return first_delivered_orders(m.current_orders)


def _metrics(m: Marketplace) -> DataFrame:
    return restaurant_order_metrics(m.restaurants, m.current_orders)


def activation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return cust.activation_funnel(_counts(spark, folder))


def frequency_bands(spark: SparkSession, folder: str) -> DataFrame:
    return cust.frequency_bands(_counts(spark, folder))


def channel_quality(spark: SparkSession, folder: str) -> DataFrame:
    return cust.channel_quality(_counts(spark, folder))


def mobility_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return cust.mobility_comparison(_counts(spark, folder))


def membership_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return cust.membership_comparison(_counts(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_segments(_counts(spark, folder))


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    return cust.time_to_second_order(_firsts(Marketplace(spark, folder)))


def first_to_second_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return ret.first_to_second_conversion(Marketplace(spark, folder).current_orders)


def repeat_retention(spark: SparkSession, folder: str) -> DataFrame:
    return ret.repeat_retention(_firsts(Marketplace(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ret.cohort_retention(_firsts(m), m.cities)


def short_horizon_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ret.short_horizon_retention(_firsts(m), m.order_issues)


def retention_by_lateness_degree(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ret.retention_by_lateness_degree(_firsts(m), m.current_orders)


def restaurant_demand(spark: SparkSession, folder: str) -> DataFrame:
    return rest.restaurant_demand(_metrics(Marketplace(spark, folder)))


def restaurant_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return rest.restaurant_reliability(_metrics(Marketplace(spark, folder)))


def restaurant_ratings(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return rest.restaurant_ratings(_metrics(m), m.ratings)


def cuisine_performance(spark: SparkSession, folder: str) -> DataFrame:
    return rest.cuisine_performance(_metrics(Marketplace(spark, folder)))


def price_band_performance(spark: SparkSession, folder: str) -> DataFrame:
    return rest.price_band_performance(_metrics(Marketplace(spark, folder)))


def restaurant_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rest.restaurant_segments(_metrics(Marketplace(spark, folder)))


def volume_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return rest.volume_tiers(_metrics(Marketplace(spark, folder)))


def city_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return rest.city_liquidity(m.restaurant_status, m.restaurants)


def prep_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return rest.prep_time_percentiles(m.current_orders, m.restaurants, m.delivery_events)


def prep_time_by_city_and_peak(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return rest.prep_time_by_city_and_peak(m.current_orders, m.delivery_events, m.cities)


def prep_time_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return rest.prep_time_by_restaurant(m.current_orders, m.restaurants, m.delivery_events)


def late_share_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return rest.late_share_by_restaurant(m.current_orders, m.restaurants)


def refunds_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return rest.refunds_by_restaurant(m.current_orders, m.refunds, m.restaurants)


def cohort_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ret.cohort_lifetime_value(m.current_orders, m.financials)


def quoted_prep_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return rest.quoted_prep_accuracy(m.current_orders, m.restaurant_status, m.delivery_events)


def diner_churn(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return lifecycle.diner_churn(m.current_orders, m.diners)


def late_streak_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return lifecycle.late_streak_retention(m.current_orders, m.ratings)
