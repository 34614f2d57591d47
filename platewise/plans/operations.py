"""Jobs over a folder of exports: delivery operations, customer experience, promotions
and unit economics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import delivery as dlv
from platewise.operators import economics as eco
from platewise.operators import experience as exp
from platewise.operators import lifecycle
from platewise.operators import promotions as promo
from platewise.operators.orders import first_delivered_orders
from platewise.sources import Marketplace


def delivery_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.delivery_timeliness(Marketplace(spark, folder).current_orders)


def peak_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.peak_comparison(Marketplace(spark, folder).current_orders)


def milestone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return dlv.milestone_coverage(m.delivery_events, m.current_orders)


def lifecycle_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return dlv.lifecycle_stage_times(m.delivery_events, m.current_orders)


def bottleneck_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return dlv.bottleneck_root_cause(m.delivery_events, m.current_orders)


def courier_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return dlv.courier_hourly_load(m.delivery_events, m.current_orders)


def courier_daily_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return dlv.courier_daily_utilisation(m.delivery_events, m.current_orders, m.couriers)


def event_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.event_arrival_lag(Marketplace(spark, folder).delivery_events)


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.approx_delivery_percentiles(Marketplace(spark, folder).current_orders)


def event_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return dlv.event_sequence_check(m.delivery_events, m.current_orders)


def rating_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return exp.rating_by_lateness(m.current_orders, m.ratings)


def issue_mix(spark: SparkSession, folder: str) -> DataFrame:
    return exp.issue_mix(Marketplace(spark, folder).order_issues)


def refunds_by_issue(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return exp.refunds_by_issue(m.order_issues, m.refunds)


def issues_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return exp.issues_by_rating(m.ratings, m.order_issues)


def rating_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return exp.rating_coverage(m.current_orders, m.ratings)


def issue_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return exp.issue_rate(m.current_orders, m.order_issues)


def refund_mix(spark: SparkSession, folder: str) -> DataFrame:
    return exp.refund_mix(Marketplace(spark, folder).refunds)


def lateness_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return exp.lateness_root_cause(
        m.current_orders, m.ratings, first_delivered_orders(m.current_orders)
    )


def rating_by_lateness_degree(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return exp.rating_by_lateness_degree(
        m.current_orders, m.ratings, first_delivered_orders(m.current_orders)
    )


def redemption_mix(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.redemption_mix(m.redemptions, m.promotions)


def promotion_dependence(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.promotion_dependence(m.diners, m.current_orders, m.redemptions)


def promoted_basket(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.promoted_basket(m.current_orders, m.redemptions)


def promoted_margin(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.promoted_margin(m.current_orders, m.redemptions, m.financials)


def promotion_reach(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.promotion_reach(m.current_orders, m.redemptions)


def promotion_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return promo.promotion_catalog(Marketplace(spark, folder).promotions)


def promotion_matched_comparison(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.promotion_matched_comparison(
        m.current_orders, m.restaurants, m.redemptions, m.financials
    )


def redemption_audit(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.redemption_audit(m.redemptions, m.current_orders, m.promotions)


def margin_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return eco.margin_by_segment(m.current_orders, m.restaurants, m.financials)


def margin_components(spark: SparkSession, folder: str) -> DataFrame:
    return eco.margin_components(Marketplace(spark, folder).financials)


def partner_cost_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return eco.partner_cost_by_segment(m.current_orders, m.couriers, m.financials)


def market_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return eco.market_unit_economics(m.current_orders, m.financials, m.cities)


def promotion_margin_impact(spark: SparkSession, folder: str) -> DataFrame:
    """The promoted-against-organic margin view, as read in unit-economics reviews."""
    return promoted_margin(spark, folder)


def promotion_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """The promoted-against-organic margin view, as read in root-cause reviews."""
    return promoted_margin(spark, folder)


def late_stage_attribution(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return dlv.late_stage_attribution(m.current_orders, m.delivery_events)


def loss_drivers(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return eco.loss_drivers(m.current_orders, m.financials)


def promotion_incrementality(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.promotion_incrementality(m.current_orders, m.redemptions)


def promotion_payback(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return lifecycle.promotion_payback(m.current_orders, m.promotions, m.redemptions, m.financials)


def city_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return lifecycle.city_bottlenecks(m.current_orders, m.cities, m.delivery_events, m.restaurant_status, m.restaurants)


def delivery_cost_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return lifecycle.delivery_cost_by_distance(m.current_orders, m.delivery_events, m.financials)


def promotion_return_by_type(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return promo.promotion_return_by_type(m.current_orders, m.restaurants, m.promotions, m.redemptions, m.financials)
