"""Jobs over a folder of exports: audit checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.contracts import TABLE_NAMES
from platewise.quality import checks as c
from platewise.sources import Marketplace


def _tables(m: Marketplace) -> dict[str, DataFrame]:
    return {t: m.table(t) for t in TABLE_NAMES}


def dq_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_row_counts(_tables(Marketplace(spark, folder)))


def dq_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_primary_keys(_tables(Marketplace(spark, folder)))


def dq_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_foreign_keys(_tables(Marketplace(spark, folder)))


def dq_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_required_fields(Marketplace(spark, folder).current_orders)


def dq_order_geography(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.dq_order_geography(m.current_orders, m.diners, m.restaurants)


def dq_duplicate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_duplicate_addresses(Marketplace(spark, folder).diners)


def dq_orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.dq_orders_without_items(m.current_orders, m.order_lines)


def dq_duplicate_items(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_duplicate_items(Marketplace(spark, folder).order_lines)


def dq_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_vocabularies(_tables(Marketplace(spark, folder)))


def dq_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_order_timestamps(Marketplace(spark, folder).current_orders)


def dq_lifecycle_fields(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_lifecycle_fields(Marketplace(spark, folder).current_orders)


def dq_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_order_totals(Marketplace(spark, folder).current_orders)


def dq_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_negative_amounts(Marketplace(spark, folder).current_orders)


def dq_excess_refunds(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.dq_excess_refunds(m.refunds, m.current_orders)


def dq_missing_delivery_event(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.dq_missing_delivery_event(m.current_orders, m.delivery_events)


def dq_terminal_events(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.dq_terminal_events(m.current_orders, m.delivery_events)


def dq_item_values(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_item_values(Marketplace(spark, folder).order_lines)


def dq_refund_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return c.dq_refund_amounts(Marketplace(spark, folder).refunds)


def dq_event_partners(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.dq_event_partners(m.delivery_events, m.current_orders, m.couriers)


def check_refund_links(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.check_refund_links(m.refunds, m.current_orders)


def check_issue_times(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.check_issue_times(m.order_issues, m.current_orders)


def check_rating_links(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.check_rating_links(m.ratings, m.current_orders, m.diners)


def dq_redemption_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (order, promotion) pairs among the redemptions attributed to orders."""
    return c.dq_redemption_pairs(Marketplace(spark, folder).redemptions)


def dq_financial_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order financial rows with a negative component."""
    return c.dq_financial_values(Marketplace(spark, folder).financials)


def dq_margin_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order financial rows whose margin does not add up."""
    return c.dq_margin_reconciliation(Marketplace(spark, folder).financials)


def dq_missing_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with no financial row."""
    m = Marketplace(spark, folder)
    return c.dq_missing_financials(m.current_orders, m.financials)


def check_user_dates(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return c.check_user_dates(m.diners, m.cities)
