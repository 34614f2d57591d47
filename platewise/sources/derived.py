"""Tables derived from the exports, written once and read by later jobs.

``Marketplace`` reads redemptions and financials from these tables when it is given their
paths, instead of deriving them again for each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.operators.orders import order_mart
from platewise.sources.tables import Marketplace


def store_orders(market: Marketplace, path: str) -> Marketplace:
    """Write the current orders to ``path``.

    The marketplace returned reads them from there: for jobs that go over the orders many times,
    which would otherwise reduce the whole feed each time.
    """
    market.current_orders.write.parquet(path)
    return Marketplace(market.spark, market.folder, orders_table=path)


def store_order_tables(market: Marketplace, path: str) -> Marketplace:
    """Write the current orders, their redemptions and financials under ``path``, each from the
    one before, and return the marketplace that reads them."""
    known = {"orders_table": f"{path}/orders_table"}
    store_orders(market, known["orders_table"])
    for name, store in (("redemptions_table", store_redemptions), ("financials_table", store_financials)):
        store(Marketplace(market.spark, market.folder, **known), f"{path}/{name}")
        known[name] = f"{path}/{name}"
    return Marketplace(market.spark, market.folder, **known)


def store_redemptions(market: Marketplace, path: str) -> DataFrame:
    """Write the promotion that each discounted order redeemed, and return the written table."""
    market.redemptions.write.parquet(path)
    return Marketplace(market.spark, market.folder, redemptions_table=path).redemptions


def store_financials(market: Marketplace, path: str) -> DataFrame:
    """Write the revenues, costs and margin of every order, and return the written table."""
    market.financials.write.parquet(path)
    return Marketplace(market.spark, market.folder, financials_table=path).financials


def store_order_mart(market: Marketplace, path: str, name: str, buckets: int = 200) -> DataFrame:
    """Write the wide order table as table ``name`` with its files at ``path``, and return it.

    It is bucketed and sorted by order, so that joins and aggregations by order read it without
    a shuffle. Choose ``buckets`` so that one of them fits a task.
    """
    mart = order_mart(
        market.current_orders, market.order_lines, market.delivery_events, market.order_issues,
        market.refunds, market.ratings, market.redemptions, market.financials,
    )
    mart = mart.repartition(buckets, "order_id")  # one file for each bucket
    mart.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", path).saveAsTable(name)
    return market.spark.table(name)
