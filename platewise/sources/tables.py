"""Reading the marketplace exports and the derived tables every job shares."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from platewise.contracts import TABLE_NAMES, schema_of


def table_path(folder: str, table: str) -> str:
    """Location of one export inside a folder of Parquet exports."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one export with its declared schema.

    The schema is given, never inferred, so the scan reads only the columns a
    query uses and pushes its filters into the Parquet reader.
    """
    return spark.read.schema(schema_of(table)).parquet(table_path(folder, table))


#: The derived tables as written.
REDEMPTIONS_SCHEMA = "order_id BIGINT, promotion_id BIGINT, discount_amount DECIMAL(10,2)"
FINANCIALS_SCHEMA = "order_id BIGINT, " + ", ".join(
    f"{c} DECIMAL(10,2)"
    for c in ("restaurant_commission", "delivery_revenue", "service_fee", "advertising_revenue", "promotion_cost",
              "delivery_partner_cost", "payment_processing_cost", "support_cost", "contribution_margin")
)


class Marketplace:
    """Lazy access to the twelve exports in ``folder`` and to shared derived tables.

    Nothing is read until a DataFrame is used.  Derived tables (current orders,
    redemptions, financials) are built once per instance, so a job that uses
    them twice refers to the same plan and Spark can reuse its exchanges.

    Current orders are derived from the order feed (one shuffle of every version
    on order_id).  When a current-order table is maintained by upsert (see
    :mod:`platewise.sources.upserts`), pass its path as ``current_orders_table``
    and every report reads that table instead. Redemptions and financials are read from
    ``redemptions_table`` and ``financials_table`` if these paths are given, and orders from
    ``orders_table``, which holds one row for each.
    """

    def __init__(self, spark: SparkSession, folder: str, current_orders_table: str | None = None,
                 redemptions_table: str | None = None, financials_table: str | None = None,
                 orders_table: str | None = None):
        self.spark = spark
        self.folder = folder
        self.current_orders_table = current_orders_table
        self.redemptions_table = redemptions_table
        self.financials_table = financials_table
        self.orders_table = orders_table
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(f"unknown table {name!r}")
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def current_orders(self) -> DataFrame:
        if self.orders_table:
            return self.spark.read.schema(schema_of("food_orders")).parquet(self.orders_table)
        if self.current_orders_table:
            from platewise.sources.upserts import read_current_orders

            return read_current_orders(self.spark, self.current_orders_table)
        from platewise.operators.orders import current_orders

        return current_orders(self.table("food_orders"))

    @cached_property
    def redemptions(self) -> DataFrame:
        if self.redemptions_table:
            return self.spark.read.schema(REDEMPTIONS_SCHEMA).parquet(self.redemptions_table)
        from platewise.operators.derive import attribute_promotions

        return attribute_promotions(self.current_orders, self.table("promotions"))

    @cached_property
    def financials(self) -> DataFrame:
        if self.financials_table:
            return self.spark.read.schema(FINANCIALS_SCHEMA).parquet(self.financials_table)
        from platewise.operators.derive import build_order_financials

        return build_order_financials(
            self.current_orders,
            self.redemptions,
            self.table("refunds"),
            self.table("order_issues"),
        )


# Zoneless times inside JSON text keep their microseconds.
_JSON_TIME = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _csv_schema(table: str):
    """CSV holds flat text: a nested column travels as JSON text."""
    from pyspark.sql.types import StringType, StructField, StructType

    return StructType(
        [
            StructField(f.name, StringType()) if f.name == "addresses" else f
            for f in schema_of(table).fields
        ]
    )


def read_csv_export(spark: SparkSession, folder: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV export with its declared schema; an empty field is null.

    Padding inside values is kept, and quoted values may span lines
    with ``multi_line``, which makes one task read each file.
    The header must name the declared columns; a value that does not parse as
    its declared type fails the read.  Diner addresses arrive as JSON text and
    are parsed back into their nested type.
    """
    df = (
        spark.read.schema(_csv_schema(table))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .csv(f"{folder.rstrip('/')}/{table}")
    )
    if table == "diners":
        from pyspark.sql import functions as F

        addresses = [f for f in schema_of(table).fields if f.name == "addresses"][0].dataType
        df = df.withColumn("addresses", F.from_json("addresses", addresses, _JSON_TIME))
    return df


def write_csv_export(df: DataFrame, folder: str, table: str) -> None:
    """Write one table as headered CSV under ``<folder>/<table>`` (nested columns as JSON)."""
    from pyspark.sql import functions as F

    out = df.withColumn("addresses", F.to_json("addresses", _JSON_TIME)) if table == "diners" else df
    (
        out.write.option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder.rstrip('/')}/{table}")
    )


def write_parquet_export(df: DataFrame, folder: str, table: str) -> None:
    """Write one table as typed Parquet at ``<folder>/<table>.parquet``."""
    df.write.parquet(table_path(folder, table))


def register_views(market: Marketplace) -> list[str]:
    """Register the exports and the current orders as temporary views for ad-hoc SQL."""
    names = []
    for t in TABLE_NAMES:
        market.table(t).createOrReplaceTempView(t)
        names.append(t)
    market.current_orders.createOrReplaceTempView("current_orders")
    names.append("current_orders")
    return names
