"""Exchange all tables as CSV files, and describe what arrived.

CSV is flat, so the diners' nested addresses travel as a table of their own. Fields are quoted
where their text needs it and quotes are doubled, the form that spreadsheets and databases read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.contracts import TABLE_NAMES, schema_of
from platewise.sources.tables import Marketplace

_TEXT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
#: A file with line breaks in its fields is read by one task, so files must stay small.
ROWS_PER_FILE = 1_000_000


def flat_tables(market: Marketplace) -> dict[str, DataFrame]:
    """The exports without nested columns: diners' addresses are rows of ``addresses``."""
    found = {t: market.table(t) for t in TABLE_NAMES}
    entries = found["diners"].select("user_id", F.explode("addresses").alias("a")).where("a IS NOT NULL")
    found["diners"] = found["diners"].drop("addresses")
    return found | {"addresses": entries.select("user_id", "a.*")}


def flat_schema(table: str) -> StructType:
    """The declared columns of a table as it is exchanged."""
    diners = schema_of("diners")
    if table == "addresses":
        return StructType([diners["user_id"], *diners["addresses"].dataType.elementType.fields])
    return StructType([f for f in schema_of(table).fields if f.name != "addresses"])


def export_csv(market: Marketplace, folder: str) -> None:
    """Write every table to ``<folder>/<table>`` as CSV with a header row."""
    for table, rows in flat_tables(market).items():
        rows.write.options(**_TEXT).option("maxRecordsPerFile", ROWS_PER_FILE).csv(f"{folder}/{table}")


def import_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables that :func:`export_csv` wrote, with their declared types.

    Empty fields are null; empty text is therefore null as well. A field that does not parse
    as its type fails the read.
    """
    reader = lambda t: spark.read.options(**_TEXT, multiLine=True, enforceSchema=False, mode="FAILFAST").schema(flat_schema(t))
    return {t: reader(t).csv(f"{folder}/{t}") for t in (*TABLE_NAMES, "addresses")}


def column_profile(table: str, rows: DataFrame) -> DataFrame:
    """Per column of a table: its rows, non-null values and distinct values.

    Values are counted one by one before they are counted per column, so a frequent value
    is one row a task and no task holds all values of a column.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in rows.columns))
    counted = rows.select(F.inline(values)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    columns = rows.sparkSession.range(1).select(F.explode(F.lit(rows.columns)).alias("column_name"))
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null_values"),
        F.count("value").alias("distinct_values"),
    )
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "non_null_values", "distinct_values")]
    return columns.join(profile, "column_name", "left").select(F.lit(table).alias("table_name"), "column_name", *known)


def exchange_tables(market: Marketplace, folder: str) -> DataFrame:
    """Export all tables to ``folder``, read them back and describe every column that arrived."""
    export_csv(market, folder)
    return reduce(DataFrame.unionByName, (column_profile(t, rows) for t, rows in import_csv(market.spark, folder).items()))


_FLAT = {t: f"SELECT * FROM {t}" for t in TABLE_NAMES} | {
    "diners": "SELECT * EXCLUDE (addresses) FROM diners",
    "addresses": "SELECT user_id, unnest(a) FROM (SELECT user_id, unnest(addresses) AS a FROM diners) WHERE a IS NOT NULL",
}

EXCHANGE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, name AS column_name, count(*) AS row_count, count(nullif(value, '')) AS non_null_values, "
    f"count(DISTINCT nullif(value, '')) AS distinct_values "
    f"FROM (SELECT COLUMNS(*)::VARCHAR FROM ({rows})) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*))) GROUP BY name"
    for table, rows in _FLAT.items()
)
