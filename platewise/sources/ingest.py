"""Ingesting raw exports: typed read, conform, and split into accepted and quarantined rows;
and publishing the conformed tables once validation is clean."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platewise.contracts import REQUIRED_COLUMNS, TABLE_NAMES, key_of, schema_of
from platewise.sources.tables import read_table, table_path, write_csv_export

# Table writes submitted at once.  Each write is its own distributed job; running
# a few together keeps executors busy while a large table's last tasks finish.
PARALLEL_WRITES = 4


def run_writes(writes: list[Callable[[], None]], parallel: int = PARALLEL_WRITES) -> None:
    """Run independent Spark writes from a few driver threads; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()


class MissingColumnError(ValueError):
    """An export lacks a declared column."""


def require_columns(raw: DataFrame, table: str) -> StructType:
    """The declared schema, after checking that ``raw`` has every declared column."""
    declared = schema_of(table)
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks declared columns: {', '.join(missing)}")
    return declared


def conform(raw: DataFrame, table: str) -> DataFrame:
    """Declared columns in declared order, each converted to its declared type.

    Extra columns are dropped; a missing column raises :class:`MissingColumnError`.
    A value that cannot be converted becomes null and is reported by
    :func:`tag_rows`.
    """
    declared = require_columns(raw, table)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared.fields])


def tag_rows(raw: DataFrame, table: str) -> DataFrame:
    """Conformed rows with ``quarantine_reason``: null for an accepted row, else the
    failed checks (null key, null promised column, unreadable value), comma-joined."""
    declared = require_columns(raw, table)
    paired = raw.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared.fields],
        *[F.col(f.name).isNotNull().alias(f"_had_{i}") for i, f in enumerate(declared.fields)],
    )
    reasons = [F.when(F.col(key_of(table)).isNull(), F.lit("null_key"))]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED_COLUMNS[table]]
    reasons += [
        F.when(F.col(f"_had_{i}") & F.col(f.name).isNull(), F.lit(f"unreadable_{f.name}"))
        for i, f in enumerate(declared.fields)
    ]
    reason = F.concat_ws(",", F.array_compact(F.array(*reasons)))
    return paired.select(
        *declared.fieldNames(), F.when(reason != "", reason).alias("quarantine_reason")
    )


def _ingested_schema(table: str) -> StructType:
    return StructType(
        schema_of(table).fields
        + [StructField("quarantine_reason", StringType()), StructField("ingest_status", StringType())]
    )


def ingest_table(spark: SparkSession, folder: str, table: str, out: str) -> None:
    """Read one raw export, tag its rows and write them in one pass to
    ``<out>/<table>/ingest_status=accepted|quarantined``."""
    raw = spark.read.parquet(table_path(folder, table))
    tagged = tag_rows(raw, table).withColumn(
        "ingest_status", F.when(F.col("quarantine_reason").isNull(), "accepted").otherwise("quarantined")
    )
    tagged.write.partitionBy("ingest_status").parquet(f"{out.rstrip('/')}/{table}")


def accepted_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The accepted, typed rows of one ingested table."""
    return (
        spark.read.schema(_ingested_schema(table))
        .parquet(f"{out.rstrip('/')}/{table}")
        .where(F.col("ingest_status") == "accepted")
        .select(*schema_of(table).fieldNames())
    )


def ingest_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Per table: the rows of its export in ``folder``, and those accepted and quarantined as read
    back from ``out``. A row that was lost on the way shows as a difference."""
    frames = []
    for t in TABLE_NAMES:
        written = spark.read.schema(_ingested_schema(t)).parquet(f"{out.rstrip('/')}/{t}")
        source = spark.read.parquet(table_path(folder, t)).agg(F.count(F.lit(1)))
        frames.append(
            written.agg(
                F.count_if(F.col("ingest_status") == "accepted").alias("rows_accepted"),
                F.count_if(F.col("ingest_status") == "quarantined").alias("rows_quarantined"),
            ).select(F.lit(t).alias("table_name"), source.scalar().alias("rows_read"), "rows_accepted", "rows_quarantined")
        )
    report = frames[0]
    for f in frames[1:]:
        report = report.unionByName(f)
    return report


def ingest_raw_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Ingest all twelve exports from ``folder`` into ``out`` and return the counts."""
    run_writes([lambda t=t: ingest_table(spark, folder, t, out) for t in TABLE_NAMES])
    return ingest_report(spark, folder, out)


def publish_tables(
    spark: SparkSession, folder: str, out: str, report: DataFrame, fmt: str = "parquet"
) -> DataFrame:
    """Write the conformed exports to ``<out>/<table>`` only if ``report`` (a validation
    report with a ``violations`` column) sums to zero.

    ``fmt`` is ``parquet`` (typed) or ``csv`` (headered text, nested columns as
    JSON, readable with :func:`platewise.sources.read_csv_export`).  Returns per
    table the violations found against it and whether it was published.
    Publishing is all or nothing: the tables are written first and the marker
    ``<out>/_published`` (one JSON row per table with its format) last, so a run
    that fails part way leaves no marker and readers that require it never see
    a partial set (see :func:`published_tables`).
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported publish format: {fmt}")
    per_table = report.groupBy("table_name").agg(F.sum("violations").cast("bigint").alias("violations"))
    # The report is a few hundred counts at most; evaluate it once and decide here.
    counts = per_table.collect()
    clean = sum(r.violations or 0 for r in counts) == 0
    if clean:

        def write(t: str) -> None:
            df = read_table(spark, folder, t)
            if fmt == "csv":
                write_csv_export(df, out, t)
            else:
                df.write.parquet(f"{out.rstrip('/')}/{t}")

        run_writes([lambda t=t: write(t) for t in TABLE_NAMES])
        spark.createDataFrame([(t, fmt) for t in TABLE_NAMES], "table_name string, format string").coalesce(
            1
        ).write.json(f"{out.rstrip('/')}/_published")
    return spark.createDataFrame(
        [(r.table_name, r.violations, clean) for r in counts],
        "table_name string, violations bigint, published boolean",
    )


def published_tables(spark: SparkSession, out: str) -> list[str]:
    """Tables of a completed publication under ``out``; empty when none completed."""
    from pyspark.errors import AnalysisException

    try:
        rows = spark.read.schema("table_name string, format string").json(f"{out.rstrip('/')}/_published").collect()
    except AnalysisException:
        return []
    return sorted(r.table_name for r in rows)


def _quarantine_predicate_sql(table: str) -> str:
    cols = [key_of(table), *REQUIRED_COLUMNS[table]]
    return " OR ".join(f"{c} IS NULL" for c in dict.fromkeys(cols))


# Reference counts of an ingestion run (Parquet exports carry their declared types).
INGEST_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) - count_if({_quarantine_predicate_sql(t)}) "
    f"AS rows_accepted, count_if({_quarantine_predicate_sql(t)}) AS rows_quarantined FROM {t}"
    for t in TABLE_NAMES
)
