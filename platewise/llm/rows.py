"""Run a per-row function over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


#: Caches that workers fill, and the work that they were last filled for.
_caches: list[Callable] = []
_work: list[str] = []


def kept_by_worker(make: Callable) -> Callable:
    """Cache what ``make`` returns in each worker, until the worker turns to other work."""
    cached = lru_cache(maxsize=1)(make)
    _caches.append(cached)
    return cached


def begin(work: str) -> None:
    """Free what this worker has kept for other work, before a task starts."""
    if _work != [work]:
        _work[:] = [work]
        for cached in _caches:
            cached.cache_clear()


def map_rows(
    df: DataFrame, keys: list[str | Column], value: str | Column, make: Callable, schema: str
) -> DataFrame:
    """The key columns of each row with what a function makes of its value.

    ``make`` runs once a task and returns a function from one value (None for null)
    to a tuple with the fields of ``schema``. Other columns of ``df`` are not read,
    so their names cannot clash. A value inside a key, such as ``document.text`` beside
    ``document``, is read from there and not sent twice.
    """
    key, _, inner = value.partition(".") if isinstance(value, str) else ("", "", "")
    inside = bool(inner) and key in keys
    rows = df.select(*keys) if inside else df.select(*keys, value)
    fields = _parse_datatype_string(schema)
    kinds = list(to_arrow_schema(fields).types)
    kept = len(keys)
    out = StructType(rows.schema.fields[:kept] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin(f"{make.__module__}.{make.__qualname__}")
        of = make()
        for batch in batches:
            values = pc.struct_field(batch.column(keys.index(key)), inner) if inside else batch.column(kept)
            made = [of(x.as_py()) for x in values]
            columns = list(zip(*made)) if made else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                batch.columns[:kept] + [pa.array(c, k) for c, k in zip(columns, kinds)], names=out.names
            )
        # A worker may wait long for its next task; Arrow would keep the memory of freed batches.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, out)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: one row per document (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled pages: page_id, url, html."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def text_key(column: str = "text") -> Column:
    """128 bits that tell one text from another."""
    return F.struct(F.xxhash64(column).alias("a"), F.xxhash64(F.lit(1), column).alias("b"))
