"""Number the rows of a table in order, without a task that sees them all."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from platewise.llm.scratch import stored


def numbered(df: DataFrame, order: list[Column], by: str | None = None) -> DataFrame:
    """``df`` with ``place``: each row's position from 0 in the given order, counted anew for each
    value of ``by``, which must then lead the order.

    Rows are sorted by ranges and stored; only the number of rows in each part of the sorted table
    (and value of ``by``) comes to the driver. Rows that tie get different places.
    """
    at = F.monotonically_increasing_id()
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), "sorted")
    part = F.shiftright("_at", 33).alias("_part")
    group = F.col(by) if by else F.lit(0)
    counts = rows.groupBy(part, group.alias("_by")).agg(F.count("*"), F.min("_at")).collect()
    before, offsets = {}, []
    for number, value, n, first in sorted(counts, key=lambda r: r[0]):
        offsets.append((number, value, before.get(value, 0) - first))
        before[value] = before.get(value, 0) + n
    kind = to_arrow_type(df.schema[by].dataType) if by else pa.int32()
    columns = list(zip(*offsets)) or [()] * 3
    arrays = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), kind, pa.int64()))]
    shift = df.sparkSession.createDataFrame(pa.table(arrays, names=["_part", "_by", "_shift"]))
    found = rows.join(F.broadcast(shift), (part == F.col("_part")) & group.eqNullSafe(F.col("_by")))
    return found.select(*df.columns, (F.col("_at") + F.col("_shift")).alias("place"))
