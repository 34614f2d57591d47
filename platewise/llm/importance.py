"""Draw documents that resemble a target collection, by hashed word sequences.

Each document is weighed by how much more frequent its word sequences are in the target than in
the corpus, and drawn without replacement with a chance in proportion to that. Sequences are
hashed into buckets; their CRCs follow from two stored checksums each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from platewise.llm.byte_words import byte_classes, find_words, text_groups
from platewise.llm.crc import RunningCrc
from platewise.llm.places import numbered
from platewise.llm.rows import documents
from platewise.llm.scratch import stored

#: Words are runs of letters, digits and characters beyond ASCII.
CLASSES = byte_classes(spaces=bytes(b for b in range(128) if not chr(b).isalnum()))


def _features(df: DataFrame, words: int, buckets: int) -> DataFrame:
    """The buckets of all runs of 1 to ``words`` words of each text, packed, and its word count.

    The last column of ``df`` holds the texts; the others are kept.
    """
    kind = np.min_scalar_type(buckets - 1)
    schema = df.drop(df.columns[-1]).schema.add("n_words", "long").add("features", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_groups(batch.column(batch.num_columns - 1)):
                found = find_words(texts, CLASSES)
                crc, parts, owners = RunningCrc(found.data), [], []
                for n in range(1, words + 1):
                    first = found.runs(n)
                    parts.append((crc.between(found.start[first], found.end[first + n - 1]) % buckets).astype(kind))
                    owners.append(found.text[first])
                features, owner = np.concatenate(parts), np.concatenate(owners)
                if words > 1:
                    features = features[np.argsort(owner, kind="stable")]
                ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
                packed = pa.array([x.tobytes() for x in np.split(features, ends)], pa.binary())
                count = pa.array(np.bincount(found.text, minlength=len(texts)))
                kept = [c[rows.start : rows.stop] for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, count, packed], names=schema.names)

    return df.mapInArrow(run, schema)


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all rows."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), kind), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counted = features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths of a nat."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = ((b + 1) * (s + n) / ((a + 1) * (t + n)) for a, b in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio])


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each row's number of features and the sum of their gains, in place of the features."""
    shared = features.sparkSession.sparkContext.broadcast(gains)
    kind = np.min_scalar_type(len(gains) - 1)
    schema = features.drop("features").schema.add("n_features", "long").add("weight", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(row.as_py(), kind) for row in batch.column(batch.num_columns - 1)]
            made = [pa.array([len(x) for x in rows], pa.int64()), pa.array([int(shared.value[x].sum()) for x in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=schema.names)

    return features.mapInArrow(run, schema)


def chance(key: Column, seed: int) -> Column:
    """A document's draw from a Gumbel distribution, in thousandths, fixed by its key and a seed."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))


def resample(
    df: DataFrame,
    target: DataFrame,
    words: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's key, n_features, weight, score and rank among those drawn (from 1).

    Drawn are ``percent`` of the documents with ``least_words`` words or more, those with the
    highest score; ties go to the smaller key. The others have no rank. Null and empty texts
    have no features and weigh 0. Repeated rows are drawn one by one. An empty target makes
    rare words weigh more. Only the counts of buckets come to the driver.
    """
    known = stored(_features(df.select(F.col(key).alias("key"), text), words, buckets), "features")
    wanted = _features(target.select(text), words, buckets)
    gains = bucket_gains(_bucket_counts(known, buckets), _bucket_counts(wanted, buckets))
    scored = _weights(known, gains).withColumn("score", F.col("weight") + chance(F.col("key"), seed))
    scored = stored(scored, "scored")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    order = [able.desc(), F.col("score").desc(), F.col("key").asc_nulls_last()]
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).cast("long").alias("rank")
    return numbered(scored, order).select(F.col("key").alias(key), "n_features", "weight", "score", rank)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that is most like the benchmark's passages, by weighted draw."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
