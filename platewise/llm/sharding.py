"""Deal documents into shards of equal row counts, with linked documents kept together.

Balanced label propagation: every document starts in a shard given by its id. In each round
linked documents see in which shard most of their neighbours are and move there, as far as that
shard has room. Documents without links are placed last and make all shards equally long.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from platewise.llm.places import numbered
from platewise.llm.rows import documents
from platewise.llm.scratch import stored

#: Moves into a shard are admitted or refused in this many lots.
LOTS = 1024


def _of(values: list[int], shard: str) -> Column:
    """The shard's entry in a list that has one for each shard."""
    return F.element_at(F.lit(values), F.col(shard) + 1)


def _moves(bundles: DataFrame) -> DataFrame:
    """For each bundle whose neighbours are mostly elsewhere, the shards that hold more of them.

    Shards that hold equally many are ranked by a hash of the link, so that all its documents
    agree on one of them and none swap places for ever.
    """
    votes = bundles.groupBy("link", "shard").agg(F.sum("n").alias("votes"))
    votes = votes.withColumn("rank", F.struct("votes", F.xxhash64("link", "shard")))
    here = votes.select("link", "shard", F.col("rank").alias("here"))
    there = votes.select("link", F.col("shard").alias("to"), F.col("rank").alias("there"))
    return bundles.join(here, ["link", "shard"]).join(there, "link").where("there > here")


def propagate(bundles: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """Move bundles (link, part, n, shard) towards the shards of their neighbours.

    No shard takes in more documents than its quota leaves room for. A link has at most one
    bundle for each shard, however many documents it has, so no join meets a large group.
    """
    for turn in range(rounds):
        load = {r.shard: r.n for r in bundles.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [q - load.get(s, 0) for s, q in enumerate(quotas)]
        wishes = _moves(bundles).where(F.col("n") <= _of(room, "to"))
        best = wishes.groupBy("link", "part").agg(F.max(F.struct("there", "to", "n")).alias("best"))
        lot = F.pmod(F.xxhash64("link", "part", F.lit(turn)), F.lit(LOTS)).cast("int")
        best = stored(best.select("link", "part", "best.to", "best.n", lot.alias("lot")), "moves")
        admitted, full = [0] * len(quotas), set()
        for to, lot, n in sorted(best.groupBy("to", "lot").agg(F.sum("n")).collect()):
            if to not in full and n <= room[to]:
                room[to] -= n
                admitted[to] = lot + 1
            else:
                full.add(to)
        if not any(admitted):
            break
        moved = best.where(F.col("lot") < _of(admitted, "to")).select("link", "part", "to")
        shard = F.coalesce("to", "shard").alias("shard")
        bundles = stored(bundles.join(moved, ["link", "part"], "left").select("link", "part", "n", shard), "bundles")
    return bundles


def shard_rows(df: DataFrame, link: Column, shards: int = 40, rounds: int = 30, key: str = "doc_id") -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place there, from 0 without gaps.

    Row counts of shards differ by one at most. Rows with an equal ``link`` are neighbours; a
    null links to nothing. A link with more rows than a shard holds fills as few shards as it
    can. Repeated rows and null keys are rows like any other. ``df`` should be narrow: it is
    stored and sorted. Columns of it named shard or slot are replaced.
    """
    start = F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), link.alias("link"), start.alias("part"))
    rows = stored(rows, "rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    linked = rows.where("link is not null").groupBy("link", "part").agg(F.count("*").alias("n"))
    several = linked.groupBy("link").agg(F.sum("n").alias("all")).where("all > 1").select("link")
    bundles = stored(linked.join(several, "link").withColumn("shard", F.col("part")), "bundles")
    placed = propagate(bundles, quotas, rounds).select("link", "part", "shard")

    # Rows without neighbours come last, under a shard number of their own.
    rows = rows.join(placed, ["link", "part"], "left").withColumn("shard", F.coalesce("shard", F.lit(shards)))
    rows = stored(numbered(rows, [F.col("shard"), F.col("link"), F.col("key")], by="shard"), "numbered")
    load = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    used = [min(load.get(s, 0), q) for s, q in enumerate(quotas)] + [0]
    # Rows beyond a quota and rows without neighbours queue for the free places of all shards.
    queued = [0, *accumulate(load.get(s, 0) - used[s] for s in range(shards))]
    free = [0, *accumulate(q - u for q, u in zip(quotas, used))]

    beyond = F.col("place") - _of(used, "shard")
    rows = rows.withColumn("turn", F.when(beyond >= 0, beyond + _of(queued, "shard")))
    to = F.size(F.filter(F.lit(free[1:]), lambda end: end <= F.col("turn")))
    rows = rows.withColumn("to", F.when(F.col("turn").isNotNull(), to))
    slot = F.when(F.col("to").isNull(), F.col("place")).otherwise(F.col("turn") - _of(free, "to") + _of(used, "to"))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")]
    return rows.select(*kept, F.coalesce("to", "shard").alias("shard"), slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards; documents with equal texts are neighbours."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_a"),
        F.xxhash64(F.lit(1), text).alias("_b"),
    )
    found = shard_rows(docs, F.struct("_a", "_b"))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
