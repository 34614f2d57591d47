"""Turn raw documents into packed training sequences, one stage at a time.

Each stage takes the documents that the one before it kept and returns documents again, with
the columns of the input; the last returns the places of all pieces in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from platewise.llm import language_id, near_duplicates, packing, quality_rules, repeats
from platewise.llm.rows import documents
from platewise.llm.scratch import stored


def _whole(docs: DataFrame) -> DataFrame:
    """Every document as the key of its own text, to take it through an operator."""
    return docs.selectExpr("struct(*) AS document", "text")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language: no letters, or no clear winner among languages.

    Null and empty texts have no letters. Repeated rows are judged alike. Without labelled
    texts no language is known, and nothing is left.
    """
    whole = docs.select(F.struct("*").alias("document"))
    found = language_id.identify(whole, language_id.train(docs), "document", "document.text")
    return found.where("lang_pred != 'und' and score >= 0.5").select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them. Repeated
    rows are judged alike."""
    return quality_rules.judge_quality(_whole(docs), key="document").where("kept").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies, that with the smallest doc_id (a null
    is smallest). Of repeated rows one stays. Texts without words are like no other and stay."""
    known = {"_id": F.coalesce("doc_id", F.lit(-(2**63)))}
    firsts = near_duplicates.near_duplicates(docs).where("first").withColumns(known).select("_id", F.col("hash").alias("_hash"))
    rows = docs.withColumns({**known, "_hash": F.xxhash64("text")})
    return rows.join(firsts, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that earlier documents, or earlier parts of the same
    one, have; drop documents of which nothing is left, null and empty texts among them."""
    cut = repeats.remove_repeats(docs, as_text=True).withColumn("text", F.col("kept")).where("trim(text) != ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens. A null or empty text is its end mark alone.

    Pieces are stored first. Else each task would have two Python workers, one to encode and one
    to pack, and an executor would hold the words of the first while later stages use the second.
    """
    return packing.pack(stored(packing.token_pieces(docs), "pieces"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeats", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; what each returns is stored for the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
