"""Judge the quality of documents by rules that vote, weighted by how well they agree."""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from platewise.llm.rows import documents
from platewise.llm.scratch import stored

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: A word of letters, perhaps with marks inside and punctuation around.
PLAIN = r"(?<!\S)[\"'(«„“¿¡]?\p{L}[\p{L}\p{M}'’-]*[.,;:!?\"')»“”]{0,2}(?!\S)"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words() -> Column:
    """How many words lie in a 3-word window that the text has twice or more."""
    windows = F.col("windows")
    sorted_ = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    # In the sorted list equal windows are neighbours; each pair of them marks both places.
    pairs = F.zip_with(
        F.slice(F.col("sorted"), F.lit(1), F.size("sorted") - 1),
        F.slice(F.col("sorted"), F.lit(2), F.size("sorted") - 1),
        lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])),
    )
    places = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    covered = F.aggregate(
        places,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
    )
    return sorted_, covered["n"]


def text_counts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over every whole text, all by Spark's own functions within the row.

    ``n_words`` and ``word_chars`` are words and their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    one, ``n_repeat_words`` the words in 3-word windows found twice or more; further counts
    serve the rules. A null text has none of anything.
    """
    sorted_, covered = _repeated_words()
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    return (
        df.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .select(
            key,
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count("text", F.lit("[!?]{2}|[.]{4}")).cast("long").alias("n_shouts"),
            F.regexp_count("text", F.lit("[.!?](\\s|$)")).cast("long").alias("n_ends"),
            F.regexp_count("text", F.lit(PLAIN)).cast("long").alias("n_plain"),
            lines.alias("lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        )
        .select(
            "*",
            F.transform(
                F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))),
                lambda w, i: F.xxhash64(w, F.get("hashes", i + 1), F.get("hashes", i + 2)),
            ).alias("windows"),
        )
        .withColumn("repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
        .withColumn("sorted", F.when(F.col("repeats"), sorted_))
        .select(
            key,
            *COUNTS[:3],
            "n_capitals",
            "n_shouts",
            "n_ends",
            "n_plain",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.col("repeats"), covered).otherwise(0).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
        )
    )


def _objects(wrong: Column) -> Column:
    """A vote against a text where ``wrong`` holds; that it does not is no sign of quality."""
    return F.when(wrong, 0)


def rules() -> dict[str, Column]:
    """Each rule votes 1 for a good text, 0 for a bad one, or abstains with null."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    mean = F.col("word_chars") / words
    return {
        "symbols": _objects(F.col("n_symbols") > 0.1 * words),
        "capitals": _objects(F.col("n_capitals") > 0.3 * chars),
        "shouts": _objects(F.col("n_shouts") > 0.1 * words),
        "repeats": _objects(F.col("n_repeat_words") > 0.3 * words),
        "lines": _objects(F.col("n_dup_lines") > 0.3 * F.greatest("n_lines", F.lit(1))),
        "plain_words": F.when(F.col("n_plain") > 0.85 * words, 1).when(F.col("n_plain") < 0.7 * words, 0),
        "sentences": F.when(words <= 40 * F.col("n_ends"), 1).when(words > 100 * (F.col("n_ends") + 1), 0),
        "word_length": F.when(mean.between(3, 9), 1).when(~mean.between(2, 14), 0),
    }


#: What rules are expected to say of good and of bad texts (0, no vote, 1) before any is seen.
EXPECTED = {True: {0: 0.01, None: 0.39, 1: 0.6}, False: {0: 0.2, None: 0.5, 1: 0.3}}


def fit_votes(
    votes: dict[tuple, int], prior: float = 0.9, trust: float = 0.3, rounds: int = 50
) -> tuple[float, list[dict]]:
    """Estimate by expectation-maximisation how much each vote says, without any labels.

    ``votes`` counts documents by what the rules said of them. A document is good or bad;
    given that, rules vote independently. ``EXPECTED`` counts as much as a share ``trust`` of
    the documents, so that the two classes stay good and bad ones. Returns the log-odds of
    a good document before any vote and, for each rule, what each vote adds to them;
    an abstention adds or takes a little where it is more usual for one of the classes.
    """
    total = sum(votes.values()) + 1
    given = [{v[i] for v in votes} for i in range(len(next(iter(votes), ())))]
    share, rates = prior, [
        {side: {x: p[x] / sum(p[y] for y in own) for x in own} for side, p in EXPECTED.items()} for own in given
    ]
    first = rates
    for _ in range(rounds):
        weights = [{x: log(r[True][x] / r[False][x]) for x in r[True]} for r in rates]
        base = log(share / (1 - share))
        good = {v: _probability(base + sum(w[x] for w, x in zip(weights, v))) for v in votes}
        share = (sum(good[v] * n for v, n in votes.items()) + trust * total * prior) / (total * (1 + trust))
        rates = []
        for i, start in enumerate(first):
            seen = {
                side: {x: trust * total * (prior if side else 1 - prior) * p for x, p in start[side].items()}
                for side in (True, False)
            }
            for v, n in votes.items():
                seen[True][v[i]] += n * good[v]
                seen[False][v[i]] += n * (1 - good[v])
            rates.append({side: {x: n / sum(s.values()) for x, n in s.items()} for side, s in seen.items()})
    return log(share / (1 - share)), [{x: log(r[True][x] / r[False][x]) for x in r[True]} for r in rates]


def _probability(odds: float) -> float:
    return 1 / (1 + exp(-max(-500.0, min(500.0, odds))))


def judge_quality(df: DataFrame, threshold: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of every document, the probability that it is good, and whether to keep it.

    Rules vote or abstain; their weights are estimated from how often they agree over all
    documents (the driver receives one row for each combination of votes, at most three to
    the power of the number of rules). A document fails outright (``base_failed``) with
    fewer than 50 words or when over half its words lie in repeated 3-word windows; others
    are kept from ``threshold`` on. A null or empty text has no words and fails. Repeated
    rows are judged alike; columns besides ``key`` and ``text`` are left out.
    """
    asked = rules()
    counts = stored(text_counts(df, key, text), "text-counts").select("*", *(v.alias(k) for k, v in asked.items()))
    votes = {tuple(r)[:-1]: r["count"] for r in counts.groupBy(*asked).count().collect()}
    base, weights = fit_votes(votes)
    odds = F.lit(base)
    for name, w in zip(asked, weights):
        odds = odds + F.when(F.col(name) == 1, w.get(1)).when(F.col(name) == 0, w.get(0)).otherwise(w.get(None, 0.0))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counts.withColumn("base_failed", failed)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select(key, *COUNTS, "base_failed", (~failed & (F.col("quality") >= threshold)).alias("kept"), "quality")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(documents(spark, folder))
