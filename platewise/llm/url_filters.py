"""Allow or block pages by their url, trying only rules whose rarest word the url contains."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from platewise.llm.rows import pages


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path. Every url that it fits must contain each of
    ``words`` between characters other than letters and digits. Rules of a site take
    precedence over others, and longer names over shorter ones."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool = False


def site_rule(site: str, verdict: str) -> Rule:
    """A rule such as ``example.net/en/``: that host and its subdomains, below that path."""
    host, _, path = site.partition("/")
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())  # the last one may go on in a url
    words = re.findall("[a-z0-9]+", host.lower()) + whole
    pattern = r"^([^/]*\.)?\Q" + site.replace("\\E", "") + r"\E"
    return Rule(site, verdict, pattern, tuple(words), True)


def pattern_rule(pattern: str, verdict: str = "block") -> Rule:
    """A rule as filter lists write them, for a host and path in any case.

    ``*`` stands for any characters, ``^`` for one that is no letter or digit, or either end.
    ``||`` in front begins at the host or below one of its dots, ``|`` in front or behind holds
    at that end. Words that the pattern leaves open at a side may go on in a url and do not
    count as words of the rule.
    """
    front = re.match(r"\|{0,2}", pattern)[0]
    body = pattern[len(front) :].removesuffix("|")
    end = pattern[len(front) + len(body) :]
    parts = {"*": ".*", "^": "([^a-z0-9]|^|$)"}
    regex = {"||": r"^([^/]*\.)?", "|": "^", "": ""}[front] + "".join(parts.get(c) or re.escape(c) for c in body)
    edged = (front and "^" or "*") + body.lower() + (end and "^" or "*")
    words = re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", edged)
    return Rule(pattern, verdict, f"(?is){regex}" + ("$" if end else ""), tuple(words))


#: What a general crawl leaves out or lets in by site.
SITES = [
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
]
#: Words of gambling, adult and spam sites.
WORDS = [
    pattern_rule(f"^{w}^")
    for w in ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "nude", "poker",
              "porn", "replica", "sex", "slots", "torrent", "viagra", "warez", "xxx")
]


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; A to Z in lower case."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """The host, path, fitting rule and verdict of every row's url.

    Rules are indexed by the one of their words that the fewest urls contain. The words of a
    url fetch candidates from that index, and only those run their regular expression. Of
    the rules that fit, a site's wins over others, then the longest, then the first by name.
    ``rule`` names the winning site rule and ``pattern`` the winning rule of another kind;
    where none fits, both are null and the verdict is ``allow``. Null urls and urls without
    ``://`` have an empty host and path. Repeated rows are judged alike; columns besides
    ``key`` and ``url`` are left out.
    """
    spark = df.sparkSession
    if any(not r.words for r in rules):
        raise ValueError("each rule needs a word that all urls it fits contain")
    # A null url meets no rule; its own key spares the join one large group of nulls.
    own = F.concat(F.lit("\0"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    rows = df.select(key, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).withColumn(
        "at", F.coalesce(F.nullif(F.concat("host", "path"), F.lit("")), own)
    )
    fields = "name string, verdict string, pattern string, words array<string>, site boolean"
    columns = zip(*((r.name, r.verdict, r.pattern, list(r.words), r.site) for r in rules)) if rules else [()] * 5
    kinds = to_arrow_schema(_parse_datatype_string(fields))
    # Of a local table Spark knows the size, and so how best to join it.
    listed = spark.createDataFrame(pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.types)], kinds.names))

    split = F.array_distinct(F.split(F.lower("at"), "[^a-z0-9]+"))
    found = rows.select("at").distinct().select("at", F.explode(split).alias("word"))
    wanted = listed.select("name", F.explode("words").alias("word"))
    seen = found.join(wanted.select("word").distinct(), "word").groupBy("word").count()
    rarest = (
        wanted.join(seen, "word", "left")
        .groupBy("name")
        .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    )
    index = listed.drop("words").join(rarest, "name")
    precedence = F.struct(~F.col("site"), -F.length("name"), "name")
    best = (
        found.join(index, "word")
        .where(F.regexp_like("at", F.col("pattern")))
        .groupBy("at")
        .agg(F.min_by(F.struct("name", "verdict", "site"), precedence).alias("best"))
    )
    return rows.join(best, "at", "left").select(
        key,
        "host",
        "path",
        F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("best.site"), F.col("best.name")).alias("pattern"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, judged by its url alone."""
    return judge_urls(pages(spark, folder), SITES + WORDS)
