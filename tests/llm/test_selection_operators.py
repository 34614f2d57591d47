"""Sharding, importance resampling and collocations against brute force.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import byte_words, collocations, importance, sharding
from platewise.llm.crc import RunningCrc

SCHEMA = "doc_id long, text string, lang string, shard int, place string"


def made_up_texts(seed, n, words="ab ba of the New york Straße x1 漢字 it's".split()):
    r = random.Random(seed)
    glue = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "\r\n", "! "]
    return ["".join(r.choice(words) + r.choice(glue) for _ in range(r.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " ", ".", "word " * 400, "x" * 5000, "same", "same", *made_up_texts(1, 120)]
    rows = [(i, t, [None, "en", "de"][i % 3], 1, "p") for i, t in enumerate(texts)]
    return rows + [rows[20]] * 3 + [(None, "no key no key", "en", 1, "p")]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_checksums_of_parts_follow_from_stored_prefixes():
    r = random.Random(2)
    for size in (1, 63, 64, 65, 129, 20_000):
        data = np.frombuffer(r.randbytes(size), np.uint8)
        ends = np.sort([[r.randint(0, size), r.randint(0, size)] for _ in range(300)])
        want = [zlib.crc32(data[i:j].tobytes()) for i, j in ends]
        assert RunningCrc(data).between(ends[:, 0], ends[:, 1]).tolist() == want


def test_resampling_equals_brute_force(spark, docs):
    target = made_up_texts(3, 9) + [None]
    n, percent, least = 50, 30, 5
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    def features(text):
        w = words(text)
        grams = [" ".join(w[i : i + k]) for k in (1, 2) for i in range(len(w) - k + 1)]
        return Counter(zlib.crc32(g.encode()) % n for g in grams)

    corpus, wanted = sum((features(d[1]) for d in docs), Counter()), sum(map(features, target), Counter())
    s, t = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + n) / ((corpus[b] + 1) * (t + n)))) for b in range(n)}
    scored = []
    for key, text, *_ in docs:
        h = int(hashlib.sha256(f"5:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * c for b, c in features(text).items())
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((len(words(text)) >= least, score, math.inf if key is None else key, features(text).total(), weight))
    drawn = sum(x[0] for x in scored) * percent // 100
    scored.sort(key=lambda x: (not x[0], -x[1], x[2]))
    want = Counter((None if k == math.inf else k, f, w, x, i + 1 if i < drawn else None) for i, (_, x, k, f, w) in enumerate(scored))

    targets = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(spark.createDataFrame(docs, SCHEMA), targets, 2, n, percent, least, 5)
    assert Counter(map(tuple, found.collect())) == want


def test_resampling_of_empty_tables(spark, docs, empty):
    assert importance.resample(empty, empty).count() == 0
    found = importance.resample(spark.createDataFrame(docs, SCHEMA), empty, least_words=1)
    assert found.count() == len(docs) and found.where("rank = 1").count() == 1


def expected_collocations(docs, least, most, share, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, most + 1) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        kept = []
        for p, a in able.items():
            if not any(len(q) > len(p) and 100 * b >= share * a and inside(p, q) for q, b in able.items()):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for i, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top]):
            out.add((lang, i + 1, phrase.decode(), -a, l, r, total, -score))
    return out


@pytest.mark.parametrize("words,bits,table_bits", [(3, 64, 1 << 27), (4, 6, 1 << 15)])
def test_collocations_equal_brute_force(spark, docs, words, bits, table_bits):
    """With fingerprints of 6 bits, most phrases share theirs with others."""
    df = spark.createDataFrame(docs, SCHEMA)
    found = collocations.collocations(df, 4, words, 50, 25, bits=bits, table_bits=table_bits)
    want = expected_collocations(docs, 4, words, 50, 25)
    assert len(want) > 40 and {tuple(r) for r in found.collect()} == want and found.count() == len(want)


def test_collocations_of_an_empty_table(empty):
    assert collocations.collocations(empty).count() == 0


def check_shards(found, total, shards):
    rows = defaultdict(list)
    for r in found.collect():
        rows[r.shard].append(r.slot)
    sizes = [len(rows[s]) for s in range(shards)]
    assert sum(sizes) == total and max(sizes) - min(sizes) <= 1 and set(rows) <= set(range(shards))
    assert all(sorted(slots) == list(range(len(slots))) for slots in rows.values())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    r = random.Random(4)
    texts = ["very common"] * 300 + [f"group {i}" for i in range(60) for _ in range(r.randint(2, 6))]
    texts += [None] * 3 + [f"single {i}" for i in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.shard_rows(df, F.xxhash64("text"), 8).cache()
    check_shards(found, len(texts), 8)
    spread = found.groupBy("text").agg(F.countDistinct("shard").alias("shards"), F.count("*").alias("n"))
    split = {r.text: r.shards for r in spread.where("text LIKE 'group%'").collect() if r.shards > 1}
    assert len(split) <= 7  # at most one group at the end of each shard
    room = len(texts) // 8
    assert spread.where("text = 'very common'").first().shards <= -(-300 // room) + 2


def test_shards_of_few_repeated_and_no_rows(spark, docs):
    assert sharding.shard_rows(spark.createDataFrame([], "doc_id long, t string"), F.col("t"), 4).count() == 0
    few = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, t string")
    check_shards(sharding.shard_rows(few, F.col("t"), 5), 3, 5)
    same = spark.createDataFrame([(i, "a") for i in range(50)], "doc_id long, t string")
    check_shards(sharding.shard_rows(same, F.col("t"), 7), 50, 7)
    clashing = spark.createDataFrame(docs, SCHEMA)
    found = sharding.shard_rows(clashing, F.col("text"), 3)
    check_shards(found, len(docs), 3)
    assert found.columns == ["doc_id", "text", "lang", "place", "shard", "slot"]


def test_words_are_found_within_pieces_and_texts():
    words = byte_words.find_words([b" a  b,c", b"", b"d\te "], byte_words.byte_classes(b" \t", b","))
    assert [words.data[i:j].tobytes() for i, j in zip(words.start, words.end)] == [b"a", b"b", b"c", b"d", b"e"]
    assert words.text.tolist() == [0, 0, 0, 2, 2] and words.runs(2).tolist() == [0, 3]
