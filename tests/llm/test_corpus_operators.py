"""The corpus operators against brute force, round trips and held-out accuracy.

All texts, urls and pages here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewise.llm import (
    bpe, bwt, html_text, language_id, near_duplicates, packing, quality_rules, repeats, token_counts, url_filters, words,
)
from platewise.llm.components import components
from platewise.llm.fingerprints import add_fingerprints, edits, fingerprint, likeness, parts

ODD_TEXTS = [
    (1, "The cat sat on the mat, and the dog didn't.  Twice   spaced\n\n lines \n"),
    (2, None), (3, ""), (4, "   "), (5, "a<|endoftext|> b"), (6, "déjà vu 漢字 🙂  x　y"), (7, "same text"), (8, "same text"),
    (8, "same text"), (None, "no key"), (9, "word " * 3000), (10, "=" * 5000),
]


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(k, t, "x", 7) for k, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, hash int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_token_counts_equal_the_library(odd_texts, empty, library):
    want = Counter((k, len((t or "").encode()), len(library.encode(t or "").ids)) for k, t in ODD_TEXTS)
    assert rows(token_counts.count_tokens(odd_texts), "doc_id", "n_bytes", "n_tokens") == want
    assert token_counts.count_tokens(empty).count() == 0


def test_bpe_round_trip_and_ids(odd_texts, library):
    encoded = bpe.encode_texts(odd_texts)
    want = Counter((k, tuple(library.encode(t or "").ids)) for k, t in ODD_TEXTS)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == want
    assert rows(bpe.decode_ids(encoded), "doc_id", "text") == Counter((k, t or "") for k, t in ODD_TEXTS)


def test_words_cut_texts_like_the_library(library):
    encoder, pick = words.id_encoder(words.tokenizer_file(None)), random.Random(1)
    parts = [" ", "  ", "\n", "\t", " the", "it's", "é", "漢", "९", ".,", "$$", "\x1c", "​", "<|endoftext|>", "aaaa"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        assert b"".join(encoder.parts(text)) == words.packed(library.encode(text).ids), repr(text)


def test_packing_fills_sequences_without_gaps(spark, odd_texts, empty, library):
    placed = packing.pack(packing.token_pieces(odd_texts, with_ids=True)).collect()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for items in by_sequence.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= 1024
    long_text = sorted((r.piece, r.start, r.length, r.ids) for r in placed if r.doc_id == 9)
    assert [i for r in long_text for i in r[3]] == library.encode("word " * 3000).ids + [2]
    assert all(r[2] == 1024 for r in long_text[1:])
    assert packing.pack(packing.token_pieces(empty)).count() == 0


def test_quality_counts_by_brute_force(spark, odd_texts, empty):
    text = "a b c d a b c x a b c\nline one\nline one\n\n | $ <"
    df = odd_texts.unionByName(spark.createDataFrame([(50, text, "", 0)], odd_texts.schema))
    got = {r.doc_id: r for r in quality_rules.judge_quality(df).collect()}
    assert tuple(got[50])[1:6] == (18, 28, 3, 1, 9)
    assert got[2].n_words == 0 and got[2].base_failed and not got[2].kept
    assert got[9].n_repeat_words == 3000 and not got[9].kept
    assert quality_rules.judge_quality(empty).count() == 0


def test_votes_that_agree_outweigh_one_that_does_not():
    votes = {(1, 1, None): 900, (0, 0, None): 80, (1, 1, 0): 15, (0, 0, 0): 5}
    base, weights = quality_rules.fit_votes(votes)
    odds = {v: base + sum(w[x] for w, x in zip(weights, v)) for v in votes}
    assert odds[1, 1, None] > 0 > odds[0, 0, None]


def test_urls_are_judged_by_their_longest_rule(spark):
    cases = {
        "http://www.Example.NET/en/x?q": ("www.example.net", "/en/x", "example.net/en/", "allow"),
        "https://a.net/": ("a.net", "/", "net/", "block"),
        "https://a.net": ("a.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://casino.example.org/x": ("casino.example.org", "/x", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = url_filters.judge_urls(df, url_filters.SITES + url_filters.WORDS)
    want = Counter((i, *v) for i, v in enumerate(cases.values()))
    assert rows(found, "page_id", "host", "path", "rule", "verdict") == want


@pytest.mark.parametrize("pattern, fits, misses, words", [
    ("/ads/*", ["a.com/ads/x", "a.com/x/ads/"], ["a.com/ads", "a.com/loads/"], ("ads",)),
    ("||shop.com^", ["shop.com/x", "eu.Shop.com"], ["myshop.com/", "a.com/shop.com"], ("shop", "com")),
    ("|www.*/track|", ["www.a.b/track"], ["www.a.b/track/", "x.www.a/track"], ("www", "track")),
    ("banner*.gif", ["a.com/banner12.gif"], ["a.com/ban.gif"], ()),
    ("^bet^", ["bet.com", "a.com/bet", "a.com/x-BET-y"], ["a.com/better"], ("bet",)),
])
def test_pattern_rules_and_their_words(pattern, fits, misses, words):
    rule = url_filters.pattern_rule(pattern)
    assert rule.words == words
    assert all(re.search(rule.pattern, u) for u in fits) and not any(re.search(rule.pattern, u) for u in misses)


def test_urls_fetch_the_rules_that_fit_by_brute_force(spark):
    pick = random.Random(9)
    part = lambda: pick.choice(["ads", "bet", "shop", "news", "a1", "x"])
    urls = ["http://" + ".".join(part() for _ in range(2)) + "/" + pick.choice("/-.").join(part() for _ in range(3)) for _ in range(150)]
    patterns = {f"{pick.choice(['', '|', '||', '*'])}{part()}{pick.choice('/.^*')}{part()}{pick.choice(['', '^', '/', '|'])}" for _ in range(60)}
    rules = [r for r in map(url_filters.pattern_rule, sorted(patterns)) if r.words]
    best = lambda u: min((r.name for r in rules if re.search(r.pattern, u.removeprefix("http://"))), key=lambda n: (-len(n), n), default=None)
    df = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    want = Counter((i, best(u), "block" if best(u) else "allow") for i, u in [*enumerate(urls), (0, urls[0])])
    assert len(rules) > 20 and rows(url_filters.judge_urls(df, rules), "page_id", "pattern", "verdict") == want
    assert url_filters.judge_urls(df.limit(0), rules).count() == 0 and url_filters.judge_urls(df, []).count() == len(urls) + 1


def test_empty_tables_and_digests(spark, odd_texts, empty, library):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    ids = {t: library.encode(t or "").ids for _, t in ODD_TEXTS}
    want = Counter((k, len(ids[t]), sha(np.array(ids[t], "<u4").tobytes()), sha((t or "").encode())) for k, t in ODD_TEXTS)
    assert rows(bpe.token_digests(odd_texts), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want
    assert bpe.token_digests(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    found = near_duplicates.near_duplicates(odd_texts)
    assert found.count() == len(ODD_TEXTS) and found.where("doc_id = 8").agg(F.min("class_size")).first()[0] == 3


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""),
    ("<nav><a>Home</a></nav><article><h1>On tea</h1><p>Tea &amp; milk.<p>Hot</article><footer>Imprint</footer>", "On tea Tea & milk. Hot"),
    ("<main><p>One  two<br>three</p><div class='comments'><p>I was here first of all</p></div></main>", "One two three"),
    ("<article><p>Kept<script>if (a<b) x('</p>')</script></p></article><form><p>Your name</p></form>", "Kept"),
    ("<body class='has-sidebar'><article><p>One two</p></article><div class='sidebar'>Three</div>", "One two"),
    ("<article class='post tag-travel'><p>One two</p></article><div class='comments'><article>Me too</article></div>", "One two"),
    ("<div class='page with sidebar'><nav>Home</nav><main class='no-header'><p>One two</p></main></div>", "One two"),
    ("<div class='cookie-notice'>We use them</div><article>Plain <b>bold</b>text", "Plain boldtext"),
    ("<div class='sidebar'><article><p>Teaser words</p></article></div><article><p>The story itself, at length</p></article>",
     "The story itself, at length"),
    ("<main><p>One two <a <b>three</b></p></main", "One two three"),
])
def test_main_text(page, text):
    assert html_text.main_text(page, html_text.default_tree()) == text


@pytest.mark.parametrize("part", ["<a ", "<a '", '<p "x', "<!", "<div>x", "</script", "<script>", "&amp", "<b>x</i>"])
def test_long_broken_pages_take_time_in_proportion(part):
    start = time.perf_counter()
    html_text.main_text(part * (1_000_000 // len(part)), html_text.default_tree())
    assert time.perf_counter() - start < 20


def test_main_texts_of_many_layouts_equal_their_articles():
    """Pages put together from parts whose place is known; the article is what must be left."""
    pick = random.Random(6)
    words = lambda n: " ".join(pick.choice("tea leaf cup steam river lamp stone green".split()) for _ in range(n))
    around = [
        lambda: f"<nav><ul><li><a href='/'>{words(2)}</a></li></ul></nav>", lambda: f"<header><p>{words(9)}</p></header>",
        lambda: f"<footer>{words(30)}</footer>", lambda: f"<aside class='related'><p>{words(25)}</p></aside>",
        lambda: f"<div class='cookie-notice'>{words(20)}</div>", lambda: f"<form><label>{words(4)}</label></form>",
        lambda: f"<script>var x = '<p>{words(5)}</p>';</script>", lambda: f"<div class='sidebar'><article><p>{words(6)}</p></article></div>",
    ]
    for _ in range(200):
        texts = [words(pick.randint(1, 80)) for _ in range(pick.randint(2, 7))]
        texts.append(words(30))
        inside = "".join(f"<p>{t}</p>" + pick.choice(["", "", around[6]()]) for t in texts)
        before, after = ("".join(pick.choice(around)() for _ in range(pick.randint(0, 4))) for _ in range(2))
        page = f"<html><head><title>{words(3)}</title></head><body>{before}<article>{inside}</article>{after}</body></html>"
        assert html_text.main_text(page, html_text.default_tree()) == " ".join(texts)


def test_pages_with_clashing_columns_repeats_and_none(spark):
    page = (1, "u", "<article><p>One two</p></article>", "x", 5)
    df = spark.createDataFrame([page, page, (None, None, None, None, None)], "page_id long, url string, html string, text string, n_chars int")
    assert rows(html_text.extract_text(df), "page_id", "text", "n_chars") == Counter({(1, "One two", 7): 2, (None, "", 0): 1})
    assert html_text.extract_text(df.limit(0)).count() == 0


def expected_bits(counts, text, depth):
    """The code length by definition: from the longest known context, escaping to shorter ones."""
    total = 0.0
    for i in range(len(text)):
        bits = 0.0
        for n in range(min(depth, i), -1, -1):
            follows = counts.get(text[i - n : i])
            if follows:
                size = sum(follows.values()) + len(follows)
                if text[i] in follows:
                    bits += math.log2(size / follows[text[i]])
                    break
                bits += math.log2(size / len(follows))
        else:
            bits += 8
        total += bits
    return total


def made_up_language(pick, letters):
    syllables = ["".join(pick.choices(letters, k=2)) for _ in range(12)]
    return lambda n: " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(n))


def test_code_lengths_equal_their_definition(spark):
    pick = random.Random(7)
    speak = {lang: made_up_language(pick, "abcdeé") for lang in ("x", "y", "z")}
    learnt = [(i, lang, say(40)) for i, (lang, say) in enumerate(list(speak.items()) * 5)]
    model = language_id.train(spark.createDataFrame(learnt, "doc_id long, lang string, text string"), depth=3)
    counts = {lang: defaultdict(Counter) for lang in speak}
    for _, lang, text in learnt:
        data = text.encode()
        for i in range(len(data)):
            for n in range(min(3, i) + 1):
                counts[lang][data[i - n : i]][data[i]] += 1
    for text in (speak["x"](20), speak["z"](5), "Q quite other 漢字"):
        want = [expected_bits(counts[lang], text.encode(), 3) for lang in model.languages]
        assert model.code_lengths(text.encode()) == pytest.approx(want, rel=1e-5)


def test_many_languages_are_told_apart_as_well_as_few(spark):
    pick = random.Random(8)
    speak = {f"l{i:02}": made_up_language(pick, pick.sample("abcdefghijklmnopqrstuvwxyz", 9)) for i in range(100)}
    learnt = [(i, lang, say(60)) for i, (lang, say) in enumerate(list(speak.items()) * 3)]
    df = spark.createDataFrame(learnt, "doc_id long, lang string, text string")
    asked = [(lang, say(12)) for lang, say in speak.items() for _ in range(3)]

    def accuracy(among):
        model = language_id.train(df.where(F.col("lang").isin(among)), table_mb=2)
        found = [model.predict(text)[0] == lang for lang, text in asked if lang in among]
        return sum(found) / len(found)

    assert accuracy(list(speak)) > 0.95 and accuracy(list(speak)[:5]) > 0.95


@pytest.mark.parametrize("text", ["½", "① Ⅷ 12", "?!", " ", "", None])
def test_texts_without_letters_have_no_language(text):
    model = language_id.Model(["x"], [language_id.build(*(np.array(x) for x in ([0], [1 << 8 | 65], [1])), 1, 2, 1)])
    assert model.predict(text) == ("und", 0.0) and model.predict("é½")[0] == "x"


def test_languages_on_held_out_texts(spark, sf001, odd_texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs.where(language_id.held_out()), model)
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = rows(language_id.identify(odd_texts, model), "doc_id", "lang_pred")
    assert odd[2, "und"] and odd[3, "und"] and odd[10, "und"]
    assert language_id.identify(odd_texts, language_id.train(odd_texts.limit(0).withColumn("lang", F.lit("x")))).count() == len(ODD_TEXTS)


def test_near_duplicates_by_brute_force(spark):
    pick, texts = random.Random(4), []
    vocabulary = [f"w{i}" for i in range(400)]
    for _ in range(40):
        base = [pick.choice(vocabulary) for _ in range(pick.choice([3, 30, 200]))]
        for _ in range(pick.randint(1, 5)):
            copy = list(base)
            for _ in range(pick.randint(0, 8)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " "]
    signed = [near_duplicates.shingles((t or "").split()) for t in texts]
    top = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts) - 3):
            for j in range(i):
                if top[i] != top[j] and near_duplicates.similarity(signed[i], signed[j]) >= 0.8:
                    top[i] = top[j] = min(top[i], top[j])
        if top == (new := [top[t] for t in top]):
            break
        top = new
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert rows(near_duplicates.near_duplicates(df), "doc_id", "class_id") == Counter(enumerate(top))


def test_near_duplicates_find_the_only_link_to_a_large_group(spark):
    # Each outsider is just below 0.8 to 300 texts and just above it to a single one, which by
    # its signature is less likely than the others and shares no bucket with it alone.
    base = [f"w{i}" for i in range(1200)]

    def edited(words, places, by):
        return [f"{by}{i}" if i in places else w for i, w in enumerate(words)]

    texts = [base, *(edited(base, [7 + k], f"g{k}x") for k in range(300))]
    for k in range(600):
        places = range(20 + k % 20, 1180, 41)[:28]
        partner = edited(edited(base, places[:10], f"o{k}x"), range(places[12] + 20, 1190, 41)[:8], f"p{k}x")
        outsider = edited(base, places, f"o{k}x")
        x, y, z = near_duplicates.signatures([near_duplicates.shingles(t) for t in (base, partner, outsider)])
        alone = (y == z).reshape(-1, near_duplicates.ROWS).all(1) & ~(x == z).reshape(-1, near_duplicates.ROWS).all(1)
        if 0.7 < (y == z).mean() < (x == z).mean() and not alone.any() and len(texts) < 311:
            texts += [partner, outsider]
    assert len(texts) > 302
    signed = [near_duplicates.shingles(t) for t in texts]
    for i in range(302, len(texts), 2):
        assert [j for j in range(len(texts)) if near_duplicates.similarity(signed[i], signed[j]) >= 0.8] == [i - 1, i]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert rows(near_duplicates.near_duplicates(df), "class_id") == {(0,): len(texts)}


def test_signatures_estimate_weighted_similarity():
    a, b = ("a b c d e f g h i j " * 3 + "k l m n o").split(), ("a b c d e f g h i j " * 2 + "k l m n o p q").split()
    x, y = near_duplicates.shingles(a), near_duplicates.shingles(b)
    many = [[(near_duplicates.mix(s + k), n) for k in near_duplicates.np.arange(200, dtype="u8")] for s, n in (x, y)]
    equal = (near_duplicates.signatures(many[0]) == near_duplicates.signatures(many[1])).mean()
    assert equal == pytest.approx(near_duplicates.similarity(x, y), abs=0.02)


def test_components_join_chains(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 35), (50, 50)]
    found = {r.node: r.top for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 35: 30, 40: 30}


def test_merged_transforms_find_repeated_windows(monkeypatch):
    pick = random.Random(3)
    for _ in range(60):
        monkeypatch.setattr(bwt, "SHARD", pick.choice([20, 100, 1 << 16]))
        size, letters = pick.choice([4, 6, 10]), pick.choice([b"a", b"ab", b"abcdefgh"])
        strings = list({bytes(pick.choice(letters) for _ in range(pick.randint(size, 40))) for _ in range(20)})
        seen, want = set(), []
        for s in strings:
            want.append([])
            for i in range(len(s) - size + 1):
                want[-1].append(s[i : i + size] in seen)
                seen.add(s[i : i + size])
        assert [x.tolist() for x in bwt.repeated_windows(strings, size)] == want


@pytest.mark.parametrize("heavy", [16_000_000, 3000])
def test_repeats_by_brute_force(spark, empty, monkeypatch, heavy):
    monkeypatch.setattr(repeats, "HEAVY", heavy, raising=False)
    pick = random.Random(2)
    passages = ["".join(pick.choice("abcdefghij é") for _ in range(n)) for n in (90, 99, 100, 101, 150, 400)] + ["ab" * 200, "x" * 1500]
    texts = {i: " ".join(pick.choice([*passages, str(pick.random()) * 4]) for _ in range(pick.randint(0, 5))) for i in range(150)}
    texts[500] = None
    seen, want = set(), Counter()
    for k, t in sorted(texts.items()):
        b = (t or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - 99):
            if b[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(b[i : i + 100])
        want[k, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()] += 1
    df = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, spans string").repartition(3)
    assert rows(repeats.remove_repeats(df), "doc_id", F.sha2("kept", 256)) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_edges_of_a_common_passage_make_no_large_part(spark, monkeypatch):
    pick, compared, merge = random.Random(6), [], repeats._merge
    monkeypatch.setattr(repeats, "HEAVY", 10_000, raising=False)
    monkeypatch.setattr(repeats, "_merge", lambda fetched, *rest: compared.append(fetched) or merge(fetched, *rest))
    own = ["".join(pick.choice("abcdefgh ") for _ in range(160)) for _ in range(600)]
    texts = [(i, a + "A passage that " + "0123456789" * 3 + own[0][:90] + b) for i, (a, b) in enumerate(zip(own[1::2], own[2::2]))]
    found = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
    assert found.where("size(spans) = 1").count() == len(texts) - 1
    assert compared[0].groupBy("anchor").agg(F.sum(F.length("bytes")).alias("n")).agg(F.max("n")).first()[0] <= 10_000


def test_fingerprints_locate_edits(odd_texts):
    lines = [f"This is line number {i} of a text that nobody has written before.\n" for i in range(40)]
    a, b = fingerprint("".join(lines)), fingerprint("".join(lines[:10] + ["Something else stands here.\n"] + lines[11:]))
    assert likeness(a, a) == 1 and likeness(a, b) == pytest.approx(39 / 40) and edits(a, b) == ([10], [10])
    assert fingerprint(None) == fingerprint("") and likeness(a, fingerprint("")) == 0
    assert add_fingerprints(odd_texts).columns == ["doc_id", "kept", "hash", "fingerprint"]


@pytest.mark.parametrize("letters", ["abcdefgh ", "漢字仮名交文。", "="])
def test_fingerprints_of_texts_without_sentences(letters):
    pick = random.Random(5)
    for n in (400, 18_000):
        text, other = ("".join(pick.choice(x) for _ in range(n)) for x in (letters, "uvwxyz "))
        assert "".join(parts(text)) == text
        assert likeness(fingerprint(text), fingerprint(text[: n // 2] + other[n // 2 :])) == pytest.approx(0.5, abs=0.2)
        assert likeness(fingerprint(text), fingerprint(text[: n // 3] + "new" + text[n // 3 :])) > (0.5 if n == 400 else 0.9)
