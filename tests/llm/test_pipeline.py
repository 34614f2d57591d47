"""The pipeline from raw documents to packed sequences: what each stage decides takes effect."""

from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from platewise.llm.words import tokenizer_file


def test_stages_drop_what_they_are_for_and_keep_the_columns(spark, odd):
    docs = corpus_pipeline.documents(spark, odd)
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), name)
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns and len(kept[name]) > 0

    assert all(any(map(str.isalpha, r.text)) for r in kept["language"])
    assert all(len(r.text.split()) >= 50 for r in kept["quality"])
    texts = [r.text for r in kept["near_duplicates"]]
    assert len(set(texts)) == len(texts)

    # No passage of 100 bytes that stood twice before is left twice, unless a cut has made it.
    before = defaultdict(int)
    for r in kept["near_duplicates"]:
        data = r.text.encode()
        for i in range(len(data) - 99):
            before[data[i : i + 100]] += 1
    seen = set()
    for r in sorted(kept["repeats"], key=lambda r: r.doc_id):
        data = r.text.encode()
        assert r.n_chars == len(r.text)
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            assert before[part] < 2 or part not in seen
            seen.add(part)

    pieces = defaultdict(list)
    for r in kept["packing"]:
        pieces[r.sequence_id].append((r.offset, r.length))
    for places in pieces.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    library = Tokenizer.from_str(tokenizer_file(None))
    tokens = sum(len(library.encode(r.text, add_special_tokens=False).ids) + 1 for r in kept["repeats"])
    assert sum(r.length for r in kept["packing"]) == tokens
    assert len(pieces) <= 1.05 * -(-tokens // 1024)


def test_encoding_and_packing_do_not_share_a_task(spark, odd, monkeypatch):
    """Two Python functions in one task take two workers, and twice the memory."""
    monkeypatch.setattr(corpus_pipeline.packing, "pack", lambda items: items)
    docs = corpus_pipeline.documents(spark, odd)
    items = corpus_pipeline.packed(spark, docs, odd)
    assert "MapInArrow" not in items._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id for r in items.collect()} == {r.doc_id for r in docs.collect()}
