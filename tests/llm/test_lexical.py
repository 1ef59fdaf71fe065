"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from tributary.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counted = [(doc_id, counts, counts.total()) for doc_id, counts in counted if counts]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, counts, _ in counted for t in counts)
    weight = {t: floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}
    found = []
    for item, text in items:
        scores = []
        for doc_id, counts, n in counted:
            m = 100 - 75 + (75 * n * n_docs) // n_terms
            score = sum(weight[t] * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scores)[:10], 1)]
    return found


def same(found, want):
    key = lambda row: row[:2]
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    documents, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    want = brute_force(documents.select("doc_id", "text").collect(), {tuple(r) for r in items.select("item_id", "text").collect()})
    same(lexical.search(lexical.build_index(documents), items.select("item_id", "text").distinct()).collect(), want)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical, "PASS_QUERIES", 2)
    texts = [None, "", "...", "Red fish", "red FISH", "blue fish, été", "Ä ä É", "fish " * 30_000 + "red", "x1 " + "fish" * 50_000]
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(None, "red fish", 0), (None, "red fish", 0), (3, "Red fish", 0)]
    rows += [(50 + i, f"red {i}", 0) for i in range(40)]
    items = [("a", "Red, red fish"), ("b", None), ("c", "absent"), ("d", "ä É x1"), ("e", "7 FISH"), ("f", "fish")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids int").repartition(4)
    asked = spark.createDataFrame(items, "item_id string, text string")
    same(lexical.search(lexical.build_index(documents), asked).collect(), brute_force([r[:2] for r in rows], items))
    assert lexical.search(lexical.build_index(documents.limit(0)), asked).collect() == []
    assert lexical.search(lexical.build_index(documents), asked.limit(0)).collect() == []


def test_most_documents_are_not_scored(spark, medium, monkeypatch):
    texts = [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").select("text").collect()]
    item = Counter(lexical.terms_of(texts[5]))
    blocks = list(lexical._blocks([lexical.pa.RecordBatch.from_arrays([lexical.pa.array(range(len(texts))), lexical.pa.array(texts)], names=["doc_id", "text"])]))
    lengths = [n for block in blocks for n in block.column(1)[0].as_py()]
    scored = []
    exact = lexical.Scorer.exact
    monkeypatch.setattr(lexical.Scorer, "exact", lambda *a: scored.append(1) or exact(*a))
    best = lexical.Scorer({0: item}, len(lengths), sum(lengths)).best(blocks, 10)
    assert max(best[0])[2] in [i for i, text in enumerate(texts) if text == texts[5]] and len(scored) < len(texts) / 3
