"""Operators on whole collections against brute force, and the pipeline end to end."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tributary.llm import mixture, near_copies, neighbours


def test_near_copies_match_brute_force(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    sets = {r.doc_id: set(near_copies.shingles(r.text or "").tolist()) for r in documents.collect()}
    links, group = Counter(), {i: i for i in sets}
    for a in sorted(sets):
        for b in (b for b in sets if b < a and sets[a] and sets[b]):
            common = len(sets[a] & sets[b])
            if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
                links.update((a, b))
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.join_near_copies(documents).collect()}
    assert found == {i: (group[i], links[i]) for i in sets}


def test_near_copies_of_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(200))
    rows = [(1, None, 0), (2, "", 0), (3, words, 0), (4, words + " more", 0), (5, words, 0), (None, words, 0), (7, "one two", 0), (8, "one two", 0)]
    found = near_copies.join_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string, size int")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {
        1: (1, 0), 2: (2, 0), 3: (3, 2), 4: (3, 2), 5: (3, 2), None: (None, 0), 7: (7, 1), 8: (7, 1)
    }
    assert near_copies.join_near_copies(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_neighbours_reach_the_recall(spark):
    random = np.random.default_rng(2)
    vectors = np.vstack((random.normal(size=(2500, 16)), np.tile(random.normal(size=16), (500, 1))))
    odd = [(9001, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0]), (None, [1.0] * 16), (9080, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.search(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 3000, 20)) and {len(x) for x in found.values()} == {20}
    hits = 0
    for query, ids in found.items():
        scores = vectors @ vectors[query]
        true = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != query][:20]
        hits += len(set(true) & set(ids))
    assert hits / (20 * len(found)) >= 0.9
    assert neighbours.search(frame.limit(0), F.lit(True)).collect() == []


def test_links_count_once_when_a_block_is_empty(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 400)  # two blocks for each group of three
    rows = [(3 * g + k, " ".join(f"g{g}w{i}" for i in range(200)) + " end" * k) for g in range(40) for k in range(3)]
    found = near_copies.join_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i - i % 3, 2) for i, _ in rows}


def test_mixture_shares_out_shortages(spark):
    rows = [(i, "w " * 10, *leaf) for i, leaf in enumerate([("a", "x", "p")] * 500 + [("a", "x", "q")] * 20 + [("a", "y", None)] * 200 + [("b", "x", "p")] * 500)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, lang string, source string")
    drawn = mixture.mix(frame, weights={}, budget_share=0.5, max_epochs=2).groupBy("domain", "lang", "source").agg(F.sum("n_tokens").alias("n"))
    got = {(r.domain, r.lang, r.source): r.n for r in drawn.collect()}
    # 6,100 tokens: 3,050 a domain, 1,525 a language; source q can give 400 in two epochs, and p takes the rest.
    want = {("a", "x", "p"): 1125, ("a", "x", "q"): 400, ("a", "y", None): 1525, ("b", "x", "p"): 3050}
    assert got.keys() == want.keys() and all(0 <= want[k] - got[k] < 10 for k in want)
    assert mixture.mix(frame.limit(0)).collect() == []


def test_mixture_leaves_out_weight_zero_and_empty_texts(spark):
    rows = [(i, "w " * 10, "barred", 1) for i in range(600)] + [(1000 + i, " w" * 10, "free", 1) for i in range(400)]
    rows += [(5000 + i, text, "free", 1) for i, text in enumerate([None, "", "  \n"] * 20)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, epoch int").withColumn("n_tokens", F.lit("x"))
    drawn = mixture.mix(frame, ["source"], {"source": {"barred": 0}}, budget_share=0.5, max_epochs=2)
    assert drawn.columns == ["doc_id", "text", "source", "n_tokens", "epoch"]
    found = Counter((r.source, r.n_tokens) for r in drawn.collect())
    assert found == {("free", 10): 500}  # half of 10,000 tokens


def test_mixture_draws_the_start_of_the_seeded_order(spark, small):
    """Whole epochs, then the longest start of each source in its order that fits the budget."""
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "source")
    found = Counter(r.doc_id for r in mixture.mix(documents, ["source"], {}, budget_share=0.6, max_epochs=1).collect())
    place = F.call_function("shiftrightunsigned", F.xxhash64(F.lit(mixture.SEED), "doc_id"), F.lit(11))
    sources = defaultdict(list)
    for r in documents.select("doc_id", "source", "text", place.alias("place")).collect():
        sources[r.source].append((r.place, r.doc_id, len((r.text or "").split())))
    total = sum(n for rows in sources.values() for *_, n in rows)
    size = {source: sum(n for *_, n in rows) for source, rows in sources.items()}
    budget, left, open_ = {}, 0.6 * total, sorted(size, key=size.get)
    while open_:
        source = open_.pop(0)
        budget[source] = min(size[source], left / (len(open_) + 1))
        left -= budget[source]
    want = Counter()
    for source, rows in sources.items():
        used = 0
        for _, doc_id, n in sorted(rows):
            if (used := used + n) > budget[source] + 1e-6:
                break
            want[doc_id] += n > 0
    assert found == +want


def test_stages_keep_columns_whose_names_they_use(spark):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, lang_pred int, replaced string, domain string, epoch string, n_tokens string"
    rows = [(i, f"the cat sat on the mat {i} and mailed ann{i}@mail.example", "en", "web", 40, "a", 7, "b", "c", "d", "e") for i in range(40)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {tuple(r[5:]) for r in kept.collect()} == {tuple(rows[0][5:])}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == [], name


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_pipeline(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 100 and found.filter("size(ids) != n_tokens").count() == 0


def test_every_document_teaches_its_language(spark, monkeypatch):
    taught = []
    learn = corpus_pipeline.language.learn_profiles
    monkeypatch.setattr(corpus_pipeline.language, "learn_profiles", lambda docs: taught.append(docs.count()) or learn(docs))
    docs = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(40)], "doc_id bigint, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 40 and taught == [40]


def test_one_row_of_each_group_of_copies_is_kept(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(200))
    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (3, text("b")), (3, text("c")), (4, text("c"))]
    rows += [(None, text("d")), (None, text("d")), (None, text("b")), (None, text("e") + " more"), (5, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([rows[0], rows[3], rows[4], rows[6], rows[10]])
