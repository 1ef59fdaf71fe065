"""Exact deduplication against a plain grouping of the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tributary.llm import exact_copies


def plain(rows):
    """What should come out for (doc_id, text): ids, group, size and digest with their numbers, and kept ids by text."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    every = Counter(
        (i, largest[text], len(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    return every, Counter((sha256(text.encode()).hexdigest(), i) for text, i in largest.items())


def check(found, rows):
    found = found.collect()
    every, kept = plain(rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == every
    assert Counter((r.text_sha256, r.doc_id) for r in found if r.kept) == kept


ODD = [(1, None), (2, ""), (3, "a"), (3, "a"), (4, "A"), (5, "a "), (None, "b"), (None, "b"), (None, "a"), (7, "x" * 300_000), (8, "x" * 300_000)]


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_odd_rows_also_when_digests_clash(spark, digest):
    rows = ODD + [(100 + i, f"text {i % 40}") for i in range(200)] + [(1000 + i, "one text of very many rows") for i in range(300)]
    frame = spark.createDataFrame([(*r, 0, "") for r in rows], "doc_id bigint, text string, copies int, digest string").repartition(6)
    check(exact_copies.mark_copies(frame, digest), rows)


def test_empty_table(spark):
    assert exact_copies.mark_copies(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    check(exact_copies.marked_documents(spark, folder), [tuple(r) for r in documents.collect()])


def test_texts_are_shuffled_once_without_hot_ones(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", F.col("text").alias("content"))
    texts = documents.withColumn("digest", exact_copies.sha256(F.col("content")))
    plan = exact_copies.combine_copies(texts, texts.limit(0))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [digest") == 1
