"""Fill-in-middle texts against tokens cut by a regular expression."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.llm import middles

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plain(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.lists(st.integers(0, 7), max_size=2000), st.integers(0, 7), st.integers(0, 2000))
def test_ranks(values, value, i):
    i = min(i, len(values))
    assert middles.WaveletMatrix(np.array(values, dtype=np.uint8), 3).rank(value, i) == values[:i].count(value)


@given(st.text(alphabet=st.sampled_from("abZ @[`{é\n😀0"), max_size=60))
def test_token_ends(text):
    tokens, ends = TOKEN.findall(text), middles.TokenEnds(text)
    assert ends.count == len(tokens)
    assert [ends.end(k) for k in range(len(tokens) + 1)] == [len("".join(tokens[:k])) for k in range(len(tokens) + 1)]


def test_odd_texts(spark):
    texts = [None, "", "a", "<P> already marked", "\n\n", "word " * 200_000, "ß😀 naïve\r\n", "x" * 5000, "same", "same"]
    rows = [(i, text, "x") for i, text in enumerate(texts * 8)] + [(None, "no id at all", "x"), (3, "repeated id", "x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, output string").repartition(3)
    found = middles.move_middles(frame, keep=("doc_id",)).withColumn("text", middles.restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple("" if x is None else str(x) for x in row)
    assert sorted((tuple(r) for r in found), key=key) == sorted(((i, *plain(i, text), text or "") for i, text, _ in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert middles.move_middles(frame.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    of = lambda text: sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in rows:
        *facts, output = plain(doc_id, text)
        want.append((doc_id, *facts, of(output), of(text or "")))
    assert sorted(map(str, map(tuple, middles.rearranged_documents(spark, folder).collect()))) == sorted(map(str, want))
