"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from seasonkit.llm import lexical_search
from seasonkit.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(documents, items, keep):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    total = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            m = 75 + (25 * sum(c.values()) * total) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:keep], 1)]
    return out


@pytest.mark.parametrize("cells", [100, 1 << 21])
def test_equals_plain_scoring(spark, corpus, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    copies = [(1000 + i, corpus[3][1]) for i in range(30)]
    documents = [*corpus, *copies, (None, corpus[3][1]), (5000, "a_B-c É é 7")]
    items = [(i, corpus[3 * i][1][:300]) for i in range(12)] + [(90, None), (91, ""), (92, "zzz"), (93, "A b é 7 7"), (None, "a b"), (93, "A b é 7 7")]
    found = search(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), keep=7
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(documents, items[:-1], 7), key=str)


def test_blocks_of_items_and_other_columns(spark, corpus, monkeypatch):
    documents = spark.createDataFrame([(d, t, d, "x") for d, t in corpus], "doc_id long, text string, score long, item_id string")
    items = spark.createDataFrame([(str(i), corpus[3 * i][1], i) for i in range(10)], "item_id string, text string, rank long")
    whole = search(documents, items)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 2000)
    assert sorted(map(tuple, search(documents, items).collect())) == sorted(map(tuple, whole.collect()))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(documents.limit(0), items).count() == 0
    assert search(documents, items.limit(0)).count() == 0
