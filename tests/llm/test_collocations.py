"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from seasonkit.llm import collocations
from seasonkit.llm.collocations import find_collocations


def plain_collocations(rows, keep, min_count):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= min_count}
    around = Counter()
    for (lang, words), n in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, words[i : i + size])
                around[inner] = max(around[inner], n)
    out = {}
    for (lang, words), a in frequent.items():
        if len(words) > 1 and 100 * around[lang, words] < 80 * a:
            score, _, left, right = min(
                (2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            )
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:keep], 1)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["new", "York", "city", "of", "the", "É", "a", "b", "c", "x\x1cy", "日本"]
    passage = " ".join(rng.choices(words, k=90))
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", ", "!"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", None, "fr"]), text + (passage if i % 4 == 0 else "")))
    return [*rows, ("en", None), ("fr", ""), ("de", " .\n"), ("en", "a " * 500), ("und", "a b " * 40)] + rows[:50]


@pytest.mark.parametrize(("keep", "min_count"), [(2000, 30), (15, 8)])
def test_equals_plain_counts(spark, texts, monkeypatch, keep, min_count):
    monkeypatch.setattr(collocations, "_CHUNK_WORDS", 7)
    found = find_collocations(spark.createDataFrame(texts, "lang string, text string"), keep, min_count)
    assert sorted(map(tuple, found.collect())) == plain_collocations(texts, keep, min_count)


def test_clashing_columns_and_empty_table(spark, texts):
    rows = [(lang, text, "x", 1) for lang, text in texts]
    documents = spark.createDataFrame(rows, "lang string, text string, phrase string, n long")
    assert sorted(map(tuple, find_collocations(documents, 50).collect())) == plain_collocations(texts, 50, 30)
    assert find_collocations(documents.limit(0)).count() == 0
