"""Each corpus operator against a plain version on small made-up documents."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from seasonkit.llm import exact_dedup
from seasonkit.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from seasonkit.llm.repeated_bytes import remove_repeated_bytes
from seasonkit.llm.repeated_passages import remove_repeated_passages
from seasonkit.llm.rule_ledger import POLICIES, ablations, passes, rule_ledger
from seasonkit.llm.shingle_join import drop_near_duplicates, near_duplicate_groups, shingle_orders, text_bands

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, family string, start string, node string, spans int"


@pytest.fixture(scope="module")
def documents(spark, corpus):
    """The documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, "f", "s", "n", 1) for row in corpus], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, an id with two texts, and a row that occurs three times."""
    text = "one two three four five six seven eight nine ten " * 3
    rows = [(None, text), (None, None), (1, text), (1, "other"), (1, text), (1, text), (2, text + "x")]
    return spark.createDataFrame([(*row, "f", "s", "n", 1) for row in rows], SCHEMA)


def removed(sequences, window):
    """Which symbols are covered by a window that also starts earlier."""
    seen, out = set(), {}
    for doc, symbols in sorted(sequences.items()):
        gone = [False] * len(symbols)
        for i in range(len(symbols) - window + 1):
            key = tuple(symbols[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        out[doc] = gone
    return out


@pytest.mark.parametrize("length", [40, 100])
def test_repeated_bytes(documents, corpus, length):
    texts = {doc: (text or "").encode() for doc, text in corpus}
    gone = removed(texts, length)
    got = {r.doc_id: r for r in remove_repeated_bytes(documents, length).collect()}
    assert len(got) == len(texts) and any(r.n_removed for r in got.values())
    for doc, text in texts.items():
        assert bytes(got[doc].kept) == bytes(b for b, g in zip(text, gone[doc], strict=True) if not g), doc
        runs = len(re.findall("1+", "".join("01"[g] for g in gone[doc])))
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans) == (len(text), sum(gone[doc]), runs)


@pytest.mark.parametrize("length", [5, 20])
def test_repeated_passages(documents, corpus, length):
    texts = {doc: WORD.findall(text or "") for doc, text in corpus}
    gone = removed(texts, length)
    got = {r.doc_id: r for r in remove_repeated_passages(documents, length).collect()}
    assert len(got) == len(texts) and any(r.n_removed for r in got.values())
    for doc, words in texts.items():
        assert got[doc].kept == " ".join(w for w, g in zip(words, gone[doc], strict=True) if not g), doc
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), sum(gone[doc]))


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(corpus):
    sets = {doc: shingle_set(text) for doc, text in corpus}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_near_duplicates(documents, corpus, monkeypatch):
    expected = linked_groups(corpus)
    assert max(Counter(g for _, g in expected.values()).values()) > 10
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert got == expected
    monkeypatch.setattr("seasonkit.llm.shingle_join.TASK_SHINGLES", 1000)  # families in several parts
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert got == expected
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {doc for doc, (_, group) in expected.items() if doc == group}


def test_near_duplicates_without_or_with_repeated_ids(spark):
    words = [f"w{i}" for i in range(100)]
    text = lambda n: " ".join([*words[n:], *(f"x{i}" for i in range(n))])
    near = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    # The first and the last text are linked only through the one without an id.
    chain = near([(1, text(0)), (None, text(10)), (2, text(20))])
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(chain).collect()} == {1: 1, 2: 1, None: 1}
    assert [r.doc_id for r in drop_near_duplicates(chain).collect()] == [1]
    assert drop_near_duplicates(near([(None, text(0)), (None, text(1))])).count() == 1
    assert drop_near_duplicates(near([(1, text(0)), (1, text(1)), (2, text(2))])).count() == 1


@pytest.mark.parametrize("size", [9, 90, 900])
def test_barely_similar_sets_share_bands(size):
    orders, random = shingle_orders(80), np.random.default_rng(size)
    shared = []
    for _ in range(500):
        tokens = random.integers(0, 2**64, size * 10 // 9, dtype=np.uint64)
        own = len(tokens) - size * 8 // 9
        a, b = text_bands(tokens[own // 2 :], orders), text_bands(tokens[: len(tokens) - (own - own // 2)], orders)
        shared.append((a == b).sum())
    assert min(shared) > 0
    assert abs(np.mean(shared) / len(orders) - 0.8**5) < 0.03


def test_exact_duplicates_with_several_filters(documents, odd, monkeypatch):
    rows = lambda df: Counter((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.text_hash)) for r in find_exact_duplicates(df).collect())
    one = [rows(documents), rows(odd)]
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_BITS", 256)
    assert [rows(documents), rows(odd)] == one


def test_exact_duplicates(documents, corpus):
    groups = defaultdict(list)
    for doc, text in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    expected = {}
    for text, members in groups.items():
        for _, doc in members:
            expected[doc] = (min(members)[1], len(members), doc == min(members)[1], hashlib.sha256(text.encode()).digest())
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.text_hash)) for r in find_exact_duplicates(documents).collect()}
    assert got == expected
    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(doc for doc, row in expected.items() if row[2])


def test_rule_ledger(documents, corpus):
    ledger = rule_ledger(documents)
    got = {r.doc_id: r for r in ledger.select("*", passes("base").alias("passes")).collect()}
    for doc, text in corpus:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) for k in range(5) if seen[tuple(words[i : i + 5])] > 1}
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.passes == (len(words) >= 10 and 100 * len(again) <= 20 * len(words))
    rules = {r.rule: (r.failed, r.only) for r in ablations(ledger, "base").collect()}
    few = {doc for doc, r in got.items() if r.n_words < 10}
    again = {doc for doc, r in got.items() if 100 * r.n_repeat_words > 20 * r.n_words}
    assert set(rules) == set(POLICIES["base"])
    assert rules["few_words"] == (len(few), len(few - again)) and rules["repeated_words"] == (len(again), len(again - few))


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_bytes, remove_repeated_passages, near_duplicate_groups, find_exact_duplicates, rule_ledger, drop_exact_duplicates, drop_near_duplicates],
)
def test_empty_table_and_odd_rows(empty, odd, operator):
    assert operator(empty).count() == 0
    rows = operator(odd).collect()
    if operator in (drop_exact_duplicates, drop_near_duplicates):
        texts = Counter((r.doc_id, (r.text or "")[:5]) for r in rows)
        assert texts[1, "other"] == 1 and texts[None, ""] == 1
    else:
        assert len(rows) == 7


def test_one_row_of_equal_rows_stays(odd):
    rows = find_exact_duplicates(odd).filter("group_size = 4").collect()
    assert [r.keep_id for r in rows] == [1] * 4 and sum(r.kept for r in rows) == 1
    assert Counter(r.doc_id for r in drop_exact_duplicates(odd).collect()) == {1: 2, 2: 1, None: 1}


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_equal_rows_are_one_document(documents, operator):
    columns = ["doc_id", "n_removed", "kept"]
    once = {tuple(row) for row in operator(documents).select(*columns).collect()}
    twice = operator(documents.unionByName(documents)).select(*columns).collect()
    assert len(twice) == 2 * len(once) and {tuple(row) for row in twice} == once
