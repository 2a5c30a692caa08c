"""Ranked lexical search: the best documents of a corpus for each of a set of items.

Documents are reduced to the terms that the items use.  Those with the same
term frequencies and the same length norm form a class: they have the same
score for every item, so a class is scored once and its members take their
places by ascending id.  Classes are found by a hash of the vector and verified
by the vector itself.  Only as many members of a class travel as a result can hold.

All scores are integers, so results do not depend on how the work is divided.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonkit.llm.arrays import text_bytes
from seasonkit.llm.tables import stored

# Terms are runs of ASCII letters and digits and of any other bytes above 127; A-Z is read as a-z.
_FOLD = bytes(c if chr(c).isalnum() else 0x20 for c in range(128)).lower() + bytes(range(128, 256))

# Items are searched in blocks, whose vocabulary every task holds: at most this many characters each.
BLOCK_CHARS = 20_000_000
# Scores and products held at a time.
_CELLS = 1 << 21


def terms(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _vectors(vocabulary: dict[bytes, int]):
    """Term count and vector of each text: pairs of term number and frequency, as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            sizes, vectors = [], []
            for data in text_bytes(batch.column("text")):
                words = terms(data.tobytes())
                held, counts = np.unique([n for w in words if (n := number(w)) is not None], return_counts=True)
                sizes.append(len(words))
                vectors.append(np.stack([held, counts], axis=1).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(vectors, pa.binary())], names=["doc", "n", "vector"]
            )

    return run


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many vectors hold each term."""
    for batch in batches:
        pairs = np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i4").reshape(-1, 2)
        held, counts = np.unique(pairs[:, 0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], names=["term", "df"])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` numbers from ``starts[i]``, for every i."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Best:
    """The best documents of every item among the classes seen so far."""

    def __init__(self, keep: int) -> None:
        self.keep = keep
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def floors(self, items: int) -> np.ndarray:
        """The score that a further document of each item must reach."""
        floors = np.ones(items, np.int64)
        last = np.flatnonzero(self._places() == self.keep - 1)
        floors[self.item[last]] = self.score[last]
        return floors

    def _places(self) -> np.ndarray:
        first = np.flatnonzero(np.diff(self.item, prepend=-1))
        return np.arange(len(self.item)) - np.repeat(first, np.diff(np.append(first, len(self.item))))

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        item, score, doc = (np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, item))
        self.item, self.score, self.doc = item[order], score[order], doc[order]
        kept = self._places() < self.keep
        self.item, self.score, self.doc = self.item[kept], self.score[kept], self.doc[kept]


def _scores(index, items: int, keep: int):
    """Score every class for every item; return the best documents of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, item_of, weight_of = index.value
        best = _Best(keep)
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            pairs = np.frombuffer(b"".join(vectors), "<i4").reshape(-1, 2).astype(np.int64)
            owner = np.repeat(np.arange(len(vectors)), [len(v) // 8 for v in vectors])
            term, tf = pairs[:, 0], pairs[:, 1]
            part = 1_000_000_000 * tf // (1000 * tf + 12 * batch.column("m").to_numpy()[owner])
            uses = starts[term + 1] - starts[term]
            cells = np.cumsum(np.bincount(owner, uses, len(vectors)) + items) // _CELLS
            ends = batch.column("docs").offsets.to_numpy()
            docs = batch.column("docs").values.to_numpy()
            firsts = np.flatnonzero(np.diff(cells, prepend=-1))
            for first, last in zip(firsts, np.append(firsts[1:], len(vectors)), strict=True):
                here = slice(*np.searchsorted(owner, (first, last)))
                # One product for each item that uses the term.
                entry = _ranges(starts[term[here]], uses[here])
                cell = np.repeat((owner[here] - first) * items, uses[here]) + item_of[entry]
                score = np.zeros((last - first) * items, np.int64)
                np.add.at(score, cell, weight_of[entry] * np.repeat(part[here], uses[here]))
                score = score.reshape(-1, items)
                row, item = np.nonzero(score >= best.floors(items))
                low, size = ends[first + row].astype(np.int64), np.diff(ends)[first + row]
                best.add(np.repeat(item, size), np.repeat(score[row, item], size), docs[_ranges(low, size)])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.item, best.score, best.doc)], names=["item", "score", "doc"])

    return run


def _search_block(documents: DataFrame, items: DataFrame, keep: int) -> DataFrame:
    spark = documents.sparkSession
    context = spark.sparkContext
    rows = items.collect()  # bounded by BLOCK_CHARS
    wanted = [Counter(terms((row["text"] or "").encode())) for row in rows]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    kind = items.schema["item"].dataType.simpleString()
    if not vocabulary:
        return spark.createDataFrame([], f"name {kind}, rank int, doc long, score long")

    vectors = stored(documents.mapInArrow(_vectors(context.broadcast(vocabulary)), "doc long, n long, vector binary"))
    total, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counts = vectors.select("vector").mapInArrow(_document_counts, "term int, df long").groupBy("term").agg(F.sum("df"))
    for term, df in counts.collect():
        holders[term] = df
    weight = np.floor(1000 * np.log((2 * total + 2) / (2 * holders + 1))).astype(np.int64)

    # Items by term: those of term t are entries starts[t] to starts[t + 1].
    uses = sorted((vocabulary[term], item, n) for item, counted in enumerate(wanted) for term, n in counted.items())
    term, item, times = np.array(uses, np.int64).T
    index = context.broadcast((np.searchsorted(term, np.arange(len(vocabulary) + 1)), item, times * weight[term]))

    norm = F.expr(f"75 + (25 * n * {total}L) DIV {max(length, 1)}L")
    same = ["hash", "m", "vector"]
    members = (
        vectors.filter((F.length("vector") > 0) & F.col("doc").isNotNull())
        .select("doc", norm.alias("m"), "vector")
        .withColumn("hash", F.xxhash64("vector", "m"))
        .withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("doc")))
        .filter(F.col("place") <= keep)
    )
    classes = members.groupBy(*same).agg(F.collect_list("doc").alias("docs")).select("m", "vector", "docs")
    found = classes.mapInArrow(_scores(index, len(rows), keep), "item long, score long, doc long")
    names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(rows)], f"item long, name {kind}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
    return ranked.join(F.broadcast(names), "item").select("name", "rank", "doc", "score")


def search(
    documents: DataFrame, items: DataFrame, keep: int = 20, item_column: str = "item_id", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The ``keep`` documents with the highest scores above 0 for every row of ``items``.

    A term weighs more the fewer documents hold it and counts less each time it
    recurs in a document, the more so in a long one.  Returns the item column,
    ``rank`` (from 1), the id column and ``score``; equal scores go by ascending id.

    Null and empty texts have no terms: such documents are never found and such
    items find nothing.  Every row is a document of its own, so repeated rows
    take several places; documents without an id count in all statistics but
    are not returned.  Items that repeat in full are searched once; different
    texts under one item id are ranked each for itself.  Other columns are ignored.
    """
    items = items.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text")).distinct()
    source = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 2 * chars // BLOCK_CHARS if chars > BLOCK_CHARS else 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = [_search_block(source, items.filter(block == i), keep) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found).select(
        F.col("name").alias(item_column), "rank", F.col("doc").alias(id_column), "score"
    )
