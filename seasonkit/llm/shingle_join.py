"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Texts are first sorted into *families* by min-wise hashing: the smallest shingle
under a random order is the same in two sets with a probability equal to their
similarity.  A band is the fingerprint of five such shingles, and texts that
share a band belong to one family.  There are enough bands that two texts just
similar enough to be linked share none once in 100 million pairs; more similar
ones are missed more rarely still, and texts that only share a passage seldom meet.

Inside a family links are found by T-occurrence search.  A document asks for
the members that occur in at least T of its shingles' inverted lists: the
shortest lists are merged with a heap, and the members met there are looked up
in the remaining long lists by binary search (the DivideSkip method).  The
search walks from document to document and only looks for members not reached
yet, because one link to a group is enough to belong to it; a group of
near-copies therefore costs about one pass, not one for every pair.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.arrays import mixed, paired, shingles, signed, text_bytes, word_bounds, word_codes
from seasonkit.llm.components import connected_components
from seasonkit.llm.runs import map_sorted, star_links
from seasonkit.llm.tables import small_or_shuffled, stored

# Smallest shingles in a band, and the chance that a barely similar pair shares no band.
BAND_HASHES = 5
MISSED = 1e-8
# Shingles held by one search task; a larger family is searched block by block.
TASK_SHINGLES = 1 << 22
_CHUNK = 1 << 10
_PROBES = 1 << 18


def text_shingles(data: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of a text, with A-Z read as a-z."""
    return shingles(word_codes(data, *word_bounds(data), fold_case=True), size)


def _set_code(tokens: np.ndarray) -> int:
    """One fingerprint for a whole set."""
    total = mixed(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(signed(mixed(np.array([total], np.uint64)))[0])


def needed(size, percent: int):
    """Smallest overlap that a set of ``size`` shingles must have with a similar one."""
    return -(-size * percent // 100)


def shingle_orders(percent: int) -> np.ndarray:
    """Odd multipliers, each of which puts shingles in another order: one row for
    each band that a similarity of ``percent`` needs."""
    n = math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.99) ** BAND_HASHES))
    return np.random.default_rng(20_240_502).integers(0, 2**31, (n, BAND_HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def text_bands(tokens: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The bands of a set of shingles."""
    codes = (tokens >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(orders.size, 2**32 - 1, np.uint32)
    for i in range(0, len(codes), _CHUNK):
        np.minimum(smallest, np.multiply.outer(orders.ravel(), codes[i : i + _CHUNK]).min(axis=1), out=smallest)
    bands = np.arange(len(orders), dtype=np.uint64)
    for column in smallest.reshape(orders.shape).T.astype(np.uint64):
        bands = paired(bands, column)
    return bands


def _sets(size: int, percent: int):
    """For each text its set size, set fingerprint and bands."""
    orders = shingle_orders(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes, bands = [], [], []
            for data in text_bytes(batch.column("_text")):
                tokens = text_shingles(data, size)
                n = len(tokens)
                sizes.append(n)
                codes.append(_set_code(tokens) if n else None)
                bands.append(signed(text_bands(tokens, orders)) if n else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_body"), pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "body", "n_shingles", "node", "bands"],
            )

    return run


class InvertedLists:
    """Inverted lists of the shingles of some sets, for T-occurrence search."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        sizes = np.array([len(s) for s in sets])
        tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.n = len(sets)
        self.sizes = sizes
        self.ids = np.split(ids, np.cumsum(sizes)[:-1])
        self.keys = np.sort(ids * self.n + np.repeat(np.arange(self.n), sizes))
        self.ends = np.searchsorted(self.keys, np.arange(len(tokens) + 1) * self.n)

    def similar(self, query: int, alive: np.ndarray, percent: int) -> np.ndarray:
        """Sets still ``alive`` whose similarity to ``query`` reaches ``percent``."""
        ids = self.ids[query]
        threshold = needed(len(ids), percent)
        ids = ids[np.argsort(self.ends[ids + 1] - self.ends[ids], kind="stable")]
        short, long_ = ids[: len(ids) - threshold + 1], ids[len(ids) - threshold + 1 :]
        lists = []
        for i in short.tolist():
            members = self.keys[self.ends[i] : self.ends[i + 1]] - i * self.n
            lists.append(members[alive[members]].tolist())
        merged = [(member, sum(1 for _ in same)) for member, same in itertools.groupby(heapq.merge(*filter(None, lists)))]
        if not merged:
            return np.zeros(0, np.int64)
        members, counts = np.array(merged).T
        fits = (self.sizes[members] * 100 >= len(ids) * percent) & (len(ids) * 100 >= self.sizes[members] * percent)
        members, counts = members[fits], counts[fits]
        step = max(1, _PROBES // max(1, len(long_)))
        for i in range(0, len(members), step):
            probes = long_[:, None] * self.n + members[None, i : i + step]
            at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
            counts[i : i + step] += (self.keys[at] == probes).sum(axis=0)
        return members[100 * counts >= percent * (len(ids) + self.sizes[members] - counts)]


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect each group."""
    lists, names = InvertedLists(sets), np.arange(len(sets))
    alive, left, links = np.ones(len(sets), bool), len(sets), []
    for start in range(len(sets)):
        reached = [start]
        while reached:
            name = reached.pop()
            place = np.searchsorted(names, name)
            if name == start:
                if place == len(names) or names[place] != name or not alive[place]:
                    break
                alive[place] = False
                left -= 1
            found = lists.similar(place, alive, percent)
            alive[found] = False
            left -= len(found)
            links += [(name, other) for other in names[found].tolist()]
            reached += names[found].tolist()
            if not left:
                return links
        if left < len(names) // 2:  # forget the sets that are done
            keep = np.flatnonzero(alive)
            names, sets = names[keep], [sets[i] for i in keep]
            lists, alive = InvertedLists(sets), np.ones(len(keep), bool)
    return links


def _search(size: int, percent: int):
    """Search each task-sized part of a family; rows arrive sorted by part."""

    def found(nodes: dict[int, np.ndarray]) -> pa.RecordBatch:
        names = np.array(list(nodes))
        pairs = spanning_links(list(nodes.values()), percent) if len(nodes) > 1 else []
        a, b = names[np.array(pairs, np.int64).reshape(-1, 2)].T
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nodes = None, {}
        for batch in batches:
            keys = zip(*[batch.column(c).to_pylist() for c in ("family", "i", "j", "node")], strict=True)
            for (*key, node), data in zip(keys, text_bytes(batch.column("text")), strict=True):
                if key != part:
                    if nodes:
                        yield found(nodes)
                    part, nodes = key, {}
                tokens = text_shingles(data, size)
                if len(tokens) and _set_code(tokens) == node:
                    nodes[node] = tokens
        if nodes:
            yield found(nodes)

    return run


def _first() -> Column:
    """The row with the smallest id of a group, one without an id only if all are."""
    return F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "body"))


def _labelled(documents: DataFrame, shingle_words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """For each row ``id``, ``body``, ``n_shingles`` and the ``label`` of its group,
    null for a text without words."""
    texts = documents.select(F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_body"), F.col(text_column).alias("_text"))
    kind = documents.schema[id_column].dataType.simpleString()
    sets = stored(texts.mapInArrow(_sets(shingle_words, percent), f"id {kind}, body long, n_shingles long, node long, bands array<long>"))

    bands = sets.filter("n_shingles > 0").select(F.explode("bands").alias("band"), "node")
    families = connected_components(stored(map_sorted(bands, star_links, "a long, b long")))

    # One text for each node of a family, and parts small enough for a task.
    members = sets.groupBy("node").agg(_first().alias("first"), F.first("n_shingles").alias("n_shingles")).join(families, "node")
    blocks = members.groupBy("label").agg(
        F.ceil(F.sum("n_shingles") * 2 / TASK_SHINGLES).alias("blocks")
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.when(F.col("blocks") > 1, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.lit(-1).cast("long")))
    placed = (
        members.join(blocks, "label")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .filter("other != block")
        .select("first.id", "first.body", "node", F.col("label").alias("family"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    same = texts["_id"].eqNullSafe(placed["id"]) & (texts["_body"] == placed["body"])
    parts = texts.join(placed, same).select("family", "i", "j", "node", F.col("_text").alias("text"))
    links = (
        parts.repartition("family", "i", "j")
        .sortWithinPartitions("family", "i", "j")
        .mapInArrow(_search(shingle_words, percent), "a long, b long")
    )
    groups = connected_components(links)

    return sets.join(groups, "node", "left").select("id", "body", "n_shingles", F.coalesce("label", "node").alias("label"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of documents linked by shingle similarity of at least ``percent``.

    A text with fewer than ``shingle_words`` words is one shingle; a null text
    or one without words has none and is linked with nothing.  Returns, for
    each row, the id column, ``n_shingles``, ``component_id``, the smallest id that
    links reach, and ``body``, Spark's ``xxhash64`` of the text.  Texts with equal shingles are one node, so copies and
    rows with repeated ids stay together.  Rows without an id are linked like others; a group
    of such rows only has no ``component_id``.  Other columns are ignored.
    """
    labelled = _labelled(documents, shingle_words, percent, id_column, text_column)
    smallest = labelled.filter("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("label").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return labelled.join(smallest, "label", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), "body"
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group, with all columns.

    Documents without words stay.  Rows that share id and text are one document."""
    labelled = stored(_labelled(documents, 5, 80, id_column, text_column).filter("label IS NOT NULL").select("id", "body", "label"))
    others = labelled.join(labelled.groupBy("label").agg(_first().alias("first")), "label")
    others = others.filter(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("body") == F.col("first.body"))))
    dropped = stored(others.select(F.col("id").alias("_id"), F.col("body").alias("_body")).distinct())
    same = documents[id_column].eqNullSafe(dropped["_id"]) & (F.xxhash64(documents[text_column]) == dropped["_body"])
    return documents.join(small_or_shuffled(dropped), same, "left_anti")
