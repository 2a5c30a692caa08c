"""Groups of equal keys in globally sorted rows.

Rows are dealt by range and sorted, so a task sees equal keys one after another
and keeps only the last row in memory.  A key with very many rows spreads over
several tasks; each function says how a group that crosses such a border is
completed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_sorted(rows: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Sort ``rows`` by all their columns over the whole cluster, drop those equal
    to the one before, and apply ``run`` to the batches of each part."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [None] * len(rows_columns)
        for batch in batches:
            if batch.num_rows:
                columns = arrays(batch)
                again = np.logical_and.reduce([follows(x, end) for x, end in zip(columns, last, strict=True)])
                last = [x[-1] for x in columns]
                yield batch.filter(pa.array(~again)) if again.any() else batch

    rows_columns = rows.columns
    in_order = rows.repartitionByRange(*rows_columns).sortWithinPartitions(*rows_columns)
    return in_order.mapInArrow(lambda batches: run(distinct(batches)), schema)


def arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy() for column in batch.columns]


def follows(values: np.ndarray, last: int | None) -> np.ndarray:
    """Which values equal the one before them; ``last`` is the one before the first."""
    same = np.empty(len(values), bool)
    same[1:] = values[1:] == values[:-1]
    same[:1] = last is not None and values[0] == last
    return same


def to_batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def reference_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows ``anchor, content, ...``: the rows that repeat the content of an
    earlier one (``open`` false) and the first row of each content whose anchor
    has several (``open`` true).

    At the borders of a part the first row of a content counts as one of
    several, since others may lie in the next part."""
    names = ["doc", "body", "place", "open"]
    last: tuple = (None, None)
    head = None  # first row of the current anchor while it has one content only
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, content, *rest = arrays(batch)
        same_anchor = follows(anchor, last[0])
        copy = same_anchor & follows(content, last[1])
        other = same_anchor & ~copy
        group = np.cumsum(~same_anchor)  # 0: continued from the batch before
        several = np.bincount(group[other], minlength=group[-1] + 1) > 0
        heads = np.flatnonzero(~same_anchor)
        open_ = other.copy()
        open_[heads] = several[group[heads]]
        if last[0] is None:
            open_[0] = True
        if head is not None and several[0]:
            yield to_batch([*head, np.array([True])], names)
            head = None
        if len(heads):
            end = heads[-1]
            head = None if open_[end] else [x[end : end + 1].copy() for x in rest]
        chosen = copy | open_
        yield to_batch([*[x[chosen] for x in rest], open_[chosen]], names)
        last = (anchor[-1], content[-1])
    if head is not None:
        yield to_batch([*head, np.array([True])], names)


# Kinds of rows that ``repeated_rows`` returns.
REPEATED, FIRST, LAST = 0, 1, 2


def repeated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows ``key, ...``: those that repeat an earlier key, and the first and
    the last row of the part, from which the caller tells whether the first one
    repeats a key of the part before."""
    names, last, end = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = [*batch.schema.names, "kind"]
        columns = arrays(batch)
        kind = np.where(follows(columns[0], last), REPEATED, -1)
        if last is None:
            kind[0] = FIRST
        yield to_batch([*[x[kind >= 0] for x in columns], kind[kind >= 0]], names)
        last, end = columns[0][-1], [x[-1:].copy() for x in columns]
    if end is not None:
        yield to_batch([*end, np.array([LAST])], names)


def star_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows ``key, node``: a link from the first node of each key to its others.

    The first and last key of a part become nodes of their own, which joins
    what the parts on both sides have of them."""
    last, hub = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = arrays(batch)
        same = follows(key, last)
        hubs = np.concatenate(([node[0] if hub is None else hub], node[~same]))[np.cumsum(~same)]
        links = np.stack([hubs, node])[:, same & (hubs != node)]
        if last is None:
            links = np.concatenate([links, [[node[0]], [key[0]]]], axis=1)
        yield to_batch(list(np.unique(links, axis=1)), ["a", "b"])
        last, hub = key[-1], hubs[-1]
    if last is not None:
        yield to_batch([np.array([hub]), np.array([last])], ["a", "b"])
