"""Windows of fixed length that also start earlier in a corpus.

A text is a sequence of symbols (bytes or words) and a *window* is ``window``
consecutive symbols of one text.  Every window is assigned to its *anchor*,
the half-length run inside it with the smallest fingerprint.  Equal windows have
equal anchors, so only texts that share an anchor are compared, and about one
position in a quarter of the window becomes a row instead of every position.  Neighbouring windows with the same anchor form a *block*.

1. Blocks are sorted by anchor and content.  A block whose anchor occurs once
   holds no repeated window and drops out.
2. Of equal blocks, the earliest is the reference; every window of the others
   is repeated.
3. References that share an anchor but differ are compared window by window,
   again by sorting.

Only positions and fingerprints are sorted.  A passage found in a third of all
texts spreads over as many sorted parts as it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.arrays import paired, run_codes, signed, text_bytes
from seasonkit.llm.runs import FIRST, LAST, REPEATED, map_sorted, reference_blocks, repeated_rows, to_batch
from seasonkit.llm.tables import document_key, stored

# Symbols handled at a time; positions inside a piece take the low bits below.
_PIECE = 1 << 20
_PLACE = np.uint64(_PIECE * 2 - 1)
# Rows handed back to Spark at a time.
_ROWS = 1 << 16
# A block's first window and its number of windows share one number.
_COUNTS = 1 << 20


@dataclass(frozen=True)
class Blocks:
    """Blocks of one text: fingerprints of anchor and content, first window
    and number of windows."""

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    count: np.ndarray


def window_codes(codes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Fingerprints of the windows at ``starts``, each from the pair of
    half-length runs that covers it."""
    return paired(codes[starts], codes[starts + window - (window + 1) // 2])


def blocks_of(symbols: np.ndarray, window: int) -> Blocks:
    """Cut the windows of a text into blocks."""
    parts, anchor = [], (window + 1) // 2
    step = _PIECE - window
    for offset in range(0, max(1, len(symbols) - window + 1), step):
        piece = symbols[offset : offset + step + window - 1]
        if len(piece) < window:
            continue
        codes = run_codes(piece, anchor)
        best = (codes & ~_PLACE) | np.arange(len(codes), dtype=np.uint64)
        width, span = 1, window - anchor + 1
        while width < span:
            move = min(width, span - width)
            best = np.minimum(best[:-move], best[move:])
            width += move
        place = (best & _PLACE).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        last = np.concatenate((first[1:], [len(place)])) - 1
        ends = paired(window_codes(codes, first, window), window_codes(codes, last, window))
        content = paired(ends, (last - first).astype(np.uint64))
        parts.append((codes[place[first]], content, first + offset, last - first + 1))
    if not parts:
        return Blocks(*[np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)])
    return Blocks(*[np.concatenate(x) for x in zip(*parts, strict=True)])


def _block_rows(symbols_of: Callable, window: int) -> Callable:
    names = ["anchor", "content", "doc", "body", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, bodies = batch.column("doc").to_numpy(), batch.column("body").to_numpy()
            ready, rows = [], 0
            for i, data in enumerate(text_bytes(batch.column("text"))):
                b = blocks_of(symbols_of(data), window)
                if n := len(b.start):
                    place = b.start * _COUNTS + b.count
                    ready.append((signed(b.anchor), signed(b.content), np.full(n, docs[i]), np.full(n, bodies[i]), place))
                    rows += n
                if rows >= _ROWS:
                    yield _batch(ready, names)
                    ready, rows = [], 0
            if ready:
                yield _batch(ready, names)

    return run


def _batch(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    return to_batch([np.concatenate(x) for x in zip(*parts, strict=True)], names)


def _window_rows(symbols_of: Callable, window: int) -> Callable:
    """Fingerprints of all windows of the blocks that start at ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["window", "doc", "body", "start"]
        for batch in batches:
            docs, bodies = batch.column("doc").to_numpy(), batch.column("body").to_numpy()
            open_ = batch.column("open")
            ready, rows = [], 0
            for i, data in enumerate(text_bytes(batch.column("text"))):
                symbols = symbols_of(data)
                b = blocks_of(symbols, window)
                chosen = np.isin(b.start, open_[i].values.to_numpy())
                first, count = b.start[chosen], b.count[chosen]
                starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                if len(starts):
                    codes = signed(window_codes(run_codes(symbols, (window + 1) // 2), starts, window))
                    ready.append((codes, np.full(len(starts), docs[i]), np.full(len(starts), bodies[i]), starts))
                    rows += len(starts)
                if rows >= _ROWS:
                    yield _batch(ready, names)
                    ready, rows = [], 0
            if ready:
                yield _batch(ready, names)

    return run


def repeated_spans(
    documents: DataFrame,
    symbols_of: Callable[[np.ndarray], np.ndarray],
    window: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Spans of symbols covered by windows that also start earlier.

    ``symbols_of`` turns the UTF-8 bytes of a text into 64-bit symbols.
    Earlier means a smaller id, or the same text further left.  Returns
    ``doc, body`` (see ``document_key``) and ``spans``, an array of
    ``(start, end)`` that may overlap; texts without repeats have no row.
    """
    texts = documents.select(*document_key(id_column, text_column), F.col(text_column).alias("text"))
    blocks = texts.filter(F.length("text") > 0).mapInArrow(
        _block_rows(symbols_of, window), "anchor long, content long, doc long, body long, place long"
    )
    found = stored(map_sorted(blocks, reference_blocks, "doc long, body long, place long, open boolean"))
    start, count = F.expr(f"place DIV {_COUNTS}"), F.col("place") % _COUNTS
    copies = found.filter("NOT open").select("doc", "body", start.alias("start"), (start + count - 1 + window).alias("end"))

    # Windows of differing references: only texts that hold such a block are needed.
    per_text = found.filter("open").groupBy("doc", "body").agg(F.collect_list(start).alias("open"))
    windows = texts.join(per_text, ["doc", "body"]).mapInArrow(
        _window_rows(symbols_of, window), "window long, doc long, body long, start long"
    )
    again = stored(map_sorted(windows, repeated_rows, "window long, doc long, body long, start long, kind long"))
    ends = again.filter(F.col("kind") == LAST).select("window", F.struct("doc", "body", "start").alias("before"))
    crossing = again.filter(F.col("kind") == FIRST).join(ends, "window").filter("before < struct(doc, body, start)")
    single = (
        again.filter(F.col("kind") == REPEATED)
        .select("doc", "body", "start")
        .unionByName(crossing.select("doc", "body", "start"))
        .withColumn("end", F.col("start") + window)
    )
    return copies.unionByName(single).groupBy("doc", "body").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
