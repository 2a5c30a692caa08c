"""Removal of word passages that repeat.

Windows of the minimum length that also start earlier in the corpus are found
by sorting (see ``windows``); those that touch or overlap form one factor,
which is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.arrays import text_bytes, word_bounds, word_codes
from seasonkit.llm.tables import document_key
from seasonkit.llm.windows import repeated_spans


def _word_symbols(data: np.ndarray) -> np.ndarray:
    return word_codes(data, *word_bounds(data))


def factors(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Spans that touch or overlap, joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, words, removed, found = [], [], [], []
        spans = batch.column("spans")
        for i, data in enumerate(text_bytes(batch.column("_text"))):
            starts, ends = word_bounds(data)
            cut = []
            if spans[i].is_valid:
                values = spans[i].values
                cut = factors(values.field("start").to_numpy(), values.field("end").to_numpy())
            raw, pieces, at = data.tobytes(), [], 0
            for low, high in [*cut, (len(starts), len(starts))]:
                if low > at:
                    pieces.append(b" ".join(raw[starts[at] : ends[low - 1]].split()))
                at = high
            kept.append(b" ".join(pieces))
            words.append(len(starts))
            removed.append(sum(high - low for low, high in cut))
            found.append([{"start": low, "end": high} for low, high in cut])
        names = [n for n in batch.schema.names if n not in ("_text", "spans")]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(n) for n in names], pa.array(words), pa.array(removed), pa.array(found, kind), pa.array(kept, pa.binary()).cast(pa.string())],
            names=[*names, "n_words", "n_removed", "factors", "kept"],
        )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut every word covered by a window of ``min_words`` words that also starts earlier.

    Earlier is a smaller id, or the same document further left; windows are
    judged on the input.  Returns the id column, ``n_words``, ``n_removed``,
    ``factors`` (word spans cut) and ``kept`` (remaining words joined by one
    space).  A null text has no words, documents without an id come last, and
    rows that repeat id and text count as one document.  Other columns are
    ignored.
    """
    source = documents.select(F.col(id_column), F.col(text_column))
    spans = repeated_spans(source, _word_symbols, min_words, id_column, text_column)
    texts = source.select(F.col(id_column).alias("_id"), *document_key(id_column, text_column), F.col(text_column).alias("_text"))
    joined = texts.join(spans, ["doc", "body"], "left").select("_id", "_text", "spans")
    kind = source.schema[id_column].dataType.simpleString()
    schema = f"_id {kind}, n_words long, n_removed long, factors array<struct<start: long, end: long>>, kept string"
    return joined.mapInArrow(_cut, schema).withColumnRenamed("_id", id_column)
