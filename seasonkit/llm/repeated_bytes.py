"""Removal of byte passages that repeat within or between documents.

Sorting every byte position of a corpus would write many times its size.  The
positions that matter are found by ``windows`` instead: a sample that no repeated
passage can avoid is sorted by the bytes that follow, unique ones drop out, and
only what is left is compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.arrays import BYTE_CODES, covered, text_bytes
from seasonkit.llm.tables import document_key
from seasonkit.llm.windows import repeated_spans


def _byte_symbols(data: np.ndarray) -> np.ndarray:
    return BYTE_CODES[data]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, runs = [], [], [], []
        spans = batch.column("spans")
        for i, data in enumerate(text_bytes(batch.column("_text"))):
            gone = np.zeros(len(data), bool)
            if spans[i].is_valid:
                found = spans[i].values
                gone = covered(len(data), found.field("start").to_numpy(), found.field("end").to_numpy())
            kept.append(data[~gone].tobytes())
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
        names = [n for n in batch.schema.names if n not in ("_text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(n) for n in names], pa.array(sizes), pa.array(removed), pa.array(runs), pa.array(kept, pa.binary())],
            names=[*names, "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut every byte covered by a ``min_bytes`` string that also starts earlier.

    Earlier is a smaller id, or the same document further left.  Strings are
    judged on the input and never cross documents.  Returns the id column,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the remaining bytes; a cut can split a character).  A null text is empty,
    documents without an id come last, and rows that repeat id and text count
    as one document.  Other columns are ignored.
    """
    source = documents.select(F.col(id_column), F.col(text_column))
    spans = repeated_spans(source, _byte_symbols, min_bytes, id_column, text_column)
    texts = source.select(F.col(id_column).alias("_id"), *document_key(id_column, text_column), F.col(text_column).alias("_text"))
    joined = texts.join(spans, ["doc", "body"], "left").select("_id", "_text", "spans")
    kind = source.schema[id_column].dataType.simpleString()
    out = joined.mapInArrow(_cut, f"_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("_id", id_column)
