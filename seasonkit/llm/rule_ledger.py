"""Quality rules, evaluated once and stored as bits.

The ledger holds, for every document, its measurements and one bit for each
rule that it fails.  A policy is a named set of rules; applying one, comparing
two or asking what a single rule costs needs only the bits, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.arrays import covered, run_codes, text_bytes, word_bounds, word_codes

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Rule name and the condition under which a document fails; the position is its bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "many_repeated_lines": "n_dup_lines > 20 AND 5 * n_dup_lines > n_words",
}

# Versions stay as they were published; a change is a new version.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "many_symbols", "short_words", "long_words", "many_repeated_lines"],
}

_SPACES = b" \t\n\x0b\x0c\r"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW = 5


def measure(data: np.ndarray) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one text."""
    starts, ends = word_bounds(data)
    lengths = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    lines = [line for line in data.tobytes().split(b"\n") if line.strip(_SPACES)]
    repeated = 0
    windows = run_codes(word_codes(data, starts, ends), _WINDOW) if len(starts) >= _WINDOW else []
    if len(windows):
        _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
        found = np.flatnonzero(sizes[group] > 1)
        repeated = int(covered(len(starts), found, found + _WINDOW).sum()) if len(found) else 0
    return (
        len(starts),
        int((lengths[ends] - lengths[starts]).sum()),
        int(_SYMBOL[data].sum()),
        len(lines) - len(set(lines)),
        repeated,
    )


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([measure(data) for data in text_bytes(batch.column("_text"))], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([batch.column("_id"), *[pa.array(v) for v in values.T]], names=["_id", *MEASURES])


def mask(rules: list[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measurements and failed rules of every document.

    Returns the id column, ``n_words``, ``word_chars`` (characters inside
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in five-word runs found more than once) and
    ``failed``, the bits of the rules failed.  A null text has no words.  Rows
    are independent of each other; other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    measured = source.mapInArrow(_measures, f"_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    failed = sum(bits[1:], bits[0]).alias("failed")
    return measured.select(F.col("_id").alias(id_column), *MEASURES, failed)


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failed").bitwiseAND(mask(POLICIES[policy])) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failed`` (documents that
    fail it) and ``only`` (documents that would pass without it)."""
    rules = POLICIES[policy]
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask(rules)).alias("bits")).count()
    rows = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in rules]))
    return (
        patterns.select("bits", "count", rows.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.expr("bits & r.bit != 0"), F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.expr("bits = r.bit"), F.col("count"))), F.lit(0)).alias("only"),
        )
    )
