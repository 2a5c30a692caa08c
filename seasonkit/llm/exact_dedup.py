"""Exact duplicates, found with a two-pass Bloom filter.

The first pass sets each text's bits in a filter and keeps those set more than
once.  The second pass tests every text: one of whose bits is set only once is
unique and passes straight through; only the others are grouped.  Everything is
DataFrame functions; texts are read once, for their hash and length.

A filter has a fixed largest size.  A corpus that needs more bits is divided by
hash, so that equal texts stay together, and each share gets a filter of its own.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.tables import LAST_ID, SPACES, small_or_shuffled, stored

# Bits of the filter for each document; two are set for each text.
BITS_PER_DOCUMENT = 16
# 2^28 bits, kept as 64-bit words, bound what is broadcast: enough for 17 million documents.
MAX_FILTER_BITS = 1 << 28


def _bits(size: int) -> list[Column]:
    """The two filter bits of a text, from independent hashes."""
    return [F.pmod(F.xxhash64("text_hash", F.lit(i)), F.lit(size)) for i in (1, 2)]


def _set_twice(hashes: DataFrame, size: int) -> DataFrame:
    """Words (``slot``, ``bits``) of the filter of bits that were set more than once."""
    return (
        hashes.select(F.explode(F.array(*_bits(size))).alias("bit"))
        .groupBy("bit")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .groupBy(F.expr("bit DIV 64").alias("slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
    )


def text_hash(text_column: str) -> Column:
    """SHA-256 of a text without white space."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return F.unhex(F.sha2(F.translate(text, SPACES, "").cast("binary"), 256))


def find_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_length: bool = False
) -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Of equal texts the longest original (in characters) stays, then the one
    with the smallest id; an id that is null comes last, and of rows that
    repeat the same id and length one stays.  A null text is an empty text.
    Returns one row per document: the id column, ``keep_id``, ``group_size``,
    ``kept`` and ``text_hash`` (SHA-256 of the text without white space), and
    with ``keep_length`` also ``n_chars``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    hashes = stored(
        documents.select(
            F.col(id_column).alias("id"),
            text_hash(text_column).alias("text_hash"),
            F.length(text).cast("long").alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    shares = math.ceil(hashes.count() * BITS_PER_DOCUMENT / MAX_FILTER_BITS)
    if shares <= 1:
        result = _grouped(hashes)
    else:
        divided = stored(hashes.withColumn("share", F.pmod(F.xxhash64("text_hash", F.lit(0)), F.lit(shares)).cast("int")), "share")
        # One share after the other, so that one filter at a time is broadcast.
        result = reduce(DataFrame.unionByName, [stored(_grouped(divided.filter(F.col("share") == i).drop("share"))) for i in range(shares)])
    return (result if keep_length else result.drop("n_chars")).withColumnRenamed("id", id_column)


def _grouped(hashes: DataFrame) -> DataFrame:
    """Find the groups among ``hashes`` (``id, text_hash, n_chars, row``) with one filter."""
    size = 1 << max(16, math.ceil(math.log2(1 + hashes.count() * BITS_PER_DOCUMENT)))
    repeated = F.broadcast(_set_twice(hashes, size))
    tested = hashes
    for i, bit in enumerate(_bits(size)):
        word = repeated.select(F.col("slot").alias(f"slot{i}"), F.col("bits").alias(f"bits{i}"))
        tested = tested.withColumn(f"bit{i}", bit).join(word, F.expr(f"bit{i} DIV 64 = slot{i}"), "left")
    hit = " AND ".join(f"coalesce(getbit(bits{i}, CAST(bit{i} % 64 AS INT)) = 1, false)" for i in (0, 1))
    tested = tested.select("id", "text_hash", "n_chars", "row", F.expr(hit).alias("maybe_repeated"))

    unique = tested.filter("NOT maybe_repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_hash", "n_chars"
    )
    rows = tested.filter("maybe_repeated")
    order = F.struct(-F.col("n_chars"), F.coalesce(F.col("id").cast("long"), F.lit(LAST_ID)), F.col("row"))
    groups = rows.groupBy("text_hash").agg(
        F.min_by(F.struct("id", "row"), order).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = rows.join(groups, "text_hash").select(
        "id", F.col("stays.id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_hash", "n_chars"
    )
    return unique.unionByName(grouped)


def drop_exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay (see ``find_exact_duplicates``), with all their columns."""
    key = [
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("_id"),
        text_hash(text_column).alias("_hash"),
        F.length(F.coalesce(F.col(text_column), F.lit(""))).alias("_size"),
    ]
    repeated = stored(
        find_exact_duplicates(documents, id_column, text_column, keep_length=True)
        .filter("group_size > 1")
        .groupBy(key[0], F.col("text_hash").alias("_hash"), F.col("n_chars").alias("_size"))
        .agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    )
    columns = documents.columns
    marked = documents.select(*key, F.struct(*[documents[c] for c in columns]).alias("_row")).join(
        small_or_shuffled(repeated), ["_id", "_hash", "_size"], "left"
    )
    passed = marked.filter("_kept IS NULL OR (_kept AND _rows = 1)")
    # the same row more than once: one of them stays
    again = marked.filter("_kept AND _rows > 1").dropDuplicates(["_id", "_hash", "_size"])
    return passed.unionByName(again).select("_row.*")
