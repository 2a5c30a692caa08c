"""Shared steps of the corpus operators: row keys and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.session import work_dir

# Documents without an id sort after all others.
LAST_ID = 2**63 - 1

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


# Deletes a query's shuffle files when the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder named by
    ``spark.checkpoint.dir`` and read it back: the lineage ends there, so a
    lost executor costs no recomputation of earlier stages, and the shuffle
    files behind it, which can be larger than the input, are deleted.  With
    ``partition_by``, later filters on these columns read only what they need."""
    spark = df.sparkSession
    path = work_dir(spark, "corpus", uuid.uuid4().hex)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Columns ``doc`` and ``body`` that identify a row even when ids are null
    or repeated: rows that share both hold the same text under the same id."""
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("body"),
    ]


def small_or_shuffled(table: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is small.  Its
    rows are counted from the Parquet footers; a larger one joins by shuffle."""
    return F.broadcast(table) if table.count() <= max_rows else table
