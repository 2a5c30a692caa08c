"""Keyed upserts for ``foreachBatch`` sinks.

Every micro-batch is one commit (see ``seasonkit.sources.commits``): the new rows
of the keys that it touches, and a marker row for each of these keys.  The rows
of a key are those of the last commit that has its marker, so a batch writes only
what changed, and a key whose rows all went away leaves none.  A batch that was
committed is skipped, so a restart after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit.sources.commits import commit, commits, live, read_commits

# A table of more folders than this is compacted by the next batch.
MAX_FOLDERS = 64


def read_rows(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The table's current rows (an empty frame of ``schema`` before the first batch)."""
    stored = read_commits(spark, table, live(commits(spark, table)), f"{schema}, _marker boolean, _commit long")
    last = stored.filter("_marker").groupBy(*keys).agg(F.max("_commit").alias("_last"))
    last = last.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    rows = stored.filter("NOT _marker")
    same = F.col("_commit") == F.col("_last")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return rows.join(last, same, "left_semi").drop("_marker", "_commit")


def replace_rows(spark: SparkSession, table: str, batch: str, keys: DataFrame, rows: DataFrame, schema: str) -> None:
    """Let ``rows`` take the place of all stored rows of ``keys``."""
    done = commits(spark, table)
    if any(c.batch == batch for c in done):
        return

    def write(name: str, marked: DataFrame, content: DataFrame, replaces=()) -> None:
        number = len(done) + 1
        both = content.withColumn("_marker", F.lit(False)).unionByName(
            marked.distinct().withColumn("_marker", F.lit(True)), allowMissingColumns=True
        )
        done.append(commit(table, name, both.withColumn("_commit", F.lit(number).cast("long")), number, replaces=replaces))

    write(batch, keys, rows)
    if len(live(done)) > MAX_FOLDERS:
        current = read_rows(spark, table, keys.columns, schema)
        write("compacted", current.select(*keys.columns), current, live(done))
