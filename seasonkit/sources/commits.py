"""Tables that grow by commits.

Every commit adds one folder of Parquet files under ``<table>/data`` and then
one row to ``<table>/_commits``, which names the folder.  Readers see committed
folders only, so a run that stops half-way leaves nothing behind that counts,
and running it again writes a new folder.  Nothing that others may be reading is
ever rewritten.

A commit can replace earlier ones, which is how ``compact`` joins many small
folders.  Replaced folders stay on disk until ``replaced_folders`` is used to
delete them, once no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT = "number long, batch string, folder string, replaces array<string>"


@dataclass(frozen=True)
class Commit:
    """The ``number``-th commit of a table: the batch it holds and its folder."""

    number: int
    batch: str
    folder: str
    replaces: tuple[str, ...] = ()


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds Parquet files.  Only a missing or empty folder
    counts as absent; any other failure is raised, since taking stored rows for
    absent would lose them."""
    try:
        spark.read.parquet(path)  # resolving the reader lists the folder and reads a footer
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def commits(spark: SparkSession, table: str) -> list[Commit]:
    """All commits of a table, oldest first: one small row for each."""
    path = f"{table}/_commits"
    if not folder_exists(spark, path):
        return []
    rows = spark.read.schema(_COMMIT).parquet(path).collect()
    return sorted((Commit(r.number, r.batch, r.folder, tuple(r.replaces)) for r in rows), key=lambda c: (c.number, c.folder))


def live(found: Sequence[Commit]) -> list[Commit]:
    """The commits that no later one replaces."""
    replaced = {folder for c in found for folder in c.replaces}
    return [c for c in found if c.folder not in replaced]


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders that readers no longer use, for whoever looks after the storage to delete."""
    return sorted(f"{table}/data/{folder}" for c in commits(spark, table) for folder in c.replaces)


def read_commits(spark: SparkSession, table: str, found: Sequence[Commit], schema: str) -> DataFrame:
    """The rows of the given commits, an empty table of ``schema`` if there are none."""
    folders = [f"{table}/data/{c.folder}" for c in found]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*folders).drop("part")


def commit(
    table: str, batch: str, rows: DataFrame, number: int, partition_by: Sequence[str] = (), replaces: Sequence[Commit] = ()
) -> Commit:
    """Write ``rows`` as one new folder and record it."""
    spark = rows.sparkSession
    done = Commit(number, batch, f"part={uuid.uuid4().hex}", tuple(c.folder for c in replaces))
    # Sized by the data: small partitions are joined and large ones split before writing.
    sized = rows.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else rows.hint("rebalance")
    sized.write.partitionBy(*partition_by).parquet(f"{table}/data/{done.folder}")
    mark = spark.createDataFrame([(done.number, done.batch, done.folder, list(done.replaces))], _COMMIT)
    mark.coalesce(1).write.mode("append").parquet(f"{table}/_commits")
    return done
