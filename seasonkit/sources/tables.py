"""Warehouse tables: typed Parquet tables read by name under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps filters and column pruning at the scan, so callers select
    and filter as usual and only the needed columns are read.
    """
    return spark.read.parquet(table_path(root, name))
