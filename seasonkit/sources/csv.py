"""CSV datasets in the standard dialect: comma separated, fields holding a
comma, quote or line break enclosed in double quotes with inner quotes
doubled, NULL and empty text both written as an empty field, white space kept,
UTF-8, one header line per part file.

A dataset is a folder of part files.  Reading goes by header name with a
declared schema, never by position and never by inference.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV dataset at ``path`` with ``df``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], replace_all: bool = False) -> None:
    """Write one CSV output per value of ``by``, in ``by_<column>=<value>``
    folders.  The files hold all columns, those of ``by`` too.

    Rewriting a value replaces only that value's folder and leaves the others
    as they are; with ``replace_all``, outputs of earlier runs all go.
    """
    folders = {f"by_{c}": F.col(c) for c in by}
    (
        df.withColumns(folders)
        .hint("rebalance", *folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(*folders)
        .csv(path)
    )


def append_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append batches under one header: columns are aligned by name to
    ``columns`` (missing ones NULL, extra ones dropped), never by position."""
    present = set(df.columns)
    aligned = df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])
    aligned.write.mode("append").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV dataset by header name and type it with ``schema``.

    Files are read apart by their header line, since Spark applies the header
    of one file to all it reads together.  Each declared field is then taken by
    name and cast, so files whose columns come in another order or lack some
    still line up.  A declared field that a header lacks is NULL.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    headers = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).orderBy("header").collect()
    parts = [_typed(spark.read.options(**READ_OPTIONS).csv(group.files), schema) for group in groups]
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
