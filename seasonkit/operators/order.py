"""Global order operators: ordinals and contiguous shards over sorted values.

A ``row_number`` over a window without ``PARTITION BY`` moves every row into
one task.  Here the rows are range-partitioned by the sort key instead; each
partition numbers its rows locally and a tiny table of per-partition counts
(one row per partition, so its size is bounded by the partition count, not by
the data) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonkit.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """Add ``name`` = 1, 2, ... in the given order (ties broken arbitrarily).

    Also adds ``_total`` (the row count) for callers that need it; drop it
    when not wanted.
    """
    ids = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright("_row_id", _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(everything).alias("_total"),
    )
    joined = ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(
        *df.columns,
        (F.col("_offset") + local + F.lit(1)).alias(name),
        "_total",
    )


def contiguous_shard(position: Column, total: Column, shards: int) -> Column:
    """Shard of the 0-based ``position`` when ``total`` sorted rows are cut into
    ``shards`` contiguous runs whose sizes differ by at most one, larger runs
    first (the split ``numpy.array_split`` makes)."""
    small = F.floor(total / F.lit(shards))
    extra = total % F.lit(shards)
    big_rows = extra * (small + 1)
    return (
        F.when(position < big_rows, F.floor(position / (small + 1)))
        .otherwise(extra + F.floor((position - big_rows) / F.greatest(small, F.lit(1))))
        .cast("bigint")
    )
