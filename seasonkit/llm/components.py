"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it reaches.

    Each round takes the smallest label among a node's neighbours and then
    follows that label's own label, so distances halve; rounds end when no
    link joins two labels.  Rows are two numbers each, minima combine before
    the shuffle, and a node with very many links only makes its join larger,
    which adaptive execution splits.  Returns ``node``, ``label``; null ends
    and links of a node to itself are ignored.
    """
    links = stored(
        links.filter("a < b OR a > b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label")))
    while True:
        of = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}"))
        open_links = stored(
            links.join(of("a"), "a").join(of("b"), "b").filter("label_a != label_b").select("label_a", "label_b")
        )
        if open_links.isEmpty():
            return labels
        # The larger label of an open link moves to the smallest label it meets.
        moved = open_links.groupBy(F.greatest("label_a", "label_b").alias("label")).agg(
            F.min(F.least("label_a", "label_b")).alias("next")
        )
        # Follow moves of moves, twice a round.
        for _ in range(2):
            onward = moved.select(F.col("label").alias("next"), F.col("next").alias("further"))
            moved = stored(
                moved.join(onward, "next", "left").select("label", F.coalesce("further", "next").alias("next"))
            )
        labels = stored(
            labels.join(moved, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
        )
