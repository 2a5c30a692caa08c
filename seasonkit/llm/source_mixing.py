"""Mix sources to target weights within a token budget.

Weights are given along a tree such as domain, language and source.  A node's
budget is shared among its children by weight; a child that cannot use its
share, even when repeated, passes the rest to its siblings, and only what no
sibling can take goes back to the parent's siblings.  Each leaf then takes a
prefix of its documents in seeded random order, one order for each epoch.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonkit.llm.tables import WORD, stored

# Slices of each leaf's random order.  Totals of slices give the running sum,
# so rows are sorted only inside the slice where a leaf's budget ends.
SLICES = 1024


def share_budget(budget: float, capacity: Mapping[tuple, float], weights: Mapping[tuple, float]) -> dict[tuple, float]:
    """Tokens for each leaf (a path of names) that together meet ``budget``.

    ``capacity`` is what a leaf can give at most.  ``weights`` are relative to
    the siblings of a path of any length; 1 if missing.  Only when all leaves
    are exhausted is the total below the budget.
    """
    groups: dict[object, dict[tuple, float]] = {}
    for path, most in capacity.items():
        groups.setdefault(path[0], {})[path] = most
    left, open_, given = budget, {name: sum(leaves.values()) for name, leaves in groups.items()}, {}
    weight = {name: max(0.0, weights.get((name,), 1.0)) for name in groups}
    while open_:
        total = sum(weight[name] for name in open_)
        if not total:
            given |= dict.fromkeys(open_, 0.0)
            break
        full = {name: most for name, most in open_.items() if most <= left * weight[name] / total}
        if not full:
            given |= {name: left * weight[name] / total for name in open_}
            break
        given |= full
        left -= sum(full.values())
        open_ = {name: most for name, most in open_.items() if name not in full}
    out: dict[tuple, float] = {}
    for name, leaves in groups.items():
        if () in (path[1:] for path in leaves):
            out[(name,)] = given[name]
            continue
        below = {path[1:]: most for path, most in leaves.items()}
        inner = {path[1:]: w for path, w in weights.items() if path[0] == name and len(path) > 1}
        out |= {(name, *path): tokens for path, tokens in share_budget(given[name], below, inner).items()}
    return out


def mix_sources(
    documents: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple, float],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Choose documents so that sources meet their target weights.

    ``levels`` are the columns of the tree, widest first, and the budget is
    ``budget_share`` of all tokens (words).  A leaf is repeated for at most
    ``max_epochs``.  Returns a row for every epoch that takes a document: the id
    column, ``body`` (Spark's ``xxhash64`` of the text), the levels, ``n_tokens``
    and ``epoch`` (from 0).  The document in which a leaf's budget ends is still taken.  A null source is a
    source of its own; empty texts cost nothing and belong to every epoch begun.
    Rows that repeat an id are placed next to each other and each count.
    """
    tokens = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    leaf = F.to_json(F.array(*[F.col(c).cast("string") for c in levels]))
    measured = stored(
        documents.select(
            F.col(id_column).alias("id"), F.xxhash64(text_column).alias("body"), leaf.alias("leaf"), tokens.alias("n_tokens")
        )
    )
    # One row for each leaf, so this is as small as the list of sources.
    leaves = {tuple(json.loads(row.leaf)): row for row in measured.groupBy("leaf").agg(F.sum("n_tokens").alias("tokens")).collect()}
    supply = {path: row.tokens for path, row in leaves.items()}
    shares = share_budget(budget_share * sum(supply.values()), {k: v * max_epochs for k, v in supply.items()}, weights)
    plan = []
    for path, most in supply.items():
        whole = min(max_epochs, int(shares[path] / most + 1e-9)) if most else 1
        plan.append((leaves[path].leaf, whole, max(0.0, shares[path] - whole * most)))
    plan = documents.sparkSession.createDataFrame(plan, "leaf string, whole int, rest double")
    planned = measured.join(F.broadcast(plan), "leaf")

    # A leaf's last epoch is taken in part: all slices before the one where the
    # rest of its budget ends, and the first documents of that one.
    last = planned.filter("rest >= 0.5").withColumn("place", F.xxhash64(F.lit(seed), "whole", "id", "body"))
    last = last.withColumn("slice", F.pmod(F.shiftrightunsigned("place", 44), F.lit(SLICES)))
    so_far = Window.partitionBy("leaf").orderBy("slice")
    ends = (
        last.groupBy("leaf", "slice", "rest")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("before", F.sum("tokens").over(so_far) - F.col("tokens"))
        .filter("before < rest")
        .groupBy("leaf")
        .agg(F.max("slice").alias("end"), F.max_by("before", "slice").alias("before"))
    )
    placed = last.join(F.broadcast(ends), "leaf")
    within = Window.partitionBy("leaf").orderBy("place", "id", "body").rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.filter("slice = end").withColumn("before", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))

    names = [F.from_json("leaf", "array<string>")[i].alias(c) for i, c in enumerate(levels)]
    chosen = [F.col("id").alias(id_column), "body", *names, "n_tokens"]
    epochs = F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch")
    partly = placed.filter("slice < end").unionByName(edge.filter("before < rest"))
    return planned.filter("whole > 0").select(*chosen, epochs).unionByName(partly.select(*chosen, F.col("whole").alias("epoch")))
