"""Next season's points: held-out error and draft boards."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from helpers import bag
from seasonkit import jobs
from seasonkit.plans import draft


def _boards(rows):
    """Boards that each season row qualifies for, by the rule as written."""
    for r in rows:
        if r.fantasy_pos == "RB" or (r.fantasy_pos is None and (r.rush_att or 0) > 75):
            yield "rb", r
        if r.fantasy_pos in ("WR", "TE") or (r.fantasy_pos is None and (r.rec or 0) > 40):
            yield "receiver", r


@pytest.mark.parametrize(("which", "as_of"), [("sf0.01", 2018), ("odd", 2018), ("sf0.01", 2012)])
def test_draft_board(spark, data_dir, which, as_of):
    root = f"{data_dir}/{which}"
    board = jobs.draft_board(spark, root, as_of).collect()
    rows = spark.read.parquet(f"{root}/league_seasons.parquet").collect()
    qualified = list(_boards(rows))
    assert {(r.board, r.player_link) for r in board} == {(b, r.player_link) for b, r in qualified if r.year == as_of}
    for name in ("rb", "receiver"):
        mine = sorted((r for r in board if r.board == name), key=lambda r: (-r.predicted_points, r.player_link))
        assert [r.board_rank for r in mine] == list(range(1, len(mine) + 1))

    points = defaultdict(list)
    for r in rows:
        if r.fantasy_points is not None:
            points[r.player_link, r.year].append(r.fantasy_points)
    labels = defaultdict(list)
    for b, r in qualified:
        if r.year < as_of:
            labels[b] += points.get((r.player_link, r.year + 1), [])
    judged = [(r, mean(points[r.player_link, as_of + 1])) for r in board if (r.player_link, as_of + 1) in points]
    error = lambda predict: math.sqrt(mean((predict(r) - label) ** 2 for r, label in judged))
    assert error(lambda r: r.predicted_points) <= 0.9 * error(lambda r: mean(labels[r.board]))


def test_later_seasons_do_not_change_a_board(spark, sf001):
    seasons, teams = spark.read.parquet(f"{sf001}/league_seasons.parquet"), spark.read.parquet(f"{sf001}/team_seasons.parquet")
    changed = seasons.withColumn("fantasy_points", F.when(F.col("year") > 2015, 0.0).otherwise(F.col("fantasy_points")))
    assert bag(draft.draft_board(seasons, teams, 2015).collect()) == bag(draft.draft_board(changed.unionByName(seasons), teams, 2015).collect())
