"""Checks of the typed tables and the comparison of draft and season."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest

from helpers import bag, duckdb_rows
from seasonkit import jobs
from seasonkit.plans import checks
from seasonkit.plans.draft import draft_value

SQL = (Path(checks.__file__).parent / "warehouse_errors.sql").read_text()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_warehouse_errors_match_sql_statement(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    found = jobs.warehouse_errors(spark, root).collect()
    assert bag(found) == bag(duckdb_rows(SQL, root, ["fantasy_seasons", "team_seasons"]))
    assert {r.error for r in found} == {"repeated_season", "conflicting_season", "unknown_team", "repeated_team"}


def test_a_season_can_be_repeated_and_conflicting(spark):
    # Made-up rows.
    seasons = spark.createDataFrame([("p", 2000, None, "2TM"), ("p", 2000, None, "2TM"), ("p", 2000, 1, "/teams/x/2000.htm")], "player_link string, year long, g int, team_link string")
    teams = spark.createDataFrame([("/teams/X/2000.htm",)], "team_link string")
    found = sorted((tuple(r) for r in checks.warehouse_errors(seasons, teams).collect()))
    assert found == [("conflicting_season", "p", 2000, 3), ("repeated_season", "p", 2000, 3), ("unknown_team", "/teams/x/2000.htm", None, 1)]


def plain_draft_value(drafted, weeks):
    points, counts = defaultdict(list), defaultdict(int)
    for w in weeks:
        if w.PlayerID is not None:
            counts[w.year, w.PlayerID] += 1
            if w.FantasyPoints is not None:
                points[w.year, w.PlayerID].append(Decimal(w.FantasyPoints))
    rows = []
    for d in drafted:
        key = (d.year, d.PlayerID)
        place = None if d.AverageDraftPosition is None else float(d.AverageDraftPosition)
        rows.append((d.year, d.PlayerID, d.Name, d.Position, place, counts[key], sum(points[key]) if points[key] else None))
    out = []
    for row in rows:
        group = [r for r in rows if (r[0], r[3]) == (row[0], row[3])]
        draft = None if row[4] is None else 1 + sum(r[4] is not None and r[4] < row[4] for r in group)
        finish = None if row[6] is None else 1 + sum(r[6] is not None and r[6] > row[6] for r in group)
        gain = None if draft is None or finish is None else draft - finish
        out.append((*row[:6], None if row[6] is None else float(row[6]), draft, finish, gain))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_draft_value_equals_plain_version(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    expected = plain_draft_value(jobs.adp_year(spark, root).collect(), jobs.player_fantasy_week(spark, root).collect())
    assert bag(jobs.draft_value(spark, root).collect()) == bag(expected) and expected


def test_ties_share_a_rank_and_nulls_take_none(spark):
    drafted = spark.createDataFrame(
        [(2019, p, p, None, a) for p, a in [("a", "1.5"), ("b", "1.50"), ("c", "9"), ("d", None), (None, "2")]],
        "year long, PlayerID string, Name string, Position string, AverageDraftPosition string",
    )
    weeks = spark.createDataFrame(
        [(2019, "a", "0.1"), (2019, "a", "0.2"), (2019, "b", "0.3"), (2019, "c", None), (2018, "c", "5"), (2019, None, "7")],
        "year long, PlayerID string, FantasyPoints string",
    )
    found = {r.player_id: (r.weeks, r.season_points, r.draft_rank, r.finish_rank, r.rank_gain) for r in draft_value(drafted, weeks).collect()}
    assert found == {"a": (2, 0.3, 1, 1, 0), "b": (1, 0.3, 1, 1, 0), "c": (1, None, 4, None, None), "d": (0, None, None, None, None), None: (0, None, 3, None, None)}
