"""Weekly features, team opportunity, player and team effects and profiles against plain versions."""

from __future__ import annotations

import json
from collections import defaultdict
from glob import glob
from statistics import mean, stdev

import numpy as np
import pytest

from helpers import bag
from seasonkit import jobs, publish


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_week_features(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    number = lambda text, kind: None if text is None else kind(text)
    rows = [
        (r.year, number(r.Week, int), r.PlayerID, r.Name, r.Position, r.Team_Code or r.Team, number(r.FantasyPoints, float),
         number(r.Stats_RushingAttempts, int), number(r.Stats_Receptions, int))
        for r in jobs.player_fantasy_week(spark, root).collect()
    ]
    by_week, work = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: [[], []])
    for year, week, player, _, _, team, points, rush, rec in rows:
        if player is not None and week is not None:
            by_week[year, player][week].append(points)
        for held, value in zip(work[year, week, team], (rush, rec)):
            if value is not None:
                held.append(value)
    expected = []
    for row in rows:
        year, week, player, *_, team, _, rush, rec = row
        weeks = by_week.get((year, player), {}) if week is not None else {}
        points = lambda chosen: [p for w, ps in weeks.items() if chosen(w) for p in ps if p is not None]
        before, last, after = points(lambda w: w < week), points(lambda w: week - 4 <= w < week), points(lambda w: w == week + 1)
        share = lambda value, all_: None if team is None or value is None or not sum(all_) else 100 * value / sum(all_)
        expected.append((
            year, week, player, row[3], row[4], team, row[6], rush, rec, sum(len(ps) for w, ps in weeks.items() if w < week),
            mean(before) if before else None, stdev(before) if len(before) > 1 else None, mean(last) if last else None,
            share(rush, work[year, week, team][0]), share(rec, work[year, week, team][1]), mean(after) if after else None,
        ))
    assert bag(jobs.week_features(spark, root).collect()) == bag(expected)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_team_opportunity(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    members, work = defaultdict(set), defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(f"{root}/league_seasons.parquet").collect():
        done = work[r.player_link, r.year]
        done[:] = max(done[0], r.rush_att or 0), max(done[1], r.targets or 0)
        parts = r.team_link.split("/")
        if len(parts) == 4 and parts[1] == "teams" and parts[3].endswith(".htm"):
            members[parts[2], r.year].add(r.player_link)
    expected = []
    for (code, year), now in members.items():
        if before := members.get((code, year - 1)):
            row = [code, year, len(before & now), len(before - now), len(now - before)]
            for i in (0, 1):
                total = lambda players: sum(work[p, year - 1][i] if (p, year - 1) in work else 0 for p in players)
                prev, gone = total(before), total(before - now)
                row += [prev, gone, 100 * gone / prev if prev else None, total(now - before)]
            expected.append(tuple(row))
    assert bag(jobs.team_opportunity(spark, root).collect()) == bag(expected) and expected


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_player_and_team_effects_solve_the_least_squares(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    rows = [r for r in spark.read.parquet(f"{root}/league_seasons.parquet").collect() if r.fantasy_points is not None and ".htm" in r.team_link]
    keys = sorted({("player", r.player_link) for r in rows} | {("team", r.team_link) for r in rows})
    place, centre = {k: i for i, k in enumerate(keys)}, mean(r.fantasy_points for r in rows)
    matrix, right = np.eye(len(keys)), np.zeros(len(keys))
    for r in rows:
        both = [place["player", r.player_link], place["team", r.team_link]]
        matrix[np.ix_(both, both)] += 1
        right[both] += r.fantasy_points - centre
    effects = np.linalg.solve(matrix, right)
    found = {(r.kind, r.link): r for r in jobs.player_team_effects(spark, root).collect()}
    assert set(found) == set(keys)
    assert [found[k].points for k in keys] == pytest.approx(list(centre + effects), rel=1e-6)
    assert sum(r.rows for r in found.values()) == 2 * len(rows)


def test_player_profiles(spark, odd, scratch_dir):
    profiles = publish.player_profiles(spark, odd, f"{scratch_dir}/profiles").collect()
    names, seasons, games = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in jobs.player_list(spark, odd).collect():
        names[r.player_link].append(r.player)
    for r in jobs.player_fantasy_year(spark, odd).collect():
        seasons[r.player_link].add((r.year, r.team_link, r.fantasy_pos, r.fantasy_points))
    for r in publish.player_games(spark, odd, f"{scratch_dir}/games").filter("reason IS NULL").collect():
        games[r.player_link].append(r)
    assert {p.player_link for p in profiles} == set(names) - {None} and len(profiles) == len(set(names) - {None})
    nulls_first = lambda row: [(v is not None, v) for v in row]
    for p in profiles:
        mine = games[p.player_link]
        best = lambda column: max((r[column] for r in mine if r[column] is not None), default=None)
        assert p.name == min(names[p.player_link], key=str.encode)
        assert [tuple(s) for s in p.seasons] == sorted(seasons[p.player_link], key=nulls_first)
        assert (p.games, p.best_rush_yds, p.best_rec_yds) == (len({r.game_date for r in mine}), best("rush_yds"), best("rec_yds"))
        assert (p.first_game, p.last_game) == (min((r.game_date for r in mine), default=None), max((r.game_date for r in mine), default=None))
    lines = [json.loads(line) for path in glob(f"{scratch_dir}/profiles/part-*") for line in open(path)]
    assert {line["player_link"] for line in lines} == {p.player_link for p in profiles}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_player_comparables(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    table = spark.read.parquet(f"{root}/league_seasons.parquet").collect()
    points, cells, seasons = defaultdict(list), defaultdict(set), set()
    for r in table:
        if r.fantasy_points is not None:
            points[r.player_link, r.year].append(r.fantasy_points)
        worth = (r.rush_yds, r.rec_yds, r.rec, r.all_td)
        if r.fantasy_pos in ("RB", "WR", "TE") and None not in (r.age, *worth):
            cells[r.fantasy_pos, r.age].add((r.player_link, r.year, worth[0], worth[1], 10 * worth[2], 60 * worth[3]))
    distances = defaultdict(dict)
    for rows in cells.values():
        for s in rows:
            for c in rows:
                if c[0] != s[0] and c[1] < s[1] and points[c[0], c[1] + 1]:
                    far = sum(abs(x - y) for x, y in zip(s[2:], c[2:]))
                    held = distances[s[:2]]
                    held[c[:2]] = min(far, held.get(c[:2], far))
    expected = [
        (*season, rank, *other, far, mean(points[other[0], other[1] + 1]))
        for season, held in distances.items()
        for rank, (far, other) in enumerate(sorted((far, other) for other, far in held.items())[:5], 1)
    ]
    assert bag(jobs.player_comparables(spark, root).collect()) == bag(expected) and expected
