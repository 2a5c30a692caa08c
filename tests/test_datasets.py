"""Dataset jobs on the test tables: shards, keys and column lists."""

from __future__ import annotations

from collections import Counter

from helpers import bag
from seasonkit import jobs
from seasonkit.plans import datasets


def test_union_of_shards_is_the_full_game_log(spark, odd):
    shards = [jobs.player_gamelog(spark, odd, s) for s in range(3)]
    union = shards[0].unionByName(shards[1]).unionByName(shards[2])
    full = jobs.player_gamelog_all(spark, odd)
    assert full.columns == sorted(datasets.CAREER_GAMELOG_COLUMNS)
    assert bag(union.select(*full.columns).collect()) == bag(full.collect())
    links = [set(r.player_link for r in s.select("player_link").distinct().collect()) for s in shards]
    assert not (links[0] & links[1]) and not (links[1] & links[2]) and not (links[0] & links[2])


def test_listed_players_read_once(spark, odd):
    rows = jobs.career_tables(spark, odd).select("table_id", "player_link", "year").collect()
    counts = Counter(tuple(r) for r in rows)
    pages = jobs.player_list(spark, odd)
    # repeated index entries must not repeat career rows
    assert pages.count() >= pages.select("player_link").distinct().count()
    assert max(counts.values()) == 1


def test_column_lists(spark, sf001):
    assert jobs.player_fantasy_year(spark, sf001).columns == datasets.SEASON_COLUMNS
    assert jobs.weekly_stats(spark, sf001).columns == datasets.SEASON_GAMELOG_COLUMNS
    assert jobs.career_tables(spark, sf001).columns == datasets.CAREER_COLUMNS
    assert jobs.passing_seasons(spark, sf001).columns == datasets.PASSING_COLUMNS
    assert jobs.franchises(spark, sf001).columns == datasets.FRANCHISE_COLUMNS
    assert jobs.franchise_seasons(spark, sf001).columns == datasets.FRANCHISE_SEASON_COLUMNS
    assert jobs.team_year(spark, sf001).columns == datasets.TEAM_COLUMNS


def test_passing_years_are_digits(spark, sf001):
    years = [r.year for r in jobs.passing_seasons(spark, sf001).collect()]
    assert years and all(y.isdigit() for y in years)


def test_cells_are_taken_by_position(spark):
    # A made-up game log: a repeated name keeps its first column, and a short row leaves later columns out.
    names = ["ranker", "game_date", "rush_att", "rush_att", "rec"]
    header = "".join(f'<th data-stat="{n}">x</th>' for n in names)
    body = "<tr><th>1*</th><td>2011-09-08</td><td>7</td><td>8</td><td></td></tr><tr><td>2011-09-15</td></tr>"
    page = f'<html><table id="stats"><thead><tr>{header}</tr></thead><tbody>{body}</tbody></table></html>'
    found = spark.createDataFrame([("/players/D/DoeJ00.htm", page)], "player_link string, html string")
    rows = datasets._gamelog_rows(found, ["player_link"], ["ranker", "game_date", "rush_att", "rec", "targets"], {})
    assert {tuple(r) for r in rows.collect()} == {("1", "2011-09-08", "7", "", None), (None, "2011-09-15", None, None, None)}
    plan = rows._jdf.queryExecution().toString()
    assert "map_from_entries" not in plan  # a map for each row costs more than the row
