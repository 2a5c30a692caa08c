"""Published files: what they hold, what a rerun does, and the game table loaded from them."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import bag
from seasonkit import jobs, publish
from seasonkit.plans.games import GAME_TYPES, typed_games


def test_report_counts_what_the_files_hold(spark, odd, scratch_dir):
    root = odd
    first = publish.publish_datasets(spark, root, scratch_dir).collect()
    expected = {}
    for name in ("player_fantasy_year", "team_year", "player_gamelog_all", "weekly_stats", "player_list", "career_tables",
                 "passing_seasons", "franchises", "franchise_seasons", "player_fantasy_week", "team_year_feed", "adp_year"):
        rows, by = getattr(jobs, name)(spark, root), publish.OUTPUT_BY.get(name)
        expected[name] = (rows.count(), rows.select(by).distinct().count() if by else 1)
    assert {r.dataset: (r.rows, r.outputs) for r in first} == expected and len(first) == 12
    assert bag(publish.publish_datasets(spark, root, scratch_dir).collect()) == bag(first)


def test_outputs_keep_their_column_and_vanish_with_their_rows(spark, scratch_dir):
    rows = spark.createDataFrame([(2000, "a\nb"), (2001, 'c,"d"')], "year int, v string")
    publish.publish(rows, "weekly_stats", f"{scratch_dir}/out")
    publish.publish(rows.filter("year = 2001"), "weekly_stats", f"{scratch_dir}/out")
    schema = rows.schema
    assert [tuple(r) for r in publish.csv.read_csv(spark, f"{scratch_dir}/out", schema).collect()] == [(2001, 'c,"d"')]
    header = spark.read.text(f"{scratch_dir}/out/by_year=2001").first().value
    assert header == "year,v"


def plain_games(rows, source):
    """Each log row typed by hand."""
    number = lambda text, kind: kind(text.strip().replace("%", "")) if text and text.strip() else None
    out = []
    for r in (row.asDict() for row in rows):
        try:
            date = dt.datetime.strptime(r["game_date"] or "", "%Y-%m-%d").date() if re.fullmatch(r"\d{4}-\d\d-\d\d", r["game_date"] or "") else None
        except ValueError:
            date = None
        if date is None:
            continue
        text = (r["game_num"] or "").strip()
        reason = text if text and not text.isdigit() else None
        game = {c: (number(r.get(c), int if t == "bigint" else float) if t in ("bigint", "double") else (r.get(c) or None)) for c, t in GAME_TYPES.items() if c not in ("game_num", "game_date", "started", "year")}
        game |= {"source": source, "game_date": date, "reason": reason, "year": number(str(r.get("year") or r.get("year_id") or ""), int)}
        game |= {"game_num": int(text) if text and not reason else None, "started": None if reason else (r["gs"] or "").strip() == "*"}
        out.append(tuple(game[c] for c in GAME_TYPES))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_games_equal_a_plain_load(spark, data_dir, scratch_dir, which):
    root = f"{data_dir}/{which}"
    games = publish.player_games(spark, root, scratch_dir)
    logs = {"season": jobs.weekly_stats(spark, root).collect(), "career": jobs.player_gamelog_all(spark, root).collect()}
    expected = [g for source, rows in logs.items() for g in plain_games(rows, source)]
    assert bag(games.collect()) == bag(expected)
    left_out = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    assert left_out == sum(map(len, logs.values())) - len(expected)
    assert games.filter("reason IS NOT NULL").count() > 0


def test_impossible_dates_are_no_games(spark):
    columns = ["year", "year_id", "game_date", "game_num", "gs", *(c for c in GAME_TYPES if c not in ("source", "year", "game_date", "game_num", "reason", "started"))]
    logs = spark.createDataFrame([("2000", "2000-02-30"), ("2000", "2000-2-3"), ("2000", ""), ("2000", "2000-02-29")], "year string, game_date string")
    logs = logs.select(*[F.col(c) if c in logs.columns else F.lit(None).cast("string").alias(c) for c in columns])
    assert Counter(r.valid for r in typed_games(logs, "x").collect()) == {False: 3, True: 1}
