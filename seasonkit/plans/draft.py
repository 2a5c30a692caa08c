"""Drafts: whom to draft next season, and where players were drafted against how they then scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonkit.operators.order import with_ordinal
from seasonkit.operators.panel import attach_neighbours, attach_running, running_avg, running_count
from seasonkit.plans.features import RB_COHORT, RECEIVER_COHORT, cohort
from seasonkit.plans.model import with_predictions
from seasonkit.session import materialize

# Points are added exactly: as decimals, never as floating-point numbers.
_EXACT = "decimal(38, 12)"


def _rank(value: str, ascending: bool) -> Column:
    """Rank within season and position; equal values share the lowest place, and NULLs take none."""
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    place = F.rank().over(Window.partitionBy("year", "position").orderBy(order))
    return F.when(F.col(value).isNotNull(), place).cast("bigint")


def draft_value(drafted: DataFrame, weeks: DataFrame) -> DataFrame:
    """One row for every drafted player (``adp_year`` rows) with the points of
    that season's weekly records (``player_fantasy_week`` rows).

    ``rank_gain`` tells how many places a player finished above the draft.
    Weekly records are summed per player before the join, so the drafted rows,
    repeats included, are never multiplied; a NULL player matches no record.
    """
    scored = weeks.groupBy(F.col("year"), F.col("PlayerID").alias("player_id")).agg(
        F.count(F.lit(1)).alias("weeks"), F.sum(F.col("FantasyPoints").try_cast(_EXACT)).alias("_points")
    )
    players = drafted.select(
        "year",
        F.col("PlayerID").alias("player_id"),
        F.col("Name").alias("name"),
        F.col("Position").alias("position"),
        F.col("AverageDraftPosition").try_cast("double").alias("average_draft_position"),
    )
    ranked = players.join(scored, ["year", "player_id"], "left").select(
        *players.columns,
        F.coalesce("weeks", F.lit(0)).cast("bigint").alias("weeks"),
        F.col("_points").cast("double").alias("season_points"),
        _rank("average_draft_position", ascending=True).alias("draft_rank"),
        _rank("_points", ascending=False).alias("finish_rank"),
    )
    return ranked.withColumn("rank_gain", F.col("draft_rank") - F.col("finish_rank"))


BOARDS = {"rb": RB_COHORT, "receiver": RECEIVER_COHORT}
_SEASON = [
    "age", "g", "gs", "rush_att", "rush_yds", "rush_td", "targets", "rec", "rec_yds", "rec_td", "fumbles",
    "all_td", "fantasy_rank_pos", "fantasy_points", "fantasy_points_ppr",
]
_TEAM = ["wins", "points_per_game", "points_against_per_game", "yds", "rushing_att", "passing_yds"]


def _player_seasons(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per player and season: its statistics (means of rows that
    differ), team, career so far, last and next season's points, and the boards it is on."""
    boards = {f"on_{board}": F.max(F.coalesce(cohort(*rule), F.lit(False))) for board, rule in BOARDS.items()}
    rows = (
        seasons.distinct()
        .groupBy("player_link", "year")
        .agg(*[F.avg(c).alias(c) for c in _SEASON], F.min("team_link").alias("team_link"), *[on.alias(c) for c, on in boards.items()])
    )
    team = teams.groupBy("team_link").agg(*[F.avg(c).alias(f"team_{c}") for c in _TEAM])
    near = attach_neighbours(rows, "player_link", "year", {"fantasy_points": "next_points"}, {"fantasy_points": "last_points"})
    careers = {"career_points": running_avg("fantasy_points"), "career_touches": running_avg("rush_att"), "career_seasons": running_count()}
    return attach_running(near, "player_link", "year", careers).join(team, "team_link", "left")


def draft_board(seasons: DataFrame, teams: DataFrame, as_of: int = 2018) -> DataFrame:
    """Rank every running back (board ``rb``) and receiver (``receiver``) of season
    ``as_of`` by the points expected of them next season.

    Only seasons up to ``as_of`` are used, so later data never change a board.
    Each board learns from its players of earlier seasons, whose next season is
    known.  Returns ``board, player_link, predicted_points, board_rank``; equal
    predictions go by link.
    """
    known = materialize(_player_seasons(seasons.filter(F.col("year") <= as_of), teams))
    inputs = [c for c, t in known.dtypes if t in ("double", "bigint") and c not in ("year", "next_points")]
    boards = []
    for board in BOARDS:
        players = known.filter(F.col(f"on_{board}"))
        train = players.filter((F.col("year") < as_of) & F.col("next_points").isNotNull())
        scored = with_predictions(train, players.filter(F.col("year") == as_of), inputs, "next_points")
        ranked = with_ordinal(scored.select("player_link", "predicted"), [F.desc("predicted"), F.asc("player_link")])
        boards.append(ranked.select(F.lit(board).alias("board"), "player_link", F.col("predicted").alias("predicted_points"), F.col("ordinal").alias("board_rank")))
    return boards[0].unionByName(boards[1])
