"""One record per player, for a site or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def player_profiles(players: DataFrame, seasons: DataFrame, games: DataFrame) -> DataFrame:
    """Join the player directory, the typed season rows and the typed games by player link.

    A player listed under several names takes the first in binary order.  Games
    that were played count once for each date, though both kinds of game logs
    hold them.  Seasons and games are summed up per player before the join.
    """
    listed = players.filter(F.col("player_link").isNotNull()).groupBy("player_link").agg(F.min("player").alias("name"))
    season = F.struct("year", "team_link", "fantasy_pos", "fantasy_points")
    careers = seasons.groupBy("player_link").agg(F.sort_array(F.collect_set(season)).alias("seasons"))
    played = games.filter(F.col("reason").isNull()).groupBy("player_link", "game_date")
    days = played.agg(F.max("rush_yds").alias("rush_yds"), F.max("rec_yds").alias("rec_yds"))
    logs = days.groupBy("player_link").agg(
        F.count("game_date").alias("games"),
        F.min("game_date").alias("first_game"),
        F.max("game_date").alias("last_game"),
        F.max("rush_yds").alias("best_rush_yds"),
        F.max("rec_yds").alias("best_rec_yds"),
    )
    return listed.join(careers, "player_link", "left").join(logs, "player_link", "left").select(
        "player_link",
        "name",
        F.coalesce("seasons", F.array().cast(careers.schema["seasons"].dataType)).alias("seasons"),
        F.coalesce("games", F.lit(0)).alias("games"),
        "first_game",
        "last_game",
        "best_rush_yds",
        "best_rec_yds",
    )
