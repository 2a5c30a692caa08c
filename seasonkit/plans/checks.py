"""Checks of the typed tables before the feature tables join them.

The joins follow keys: a player season to the next and the previous one, and
to its team.  A key stored twice multiplies feature rows, a team link
without a team row leaves its columns empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _errors(rows: DataFrame, error: str, link: str, year: Column, count: str = "n") -> DataFrame:
    return rows.select(F.lit(error).alias("error"), F.col(link).alias("link"), year.cast("bigint").alias("year"), F.col(count).alias("rows"))


def warehouse_errors(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per error and key: ``error, link, year, rows``.

    ``repeated_season``: rows of one player and year that are equal throughout;
    ``conflicting_season``: rows of one player and year that differ;
    ``unknown_team``: a linked team page without a team row; ``repeated_team``: a
    team with several rows.  ``rows`` counts all rows of the key.  NULL equals NULL.

    Equal rows are counted before they move, so a season stored very often is
    one row by the time its key is looked at.
    """
    versions = seasons.groupBy(*seasons.columns).agg(F.count(F.lit(1)).alias("copies"))
    keys = versions.groupBy("player_link", "year").agg(
        F.sum("copies").alias("n"), F.max("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    kinds = F.array_compact(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeated_season")),
            F.when(F.col("versions") > 1, F.lit("conflicting_season")),
        )
    )
    repeated = keys.select(F.explode(kinds).alias("error"), F.col("player_link").alias("link"), F.col("year").cast("bigint"), F.col("n").alias("rows"))

    none = F.lit(None)
    linked = seasons.filter(F.col("team_link").contains(".htm")).groupBy("team_link").agg(F.count(F.lit(1)).alias("n"))
    unknown = linked.join(teams.select("team_link"), "team_link", "left_anti")
    twice = teams.groupBy("team_link").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return (
        repeated.unionByName(_errors(unknown, "unknown_team", "team_link", none))
        .unionByName(_errors(twice, "repeated_team", "team_link", none))
    )
