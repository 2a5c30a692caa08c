"""The seasons of other players that are most like a player's season."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonkit.session import materialize

POSITIONS = ("RB", "WR", "TE")
# What a unit of each statistic is worth, in tenths of a fantasy point.
WEIGHTS = {"rush_yds": 1, "rec_yds": 1, "rec": 10, "all_td": 60}
FIRST_RADIUS = 8


def _cell(column: str, radius: int) -> Column:
    return F.floor(F.col(column) / F.lit(radius))


def _within(seasons: DataFrame, others: DataFrame, radius: int) -> DataFrame:
    """Pairs of seasons at most ``radius`` apart, with the least distance of their rows.

    Yards are cut into cells as wide as the radius, so only seasons in the same
    or a neighbouring cell can be that close, and only those meet."""
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("at")
    left = seasons.select("*", around).select("*", (_cell("rush_yds", radius) + F.col("at.i")).alias("x"), (_cell("rec_yds", radius) + F.col("at.j")).alias("y"))
    right = others.select(
        "fantasy_pos", "age", _cell("rush_yds", radius).alias("x"), _cell("rec_yds", radius).alias("y"), "comp_next_points",
        F.col("player_link").alias("comp_link"), F.col("year").alias("comp_year"), *[F.col(c).alias(f"comp_{c}") for c in WEIGHTS],
    )
    distance = reduce(Column.__add__, [F.abs(F.col(c) - F.col(f"comp_{c}")) * w for c, w in WEIGHTS.items()])
    pairs = left.join(right, ["fantasy_pos", "age", "x", "y"]).withColumn("distance", distance.cast("bigint"))
    pairs = pairs.filter((F.col("comp_year") < F.col("year")) & (F.col("comp_link") != F.col("player_link")) & (F.col("distance") <= radius))
    return pairs.groupBy("player_link", "year", "comp_link", "comp_year", "comp_next_points").agg(F.min("distance").alias("distance"))


def player_comparables(seasons: DataFrame, k: int = 5) -> DataFrame:
    """For every player season the ``k`` nearest earlier seasons of other players
    of the same position and age whose next season is known, and its points.

    The search widens step by step: a season that has ``k`` others within the
    radius is done, since none outside can be nearer; the rest look four times
    as far.  Where seasons lie close together few pairs are compared, and the
    result is exact.  Equal distances go by link, then year.
    """
    known = F.lit(True)
    for column in ("age", *WEIGHTS):
        known = known & F.col(column).isNotNull()
    used = seasons.filter(F.col("fantasy_pos").isin(*POSITIONS) & known).select("player_link", "year", "fantasy_pos", "age", *WEIGHTS).distinct()
    after = seasons.groupBy("player_link", (F.col("year") - 1).alias("year")).agg(F.avg("fantasy_points").alias("comp_next_points"))
    open_ = materialize(used)
    others = materialize(open_.join(after.filter(F.col("comp_next_points").isNotNull()), ["player_link", "year"]))
    spread = open_.agg(reduce(Column.__add__, [(F.max(c) - F.min(c)) * w for c, w in WEIGHTS.items()])).first()[0] or 0

    season = ["player_link", "year"]
    nearest = Window.partitionBy(*season).orderBy("distance", "comp_link", "comp_year")
    found, radius = [], FIRST_RADIUS
    while True:
        everything = radius >= spread
        near = _within(open_, others, radius).withColumn("comp_rank", F.row_number().over(nearest).cast("bigint"))
        near = materialize(near.filter(F.col("comp_rank") <= k))
        done = near.filter(F.col("comp_rank") == k).select(*season)
        found.append(near if everything else near.join(done, season, "left_semi"))
        if everything:
            break
        open_ = materialize(open_.join(done, season, "left_anti"))
        radius *= 4
    return reduce(DataFrame.unionByName, found).select(*season, "comp_rank", "comp_link", "comp_year", "distance", "comp_next_points")
