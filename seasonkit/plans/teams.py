"""Teams over seasons: work that left and arrived with players, and effects of players and teams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkit.session import materialize

_WORK = ("rush_att", "targets")


def team_opportunity(seasons: DataFrame) -> DataFrame:
    """For every team and season with players in it and the season before: how
    many players stayed, left and came, and how much of last season's rushing
    attempts and targets the leavers took with them and the newcomers bring.

    A player who changed teams during a season belongs to each team that a row
    links; their work is counted once, the most that any of their rows says.
    """
    code = F.regexp_extract("team_link", r"^/teams/([^/]+)/[^/]+\.htm$", 1)
    members = seasons.select("player_link", "year", code.alias("team_code")).filter(F.col("team_code") != "").distinct()
    work = seasons.groupBy("player_link", "year").agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in _WORK])
    # Everything by the later season: who was there, who is, and what each player did the season before.
    before = members.select("player_link", (F.col("year") + 1).alias("year"), "team_code", F.lit(True).alias("was_there"))
    done = work.withColumn("year", F.col("year") + 1)
    both = members.withColumn("is_there", F.lit(True)).join(before, ["player_link", "year", "team_code"], "full")
    both = both.join(done, ["player_link", "year"], "left")
    was, now = F.col("was_there").isNotNull(), F.col("is_there").isNotNull()
    total = lambda condition, column: F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("bigint")
    sums = both.groupBy("team_code", "year").agg(
        F.count_if(was & now).alias("players_kept"),
        F.count_if(was & ~now).alias("players_left"),
        F.count_if(~was & now).alias("players_new"),
        *[
            total(condition, c).alias(f"{name}_{c}")
            for c in _WORK
            for name, condition in (("prev", was), ("vacated", was & ~now), ("arriving", ~was & now))
        ],
    )
    kept = F.col("players_kept")
    there = (kept + F.col("players_left") > 0) & (kept + F.col("players_new") > 0)
    columns = ["team_code", "year", "players_kept", "players_left", "players_new"]
    for c in _WORK:
        pct = F.try_divide(100 * F.col(f"vacated_{c}"), F.col(f"prev_{c}")).cast("double").alias(f"vacated_{c}_pct")
        columns += [f"prev_{c}", f"vacated_{c}", pct, f"arriving_{c}"]
    return sums.filter(there).select(*columns)


def _solve(diagonal: np.ndarray, row: np.ndarray, column: np.ndarray, value: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``(diagonal - entries) x = right`` for a positive definite matrix by conjugate gradients."""

    def times(x: np.ndarray) -> np.ndarray:
        return diagonal * x - np.bincount(row, value * x[column], len(x))

    x = np.zeros(len(right))
    rest = right - times(x)
    way, size = rest, rest @ rest
    while size > 1e-20 * max(right @ right, 1e-300):
        step = times(way)
        far = size / (way @ step)
        x, rest = x + far * way, rest - far * step
        way, size = rest + way * (rest @ rest) / size, rest @ rest
    return x


def player_team_effects(seasons: DataFrame) -> DataFrame:
    """What each player scores on an average team, and an average player on each team.

    A season's points are taken as the mean of all, an effect of the player and
    one of the team (of that season).  The effects are those with the least sum of
    squares, of what they leave open and of themselves, which has one solution.

    Players are many and stay in Spark: their effects follow from the teams'.
    What is left is one equation for each team season, with an entry for each two
    that share a player.  Their number does not grow with the players, and the
    Spark driver solves them.  Returns ``kind``, ``link``, ``rows`` and ``points``.
    """
    used = seasons.filter(F.col("fantasy_points").isNotNull() & F.col("team_link").contains(".htm"))
    mean = used.agg(F.avg("fantasy_points")).first()[0]
    over = F.sum(F.col("fantasy_points") - F.lit(mean)).alias("over")
    cells = materialize(used.groupBy("player_link", "team_link").agg(F.count(F.lit(1)).alias("n"), over))
    players = cells.groupBy("player_link").agg(F.sum("n").alias("rows"), F.sum("over").alias("player_over"))

    teams = cells.groupBy("team_link").agg(F.sum("n").alias("rows"), F.sum("over").alias("over")).orderBy("team_link").toPandas()
    number = {link: i for i, link in enumerate(teams["team_link"])}
    joined = materialize(cells.join(players, "player_link"))
    pulled = joined.groupBy("team_link").agg(F.sum(F.col("n") * F.col("player_over") / (F.col("rows") + 1)).alias("pull")).toPandas()
    right = teams["over"].to_numpy(float, copy=True)
    right[pulled["team_link"].map(number)] -= pulled["pull"]
    # A player has a team or a few for each season, so two of them make few pairs.
    other = cells.select("player_link", F.col("team_link").alias("other"), F.col("n").alias("m"))
    shared = joined.join(other, "player_link").groupBy("team_link", "other").agg(F.sum(F.col("n") * F.col("m") / (F.col("rows") + 1)).alias("value"))
    entries = shared.toPandas()
    row, column = (entries[c].map(number).to_numpy(int) for c in ("team_link", "other"))
    teams["effect"] = _solve(teams["rows"].to_numpy() + 1.0, row, column, entries["value"].to_numpy(float), right)

    spark = seasons.sparkSession
    known = [(link, int(n), float(effect)) for link, n, effect in teams[["team_link", "rows", "effect"]].itertuples(index=False)]
    found = spark.createDataFrame(known, "team_link string, team_rows long, effect double")
    left = F.sum(F.col("over") - F.col("n") * F.col("effect")) / (F.sum("n") + 1)
    of_players = cells.join(F.broadcast(found), "team_link").groupBy("player_link").agg(F.sum("n").alias("rows"), left.alias("effect"))
    points = (F.lit(mean) + F.col("effect")).alias("points")
    return of_players.select(F.lit("player").alias("kind"), F.col("player_link").alias("link"), "rows", points).unionByName(
        found.select(F.lit("team").alias("kind"), F.col("team_link").alias("link"), F.col("team_rows").alias("rows"), points)
    )
