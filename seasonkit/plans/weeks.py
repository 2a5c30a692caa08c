"""Weekly features: a player's form so far, share of the team's work, and next week's points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonkit.functions.columns import share_pct
from seasonkit.operators.panel import attach_running, running_avg, running_count, running_stddev

_ALL_BEFORE = (Window.unboundedPreceding, -1)


def week_features(weeks: DataFrame) -> DataFrame:
    """One row for every weekly feed record (``player_fantasy_week`` rows).

    A player is a season and player id, whatever the name; records without an
    id know nothing of other weeks.  ``points_last_4`` looks at the four weeks
    before this one, played or not.  ``next_points`` is the label.  Shares are
    of all records of the team in that week.
    """
    number = lambda column, kind="bigint": F.col(column).try_cast(kind)
    rows = weeks.select(
        "year",
        number("Week").alias("week"),
        F.col("PlayerID").alias("player_id"),
        F.col("Name").alias("name"),
        F.col("Position").alias("position"),
        F.coalesce("Team_Code", "Team").alias("team"),
        number("FantasyPoints", "double").alias("points"),
        number("Stats_RushingAttempts").alias("rush_att"),
        number("Stats_Receptions").alias("rec"),
        F.when(F.col("PlayerID").isNotNull(), F.struct("year", "PlayerID")).alias("_player"),
    )
    form = {
        "_weeks_before": running_count().within(*_ALL_BEFORE),
        "_points_avg": running_avg("points").within(*_ALL_BEFORE),
        "_points_stddev": running_stddev("points").within(*_ALL_BEFORE),
        "_points_last_4": running_avg("points").within(-4, -1),
        "_next_points": running_avg("points").within(1, 1),
    }
    known = {name[1:]: F.when(F.col("_player").isNotNull() & F.col("week").isNotNull(), F.col(name)) for name in form}
    known["weeks_before"] = F.coalesce(known["weeks_before"], F.lit(0)).cast("bigint")

    work = rows.groupBy(F.col("year").alias("_year"), F.col("week").alias("_week"), F.col("team").alias("_team"))
    team = work.agg(F.sum("rush_att").alias("_rush_att"), F.sum("rec").alias("_rec"))
    same = (F.col("year") == F.col("_year")) & F.col("week").eqNullSafe(F.col("_week")) & (F.col("team") == F.col("_team"))
    return attach_running(rows, "_player", "week", form).join(team, same, "left").select(
        "year", "week", "player_id", "name", "position", "team", "points", "rush_att", "rec",
        *[known[c].alias(c) for c in ("weeks_before", "points_avg", "points_stddev", "points_last_4")],
        share_pct("rush_att", "_rush_att").alias("rush_att_pct"),
        share_pct("rec", "_rec").alias("rec_pct"),
        known["next_points"].alias("next_points"),
    )
