"""Feed jobs: current JSON responses to one flat row per record.

Each record of a response's ``Data`` array is flattened into dotted names
(``seasonkit.operators.records``); output columns replace each ``.`` with
``_`` (``Team.Code`` to ``Team_Code``) and a record's own ``year`` field (in
any case) is output as ``record_year``, since ``year`` is the response's
season.  Values stay text; records are never de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.operators.records import explode_records

# Output columns of the three feeds, and their default season ranges [start, end).
PLAYER_WEEK_COLUMNS = [
    "PlayerID", "Name", "Position", "Week", "Team", "Team_Code", "Team_Name",
    "Stats_RushingAttempts", "Stats_RushingYards", "Stats_Receptions", "Stats_ReceivingYards",
    "Stats_Targets", "FantasyPoints", "FantasyPointsPPR", "record_year",
]
TEAM_YEAR_COLUMNS = ["TeamID", "Season", "Team_Code", "Team_City", "Wins", "Points", "PointsPerGame", "Division"]
ADP_COLUMNS = [
    "Rank", "PlayerID", "Name", "Team", "Position", "ByeWeek", "AverageDraftPosition",
    "AverageDraftPositionPPR",
]
FEEDS = {
    "player_week": (PLAYER_WEEK_COLUMNS, 1992, 2020),
    "team_year": (TEAM_YEAR_COLUMNS, 1992, 2020),
    "adp": (ADP_COLUMNS, 2014, 2020),
}


def records(current: DataFrame) -> DataFrame:
    """One row per element of ``Data`` of current responses (with ``body``):
    ``feed, season, page, response_id, total, record_index, fields`` where
    ``fields`` are the element's flattened names and values."""
    return explode_records(current.select("feed", "season", "page", "response_id", "total", "body"))


def output_name(name: Column) -> Column:
    """Column name of a flattened field: ``.`` to ``_``; a top-level ``year``
    in any case becomes ``record_year``."""
    return F.when(F.lower(name) == "year", F.lit("record_year")).otherwise(F.replace(name, F.lit("."), F.lit("_")))


def rows_from_records(recs: DataFrame, feed: str, start: int, end: int, columns: Sequence[str]) -> DataFrame:
    """Flat rows of one feed's records for seasons in ``[start, end)`` of
    responses with a non-zero total: ``year`` (the response's season) then
    ``columns`` by name; a field a record lacks is NULL."""
    scoped = recs.filter(
        (F.col("feed") == feed) & (F.col("season") >= start) & (F.col("season") < end) & (F.col("total") != 0)
    )
    # Two fields that map to one output name keep the first (JSON object order).
    staged = scoped.select(F.col("season").alias("year"), "fields", F.transform("fields.name", output_name).alias("_names"))

    def value(name: str) -> Column:
        return F.get(F.col("fields"), (F.array_position("_names", F.lit(name)) - 1).cast("int"))["value"]

    return staged.select("year", *[value(c).alias(c) for c in columns])


def feed_rows(current: DataFrame, feed: str, start: int, end: int, columns: Sequence[str]) -> DataFrame:
    """Flat rows of one feed from its current responses (with ``body``)."""
    scoped = current.filter((F.col("feed") == feed) & (F.col("season") >= start) & (F.col("season") < end))
    return rows_from_records(records(scoped), feed, start, end, columns)


def feed_columns(current: DataFrame) -> DataFrame:
    """Every flattened field each feed carries (dotted names, case kept): the
    first and last season of a record holding it (any value, null included)
    and the number of such records."""
    recs = records(current.filter(F.col("total") != 0))
    names = F.array_distinct(F.col("fields.name"))
    fields = recs.select("feed", "season", F.explode(names).alias("field"))
    return fields.groupBy("feed", "field").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("records"),
    )
