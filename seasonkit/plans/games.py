"""One typed table of games from the game logs of single seasons and whole careers.

The two kinds of files have different headers and hold text only.  Both are
read by column name, typed in one pass, and rows without a valid date (such as
totals) are kept apart instead of stopping the load.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonkit.functions.columns import blank_to_null, strip_text, typed
from seasonkit.sources.csv import read_csv

GAME_TYPES = {
    "source": "string", "player_link": "string", "year": "bigint", "ranker": "bigint", "game_date": "date",
    "game_num": "bigint", "week_num": "bigint", "reason": "string", "age": "string", "team": "string",
    "team_link": "string", "game_location": "string", "opp": "string", "game_result": "string",
    "started": "boolean", "rush_att": "bigint", "rush_yds": "bigint", "rush_yds_per_att": "double",
    "rush_td": "bigint", "targets": "bigint", "rec": "bigint", "rec_yds": "bigint", "rec_yds_per_rec": "double",
    "rec_td": "bigint", "catch_pct": "double", "fumbles": "bigint", "offense": "bigint", "off_pct": "double",
}
_DERIVED = {"source", "year", "game_date", "game_num", "reason", "started"}
# Columns of either kind of file; those that a header lacks are NULL.
_READ = ["year", "year_id", "game_date", "game_num", "gs", *(c for c in GAME_TYPES if c not in _DERIVED)]


def _date(text: Column) -> Column:
    """A calendar date written YYYY-MM-DD, else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def aligned(logs: DataFrame) -> DataFrame:
    """Game-log rows with all columns that either kind has, as text."""
    return logs.select(*[(F.col(c) if c in logs.columns else F.lit(None)).cast("string").alias(c) for c in _READ])


def typed_games(logs: DataFrame, source: str) -> DataFrame:
    """Game-log rows of text as typed games, with ``valid`` telling whether the date is one.

    A game that was not played has text in place of its number: that text is the
    ``reason``, and it is unknown whether the player would have started.
    """
    number = blank_to_null("game_num")
    played = strip_text(number).rlike(r"^[0-9]+$")
    reason = F.when(~played, number)
    derived = {
        "source": F.lit(source),
        "year": F.coalesce(typed("year", "bigint"), typed("year_id", "bigint")),
        "game_date": _date(F.col("game_date")),
        "game_num": F.when(played, typed("game_num", "bigint")),
        "reason": reason,
        "started": F.when(reason.isNull(), F.coalesce(strip_text("gs") == "*", F.lit(False))),
    }
    columns = [(derived[c] if c in derived else typed(c, t)).alias(c) for c, t in GAME_TYPES.items()]
    return logs.select(*columns, _date(F.col("game_date")).isNotNull().alias("valid"))


def load_games(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Games of the CSV folders, given by source name."""
    text = T.StructType([T.StructField(c, T.StringType()) for c in _READ])
    return reduce(DataFrame.unionByName, [typed_games(read_csv(spark, path, text), source) for source, path in folders.items()])
