"""Publication: the datasets of the page archive and the feeds as CSV files.

Every dataset is one folder of CSV files in the standard dialect
(``seasonkit.sources.csv``), with a header, in UTF-8.  Datasets that are read piece
by piece have one output per season, table id or team code; the files still
hold that column.  Rows are computed once, stored, written, and returned, so a
consumer in the same run sees what was published, with NULL and empty text
still apart.

``publish_datasets`` publishes everything and reads the files back for its report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit import jobs
from seasonkit.plans import datasets as dataset_plans
from seasonkit.plans import features as feature_plans
from seasonkit.plans import games as game_plans
from seasonkit.plans import profiles as profile_plans
from seasonkit.session import materialize, work_dir
from seasonkit.sources import csv
from seasonkit.sources.archive import read_pages

# Datasets with one output per value of a column.
OUTPUT_BY = {"weekly_stats": "year", "career_tables": "table_id", "franchise_seasons": "team_code"}


def default_output(spark: SparkSession, name: str) -> str:
    """A folder of this application in the shared folder, so that a rerun
    replaces its files and other applications keep theirs."""
    return work_dir(spark, "published", spark.sparkContext.applicationId, name)


def publish(rows: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write the dataset ``name``, replacing its earlier files; return its rows, stored."""
    output = output or default_output(rows.sparkSession, name)
    rows = materialize(rows)
    if name in OUTPUT_BY:
        csv.write_partitioned(rows, output, [OUTPUT_BY[name]], replace_all=True)
    else:
        csv.write_csv(rows, output)
    return rows


def player_fantasy_year(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed player seasons, 1992 to 2019."""
    return publish(jobs.player_fantasy_year(spark, root), "player_fantasy_year", output)


def team_year(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed team seasons."""
    return publish(jobs.team_year(spark, root), "team_year", output)


def player_gamelog(spark: SparkSession, root: str, output: str | None = None, shard: int = 0) -> DataFrame:
    """One shard of the career game logs."""
    return publish(jobs.player_gamelog(spark, root, shard), "player_gamelog", output)


def player_gamelog_all(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Career game logs of all players."""
    return publish(jobs.player_gamelog_all(spark, root), "player_gamelog_all", output)


def weekly_stats(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Season game logs, one output per season."""
    return publish(jobs.weekly_stats(spark, root), "weekly_stats", output)


def player_list(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Player directory."""
    return publish(jobs.player_list(spark, root), "player_list", output)


def career_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Career tables, one output per table id, from one parse of each page."""
    return publish(jobs.career_tables(spark, root), "career_tables", output)


def passing_seasons(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Passing seasons of every listed player."""
    return publish(jobs.passing_seasons(spark, root), "passing_seasons", output)


def franchises(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Active franchises."""
    return publish(jobs.franchises(spark, root), "franchises", output)


def franchise_seasons(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Franchise histories, one output per team code."""
    return publish(jobs.franchise_seasons(spark, root), "franchise_seasons", output)


def player_fantasy_week(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Weekly feed records."""
    return publish(jobs.player_fantasy_week(spark, root), "player_fantasy_week", output)


def team_year_feed(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Team feed records."""
    return publish(jobs.team_year_feed(spark, root), "team_year_feed", output)


def adp_year(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Draft-position feed records."""
    return publish(jobs.adp_year(spark, root), "adp_year", output)


def publish_datasets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish all twelve datasets, read their files back, and report each one:
    ``dataset``, ``rows`` in its files and ``outputs`` written apart.

    Season rows, players and franchises are computed once and shared by the
    datasets that follow their links.  A second run replaces the files.
    """
    output = output or default_output(spark, "datasets")
    player_pages, team_pages = read_pages(spark, root, ("player_pages",)), read_pages(spark, root, ("team_pages",))
    done: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        done[name] = publish(rows, name, f"{output}/{name}")
        return done[name]

    seasons = write("player_fantasy_year", jobs.player_fantasy_year(spark, root))
    write("team_year", jobs.team_year(spark, root))
    write("player_gamelog_all", dataset_plans.player_gamelog_all(seasons, player_pages))
    write("weekly_stats", dataset_plans.weekly_stats(seasons, player_pages))
    players = write("player_list", jobs.player_list(spark, root))
    write("career_tables", dataset_plans.career_tables(players, player_pages))
    write("passing_seasons", dataset_plans.passing_seasons(players, player_pages))
    teams = write("franchises", jobs.franchises(spark, root))
    write("franchise_seasons", dataset_plans.franchise_seasons(teams, team_pages))
    for name, job in (("player_fantasy_week", jobs.player_fantasy_week), ("team_year_feed", jobs.team_year_feed), ("adp_year", jobs.adp_year)):
        write(name, job(spark, root))

    report = []
    for name, rows in done.items():
        back = csv.read_csv(spark, f"{output}/{name}", rows.schema)
        outputs = F.count_distinct(OUTPUT_BY[name]) if name in OUTPUT_BY else F.lit(1)
        report.append((name, *back.agg(F.count(F.lit(1)), outputs).first()))
    return spark.createDataFrame(report, "dataset string, rows long, outputs long")


def player_games(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load the published game logs of both kinds into one typed table of games.

    Writes ``games`` and, for rows without a valid date, ``quarantine`` as
    Parquet beside the CSV files; returns the games as stored."""
    output = output or default_output(spark, "player_games")
    seasons = materialize(jobs.player_fantasy_year(spark, root))
    pages = read_pages(spark, root, ("player_pages",))
    logs = {"season": ("weekly_stats", dataset_plans.weekly_stats), "career": ("player_gamelog_all", dataset_plans.player_gamelog_all)}
    for source, (name, job) in logs.items():
        publish(job(seasons, pages), name, f"{output}/{source}")
    loaded = materialize(game_plans.load_games(spark, {source: f"{output}/{source}" for source in logs}))
    for table, condition in (("games", "valid"), ("quarantine", "NOT valid")):
        loaded.filter(condition).drop("valid").write.mode("overwrite").parquet(f"{output}/{table}")
    return spark.read.parquet(f"{output}/games")


def player_profiles(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One JSON record per listed player, with seasons and game totals."""
    output = output or default_output(spark, "player_profiles")
    seasons, pages = materialize(jobs.player_fantasy_year(spark, root)), read_pages(spark, root, ("player_pages",))
    logs = {"season": dataset_plans.weekly_stats(seasons, pages), "career": dataset_plans.player_gamelog_all(seasons, pages)}
    season, career = (game_plans.typed_games(game_plans.aligned(rows), source).filter("valid") for source, rows in logs.items())
    profiles = materialize(profile_plans.player_profiles(jobs.player_list(spark, root), seasons, season.unionByName(career)))
    profiles.write.mode("overwrite").json(output)
    return profiles


def week_features(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The weekly feature table, stored as Parquet."""
    output = output or default_output(spark, "week_features")
    jobs.week_features(spark, root).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def _pages_to_features(spark: SparkSession, root: str, output: str | None, name: str, build: Callable) -> DataFrame:
    """Typed season table, typed team table, then the feature table, each
    written once and read back, so the feature query reads stored tables."""
    output = output or default_output(spark, name)
    for table, rows in (("player_fantasy_year", jobs.player_fantasy_year(spark, root)), ("team_year", jobs.team_year(spark, root))):
        rows.write.mode("overwrite").parquet(f"{output}/{table}")
    typed = [spark.read.parquet(f"{output}/{table}") for table in ("player_fantasy_year", "team_year")]
    build(*typed).write.mode("overwrite").parquet(f"{output}/features")
    return spark.read.parquet(f"{output}/features")


def pages_to_rb_features(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Running-back features from the stored pages, through the typed tables."""
    return _pages_to_features(spark, root, output, "pages_to_rb_features", feature_plans.rb_features)


def pages_to_rb_career_features(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Running-back features with career columns from the stored pages, through the typed tables."""
    return _pages_to_features(spark, root, output, "pages_to_rb_career_features", feature_plans.rb_career_features)


def pages_to_receiver_features(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Receiver features from the stored pages, through the typed tables."""
    return _pages_to_features(spark, root, output, "pages_to_receiver_features", feature_plans.receiver_features)


def parsed_archive(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The parsed archive as Parquet partitioned by page kind; page jobs read
    it (``spark.read.parquet(output)``) in place of the page tables."""
    output = output or default_output(spark, "parsed_archive")
    jobs.parsed_archive(spark, root).write.mode("overwrite").partitionBy("kind").parquet(output)
    return spark.read.parquet(output)


PUBLISHERS = {
    "parsed_archive": parsed_archive,
    "player_fantasy_year": player_fantasy_year,
    "team_year": team_year,
    "player_gamelog": player_gamelog,
    "player_gamelog_all": player_gamelog_all,
    "weekly_stats": weekly_stats,
    "player_list": player_list,
    "career_tables": career_tables,
    "passing_seasons": passing_seasons,
    "franchises": franchises,
    "franchise_seasons": franchise_seasons,
    "player_fantasy_week": player_fantasy_week,
    "team_year_feed": team_year_feed,
    "adp_year": adp_year,
    "publish_datasets": publish_datasets,
    "player_games": player_games,
    "player_profiles": player_profiles,
    "week_features": week_features,
    "pages_to_rb_features": pages_to_rb_features,
    "pages_to_rb_career_features": pages_to_rb_career_features,
    "pages_to_receiver_features": pages_to_receiver_features,
}
