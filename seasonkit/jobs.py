"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``seasonkit.plans`` (batch) and ``seasonkit.streaming`` (incremental).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit.plans import checks as check_plans
from seasonkit.plans import comparables as comparable_plans
from seasonkit.plans import datasets as dataset_plans
from seasonkit.plans import draft as draft_plans
from seasonkit.plans import features as feature_plans
from seasonkit.plans import feeds as feed_plans
from seasonkit.plans import model as model_plans
from seasonkit.plans import pages as page_plans
from seasonkit.plans import teams as team_plans
from seasonkit.plans import weeks as week_plans
from seasonkit.plans import worklists as worklist_plans
from seasonkit.session import materialize, work_dir
from seasonkit.sources import archive, csv, feeds
from seasonkit.sources.tables import read_table, table_path
from seasonkit.streaming import jobs as stream_jobs


def _seasons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fantasy_seasons")


def _teams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "team_seasons")


# Feature tables over the warehouse season and team tables.

def rb_features(spark: SparkSession, root: str) -> DataFrame:
    """Running-back feature table."""
    return feature_plans.rb_features(_seasons(spark, root), _teams(spark, root))


def rb_career_features(spark: SparkSession, root: str) -> DataFrame:
    """Running-back feature table with career totals and means."""
    return feature_plans.rb_career_features(_seasons(spark, root), _teams(spark, root))


def receiver_features(spark: SparkSession, root: str) -> DataFrame:
    """Wide-receiver and tight-end feature table."""
    return feature_plans.receiver_features(_seasons(spark, root), _teams(spark, root))


def receiver_career_features(spark: SparkSession, root: str) -> DataFrame:
    """Career totals and means of every qualifying receiver season."""
    return feature_plans.receiver_career_features(_seasons(spark, root), _teams(spark, root))


def warehouse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the season and team tables that would multiply or lose feature rows."""
    return check_plans.warehouse_errors(_seasons(spark, root), _teams(spark, root))


def season_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Exact next and previous season values of every player season."""
    return feature_plans.season_neighbours(_seasons(spark, root))


def career_running_stats(spark: SparkSession, root: str) -> DataFrame:
    """Career-to-date aggregates over the whole season table."""
    return feature_plans.career_running_stats(_seasons(spark, root))


def team_context(spark: SparkSession, root: str) -> DataFrame:
    """This and last season's team, coaching continuity and rushing share."""
    return feature_plans.team_context(_seasons(spark, root), _teams(spark, root))


# Page archive and generic extractors.

def _as_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Publish a stored wall-clock time (UTC, no zone) as a ``timestamp``."""
    return df.withColumn(column, F.col(column).cast("timestamp"))


def latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Current copy of every stored page of both page tables."""
    return archive.latest_pages(archive.read_pages(spark, root))


def table_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header names of the main tables under their usual naming modes."""
    requests = [("fantasy", "data-stat"), ("stats", "data-stat"), ("team_stats", "aria-label"), ("passing", "text")]
    return page_plans.table_headers(archive.current_pages(spark, root), requests)


def extract_html_table(spark: SparkSession, root: str) -> DataFrame:
    """Game-log rows and franchise-history rows as arrays of named cells."""
    requests = [("stats", "data-stat", "has_td"), ("team_index", "text", "no_class")]
    return page_plans.extract_html_table(archive.current_pages(spark, root), requests)


def extract_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Record, coach, points and coordinator lines of the team pages."""
    pages = archive.current_pages(spark, root, tables=("team_pages",))
    return page_plans.extract_labelled(pages, page_plans.STAFF_LABELS)


def extract_link_list(spark: SparkSession, root: str) -> DataFrame:
    """Navigation links and player-index links of every page."""
    return page_plans.extract_link_list(archive.current_pages(spark, root), [("nav", "li"), ("div_players", "p")])


def extraction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Pages that cannot be read fully, with the reason."""
    return page_plans.extraction_errors(archive.current_pages(spark, root))


def column_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Every column name of every table id across the archive."""
    return page_plans.column_discovery(archive.current_pages(spark, root))


# Season, team, game-log, career and franchise datasets.

# Seasons the season, game-log and feature jobs cover by default: [1992, 2020).
FIRST_SEASON = 1992
END_SEASON = 2020


def _current(spark: SparkSession, root: str, kinds: list[str], table: str) -> DataFrame:
    return archive.current_pages(spark, root, kinds, (table,))


def _stored_pages(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All stored copies, for jobs that look pages up by key."""
    return archive.read_pages(spark, root, (table,))


def _season_rows(spark: SparkSession, root: str, start: int = FIRST_SEASON, end: int = END_SEASON) -> DataFrame:
    return dataset_plans.player_fantasy_year(_current(spark, root, ["season"], "player_pages"), start, end)


def player_fantasy_year(spark: SparkSession, root: str) -> DataFrame:
    """Typed player seasons from the stored season pages, seasons 1992 to 2019."""
    return _season_rows(spark, root)


def team_year(spark: SparkSession, root: str) -> DataFrame:
    """Typed team seasons from the stored team pages."""
    return dataset_plans.team_year(_current(spark, root, ["team"], "team_pages"))


def player_gamelog(spark: SparkSession, root: str, shard: int = 0) -> DataFrame:
    """Career game logs of one shard (default 0) of the season rows' players."""
    pages = _stored_pages(spark, root, "player_pages")
    return dataset_plans.player_gamelog(_season_rows(spark, root), pages, shard)


def player_gamelog_all(spark: SparkSession, root: str) -> DataFrame:
    """Career game logs of all three shards in one dataset."""
    pages = _stored_pages(spark, root, "player_pages")
    return dataset_plans.player_gamelog_all(_season_rows(spark, root), pages)


def weekly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Season game logs of every player season."""
    pages = _stored_pages(spark, root, "player_pages")
    return dataset_plans.weekly_stats(_season_rows(spark, root), pages)


def player_list(spark: SparkSession, root: str) -> DataFrame:
    """Player directory from the stored index pages."""
    return dataset_plans.player_list(_current(spark, root, ["index"], "player_pages"))


def career_tables(spark: SparkSession, root: str) -> DataFrame:
    """Career passing, rushing and receiving, defense and scoring rows."""
    players = dataset_plans.player_list(_current(spark, root, ["index"], "player_pages"))
    return dataset_plans.career_tables(players, _stored_pages(spark, root, "player_pages"))


def passing_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Passing seasons of every listed player."""
    players = dataset_plans.player_list(_current(spark, root, ["index"], "player_pages"))
    return dataset_plans.passing_seasons(players, _stored_pages(spark, root, "player_pages"))


def franchises(spark: SparkSession, root: str) -> DataFrame:
    """Active franchises from the franchise index."""
    return dataset_plans.franchises(_current(spark, root, ["franchise_index"], "team_pages"))


def franchise_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season rows of every active franchise's history page."""
    index = dataset_plans.franchises(_current(spark, root, ["franchise_index"], "team_pages"))
    return dataset_plans.franchise_seasons(index, _stored_pages(spark, root, "team_pages"))


def _typed_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The typed season and team tables, each computed once and stored in the
    shared checkpoint folder, as the feature query reads them more than once."""
    return materialize(_season_rows(spark, root)), materialize(team_year(spark, root))


def pages_to_rb_features(spark: SparkSession, root: str) -> DataFrame:
    """Running-back features computed from the stored pages end to end."""
    return feature_plans.rb_features(*_typed_tables(spark, root))


def pages_to_rb_career_features(spark: SparkSession, root: str) -> DataFrame:
    """Running-back features with career columns, from the stored pages end to end."""
    return feature_plans.rb_career_features(*_typed_tables(spark, root))


def pages_to_receiver_features(spark: SparkSession, root: str) -> DataFrame:
    """Receiver features computed from the stored pages end to end."""
    return feature_plans.receiver_features(*_typed_tables(spark, root))


# Work lists.

def team_page_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Team-season pages the season table links to, in descending order."""
    return worklist_plans.team_page_worklist(_seasons(spark, root))


def gamelog_shards(spark: SparkSession, root: str) -> DataFrame:
    """The season table's player links cut into three contiguous shards."""
    return dataset_plans.gamelog_shards(_seasons(spark, root))


def link_parts(spark: SparkSession, root: str) -> DataFrame:
    """Path parts of the season table's player and team links."""
    return worklist_plans.link_parts(_seasons(spark, root))


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Team and game-log pages the season rows point to but the archive lacks."""
    # A page is there if any copy has a body, so copies need not be told apart.
    held = archive.read_pages(spark, root).filter(F.col("html").isNotNull())
    return worklist_plans.missing_pages(_season_rows(spark, root), held)


def reachable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages reached from the season listings and the franchise index."""
    return worklist_plans.reachable_pages(archive.current_pages(spark, root))


# JSON feeds.

def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current usable response per feed, season and page."""
    return _as_timestamp(feeds.current_responses(feeds.read_feed_responses(spark, root)), "requested_at")


def response_errors(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses that cannot be used, with the reason."""
    return feeds.response_errors(feeds.read_feed_responses(spark, root))


def _current_responses(responses: DataFrame) -> DataFrame:
    """Current responses with their bodies, dealt evenly: bodies pack so well
    that a single file holds a lot of records to read."""
    parts = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return feeds.current_responses(responses, with_body=True).repartition(parts, "response_id")


def _feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    columns, start, end = feed_plans.FEEDS[feed]
    # The filter reaches the scan: bodies of other feeds and seasons are not read.
    asked = (F.col("feed") == feed) & (F.col("season") >= start) & (F.col("season") < end)
    current = _current_responses(feeds.read_feed_responses(spark, root).filter(asked))
    return feed_plans.feed_rows(current, feed, start, end, columns)


def player_fantasy_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly player feed records, seasons 1992 to 2019."""
    return _feed(spark, root, "player_week")


def team_year_feed(spark: SparkSession, root: str) -> DataFrame:
    """Team-season feed records, seasons 1992 to 2019."""
    return _feed(spark, root, "team_year")


def adp_year(spark: SparkSession, root: str) -> DataFrame:
    """Average-draft-position feed records, seasons 2014 to 2019."""
    return _feed(spark, root, "adp")


def draft_value(spark: SparkSession, root: str) -> DataFrame:
    """Draft position against season points of every drafted player."""
    return draft_plans.draft_value(adp_year(spark, root), player_fantasy_week(spark, root))


def week_features(spark: SparkSession, root: str) -> DataFrame:
    """Form, share of work and next week's points of every weekly record."""
    return week_plans.week_features(player_fantasy_week(spark, root))


def feed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Flattened fields of every feed with the seasons they span."""
    current = _current_responses(feeds.read_feed_responses(spark, root))
    return feed_plans.feed_columns(current)


# Archive merge and CSV publication.

def page_archive_merge(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Merge both page tables into a page archive, one month of fetches at a
    time; returns the archive.  Without ``archive_path`` a fresh archive is
    made inside the shared checkpoint folder."""
    path = archive_path or work_dir(spark, "page_archive", uuid.uuid4().hex)
    return _as_timestamp(archive.merge_by_month(spark, archive.read_pages(spark, root), path), "fetched_at")


def csv_export_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish the typed season rows as CSV and read them back by header name
    with the declared column types."""
    path = path or work_dir(spark, "player_fantasy_year_csv", uuid.uuid4().hex)
    rows = _season_rows(spark, root)
    csv.write_csv(rows, path)
    return csv.read_csv(spark, path, rows.schema)


# Streaming versions.

def stream_season_rows(spark: SparkSession, root: str) -> DataFrame:
    """Season job run as a stream over the player page table."""
    return stream_jobs.stream_season_rows(spark, table_path(root, "player_pages"), start=FIRST_SEASON, end=END_SEASON, files_per_batch=None)


def stream_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Weekly feed job run as a stream over the feed response table."""
    return stream_jobs.stream_feed_records(spark, table_path(root, "feed_responses"), feed="player_week", files_per_batch=None)


def stream_rb_features(spark: SparkSession, root: str) -> DataFrame:
    """Running-back feature table kept current as season rows stream in."""
    return stream_jobs.stream_rb_features(spark, table_path(root, "fantasy_seasons"), _teams(spark, root), files_per_batch=None)


def next_season_points_model(spark: SparkSession, root: str) -> DataFrame:
    """Next season's points predicted from the feature tables; seasons from
    2015 on are held out."""
    return model_plans.next_season_points(_seasons(spark, root), _teams(spark, root))


def points_model_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of the next-season model for each feature table of the second league."""
    return model_plans.holdout_errors(read_table(spark, root, "league_seasons"), _teams(spark, root))


def draft_board(spark: SparkSession, root: str, as_of: int = 2018) -> DataFrame:
    """Running backs and receivers of the second league, ranked by next season's expected points."""
    return draft_plans.draft_board(read_table(spark, root, "league_seasons"), _teams(spark, root), as_of)


def player_comparables(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar earlier seasons of every player season of the second league."""
    return comparable_plans.player_comparables(read_table(spark, root, "league_seasons"))


def team_opportunity(spark: SparkSession, root: str) -> DataFrame:
    """Work that left and arrived with the players of each team season of the second league."""
    return team_plans.team_opportunity(read_table(spark, root, "league_seasons"))


def player_team_effects(spark: SparkSession, root: str) -> DataFrame:
    """Points of each player and each team of the second league, separated from each other."""
    return team_plans.player_team_effects(read_table(spark, root, "league_seasons"))


def parsed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Current copies of all pages, parsed once for every page job."""
    return page_plans.parse_archive(archive.current_pages(spark, root))
