"""Streaming jobs: the season job, the weekly feed job and the running-back
feature table, kept current as new rows land.

Each job reads its table as a file stream and applies every micro-batch in
``foreachBatch`` as keyed upserts (``seasonkit.streaming.upsert``).  Progress
lives in the stream's checkpoint folder and each state table records the
batches it applied, so a restart resumes without losing or repeating rows.
All folders sit in the shared checkpoint folder unless given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit.operators.records import FIELDS_TYPE, explode_records
from seasonkit.plans import datasets, feeds as feed_plans, features
from seasonkit.session import materialize, work_dir
from seasonkit.sources import archive
from seasonkit.sources import feeds as feed_source
from seasonkit.sources.commits import commit, commits, live, read_commits
from seasonkit.streaming.upsert import read_rows, replace_rows

SEASON_ROW_SCHEMA = ", ".join(f"{c} {t}" for c, t in datasets.SEASON_TYPES.items()) + ", page_key string"
CURRENT_SCHEMA = "feed string, season bigint, page bigint, response_id bigint, requested_at timestamp_ntz, total bigint"
RECORD_SCHEMA = (
    "feed string, season bigint, page bigint, response_id bigint, requested_at timestamp_ntz, "
    f"total bigint, record_index int, fields {FIELDS_TYPE}"
)
RESPONSE_KEY = ["feed", "season", "page"]
# Season rows are stored by a hash of their player, so that a batch reads its own players' buckets only.
PLAYER_BUCKETS = 64
# Stored bytes that a batch takes, unless its number of files is given.
BATCH_SIZE = 256 * 1024 * 1024


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    """Drain everything available through ``apply`` and stop."""
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _folders(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    state = state or work_dir(spark, "streams", name, uuid.uuid4().hex)
    return state, f"{state}/_checkpoint"


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single Parquet file can be a
    file-stream source (which otherwise wants a folder)."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}" if name else path


def _file_stream(spark: SparkSession, path: str, files_per_batch: int | None) -> DataFrame:
    """Batches of ``files_per_batch`` files, or else of ``BATCH_SIZE``: a backlog of many
    small files then takes as many batches as its volume needs, not one for each file."""
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(schema).option(*limit).parquet(as_glob(path))


# -- season rows -----------------------------------------------------------------


def apply_season_pages(spark: SparkSession, batch: DataFrame, state: str, batch_id: str, start: int, end: int) -> None:
    """Merge a batch of stored pages: replace every row a page produced when a
    newer copy of it lands, also one that is no season page any more."""
    pages_state = f"{state}/pages"
    pages = batch.select(*archive.PAGE_COLUMNS)
    archive.merge_batch(spark, pages, pages_state, batch_id)
    current = materialize(archive.changed_pages(spark, pages_state, batch_id))
    rows = datasets.player_fantasy_year(current, start, end, keep_page_key=True)
    replace_rows(spark, f"{state}/rows", batch_id, current.select("page_key"), rows, SEASON_ROW_SCHEMA)


def stream_season_rows(
    spark: SparkSession,
    pages_path: str,
    state: str | None = None,
    start: int = 1992,
    end: int = 2020,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Run the streaming season job over the page files at ``pages_path`` and
    return the season rows after everything available has arrived."""
    state, checkpoint = _folders(spark, "season_rows", state)

    def apply(batch: DataFrame, epoch: int) -> None:
        apply_season_pages(spark, batch, state, f"epoch-{epoch}", start, end)

    _run(_file_stream(spark, pages_path, files_per_batch), apply, checkpoint)
    return read_rows(spark, f"{state}/rows", ["page_key"], SEASON_ROW_SCHEMA).select(*datasets.SEASON_COLUMNS)


# -- feed records ------------------------------------------------------------------


def apply_feed_responses(spark: SparkSession, batch: DataFrame, state: str, batch_id: str) -> None:
    """Merge a batch of stored responses: unusable ones go to the side table;
    a usable response newer than the current one of its (feed, season, page)
    replaces that page's records."""
    errors = feed_source.response_errors(batch)
    errors.write.mode("overwrite").parquet(f"{state}/errors/batch={batch_id}")

    candidates = feed_source.current_responses(batch.select(*feed_source.RESPONSE_COLUMNS), with_body=True)
    # The current response of each page so far, kept apart from the records
    # because a response with an empty Data array leaves no record behind.
    stored = read_rows(spark, f"{state}/current", RESPONSE_KEY, CURRENT_SCHEMA).select(*RESPONSE_KEY, "requested_at", "response_id")
    newer = candidates.join(stored.withColumnsRenamed({"requested_at": "_at", "response_id": "_id"}), RESPONSE_KEY, "left")
    # Not older: after a stop between the two writes below, the batch's own responses are there already.
    newer = newer.filter(
        F.col("_at").isNull()
        | (F.col("requested_at") > F.col("_at"))
        | ((F.col("requested_at") == F.col("_at")) & (F.col("response_id") <= F.col("_id")))
    )
    newer = materialize(newer.select(*RESPONSE_KEY, "response_id", "requested_at", "total", "body"))
    keys = newer.select(*RESPONSE_KEY)
    replace_rows(spark, f"{state}/records", batch_id, keys, explode_records(newer), RECORD_SCHEMA)
    replace_rows(spark, f"{state}/current", batch_id, keys, newer.drop("body"), CURRENT_SCHEMA)


def stream_feed_records(
    spark: SparkSession,
    responses_path: str,
    state: str | None = None,
    feed: str = "player_week",
    start: int = 1992,
    end: int = 2020,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Run the streaming feed job over the response files at
    ``responses_path``; return the flat records of ``feed``.  Unusable
    responses are kept in ``<state>/errors``."""
    state, checkpoint = _folders(spark, "feed_records", state)

    def apply(batch: DataFrame, epoch: int) -> None:
        apply_feed_responses(spark, batch, state, f"epoch-{epoch}")

    _run(_file_stream(spark, responses_path, files_per_batch), apply, checkpoint)
    recs = read_rows(spark, f"{state}/records", RESPONSE_KEY, RECORD_SCHEMA)
    columns = feed_plans.FEEDS[feed][0]
    return feed_plans.rows_from_records(recs, feed, start, end, columns)


# -- running-back features ---------------------------------------------------------


def _feature_schema(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)


def apply_season_rows(spark: SparkSession, batch: DataFrame, teams: DataFrame, state: str, batch_id: str) -> None:
    """Add a batch of player seasons and replace the feature rows it can
    affect: for each player, seasons from the earliest new season minus one
    on.  Earlier rows of the player and other players stay as they were."""
    rows = batch.select(*features.SEASON_COLUMNS)
    bucket = F.pmod(F.xxhash64("player_link"), F.lit(PLAYER_BUCKETS)).cast("int")
    table = f"{state}/seasons"
    done = commits(spark, table)
    if all(c.batch != batch_id for c in done):
        done.append(commit(table, batch_id, rows.withColumn("bucket", bucket), len(done) + 1, ["bucket"]))
    touched = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]

    affected = materialize(rows.groupBy("player_link").agg((F.min("year") - 1).alias("_from")))
    stored = read_commits(spark, table, live(done), f"{_feature_schema(rows)}, bucket int").filter(F.col("bucket").isin(*touched))
    history = stored.select(*features.SEASON_COLUMNS).join(affected.select("player_link"), "player_link", "left_semi")
    fresh = features.rb_features(history, teams).join(affected, "player_link").filter("player_year >= _from").select(*features.RB_COLUMNS)
    seasons = history.join(affected, "player_link").filter("year >= _from").select("player_link", F.col("year").alias("player_year"))
    replace_rows(spark, f"{state}/features", batch_id, seasons, fresh, _feature_schema(fresh))


def stream_rb_features(
    spark: SparkSession,
    seasons_path: str,
    teams: DataFrame,
    state: str | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Keep the running-back feature table current as season rows arrive at
    ``seasons_path``; return it after everything available has arrived."""
    state, checkpoint = _folders(spark, "rb_features", state)

    def apply(batch: DataFrame, epoch: int) -> None:
        apply_season_rows(spark, batch, teams, state, f"epoch-{epoch}")

    _run(_file_stream(spark, seasons_path, files_per_batch), apply, checkpoint)
    schema = _feature_schema(features.rb_features(spark.read.parquet(seasons_path).limit(0), teams.limit(0)))
    return read_rows(spark, f"{state}/features", ["player_link", "player_year"], schema).select(*features.RB_COLUMNS)
