"""Stored JSON feed responses: validation, current responses and records.

A response is *usable* when its HTTP status is 200 and its body is a JSON
object with a numeric ``Total`` and an array ``Data``.  Per (feed, season,
page) the *current* response is the usable one stored last, ties going to the
smallest response id.  A cut-off or non-JSON body becomes a reason, never a
failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit.operators.records import with_envelope
from seasonkit.session import materialize
from seasonkit.sources.tables import read_table

# Up to this many chosen responses (narrow rows) are broadcast to the scan of the bodies.
BROADCAST_RESPONSES = 500_000

RESPONSE_COLUMNS = ["response_id", "feed", "season", "page", "requested_at", "status", "body"]


def read_feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses").select(*RESPONSE_COLUMNS)


def with_validation(responses: DataFrame) -> DataFrame:
    """Replace ``body`` by ``reason`` (NULL when usable; else ``no_body``, ``http_error``,
    ``not_json``, ``too_deep`` or ``bad_envelope``, the first that applies), ``total`` and
    ``data_count``."""
    columns = [c for c in responses.columns if c != "body"]
    failed = F.coalesce(F.col("status") != 200, F.lit(False))
    early = F.when(F.col("body").isNull(), "no_body").when(failed, "http_error")
    staged = responses.select(*columns, early.alias("_early"), F.when(~failed, F.col("body")).alias("_checked"))
    return with_envelope(staged, "_checked").select(
        *columns,
        F.coalesce("_early", "_envelope.fault").alias("reason"),
        "_envelope.total",
        "_envelope.data_count",
    )


def response_errors(responses: DataFrame) -> DataFrame:
    """Every response that cannot be used, with the reason."""
    checked = with_validation(responses)
    return checked.filter(F.col("reason").isNotNull()).select(
        "response_id", "feed", "season", "page", "status", "reason"
    )


def current_responses(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """The current usable response per (feed, season, page).

    It is chosen without its body: one aggregation keyed by (feed, season,
    page), where ``max_by`` combines map-side, so repeated responses of one page
    cost one row per partition.  With ``with_body``, the bodies of the chosen
    responses are then looked up by id, which stored responses have for
    themselves alone.
    """
    usable = with_validation(responses).filter(F.col("reason").isNull())
    fields = ["response_id", "requested_at", "total", "data_count"]
    order = F.struct(F.col("requested_at"), -F.col("response_id"))
    best = F.max_by(F.struct(*fields), order)
    chosen = (
        usable.groupBy("feed", "season", "page")
        .agg(best.alias("_best"))
        .select("feed", "season", "page", *[F.col("_best")[c].alias(c) for c in fields])
    )
    if not with_body:
        return chosen
    chosen = materialize(chosen)
    keys = F.broadcast(chosen) if chosen.count() <= BROADCAST_RESPONSES else chosen.hint("shuffle_hash")
    return responses.select("response_id", "body").join(keys, "response_id").select(*chosen.columns, "body")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored responses kept as one JSON file each under ``feed=<name>/season=<year>/``
    folders, in the response-table layout (partition discovery supplies feed
    and season; each file is one response of page 1 with status 200)."""
    raw = spark.read.option("basePath", path).text(path, wholetext=True)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.col("feed").cast("string").alias("feed"),
        F.col("season").cast("bigint").alias("season"),
        F.lit(1).cast("bigint").alias("page"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("requested_at"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )
