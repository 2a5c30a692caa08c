"""The page archive: stored copies of fetched web pages.

Two tables share one layout (``page_key, url, kind, fetched_at, html``):
player-side pages and team-side pages.  A page may be stored several times;
the *current* copy of a page is the latest non-NULL fetch, ties on the fetch
time going to the greatest body in binary order.

Bodies make up nearly all of the archive, so the current copies are found from
keys and fetch times alone.  Bodies are compared only where fetch times tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit.session import materialize
from seasonkit.sources.commits import Commit, commit, commits, live, read_commits
from seasonkit.sources.tables import read_table

PAGE_COLUMNS = ["page_key", "url", "kind", "fetched_at", "html"]
PAGE_TABLES = ("player_pages", "team_pages")

# Keys and fetch times of up to this many pages are broadcast to the page scan
# (some 50 MB); more of them meet the pages by a shuffle, without sorting them.
BROADCAST_KEYS = 500_000


def read_pages(spark: SparkSession, root: str, tables=PAGE_TABLES) -> DataFrame:
    """All stored copies of the page tables under ``root``, as one archive."""
    frames = [read_table(spark, root, t).select(*PAGE_COLUMNS) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_pages(pages: DataFrame, kinds: Sequence[str] | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """One row per ``page_key``: its current copy; keys without any non-NULL
    copy give no row.

    With ``kinds``, only pages whose current copy has one of the kinds: a page
    can change its kind between fetches.  With ``wanted`` (``page_key`` and any
    columns of the caller's), only those keys, whatever their kind; each page is
    returned with the caller's columns, once for each distinct row of ``wanted``.
    """
    pages = pages.filter(F.col("html").isNotNull())
    copies, context = pages.select("page_key", "fetched_at"), []
    if wanted is not None:
        copies = copies.join(wanted.distinct(), "page_key")
        context = [c for c in wanted.columns if c != "page_key"]
    newest = (
        copies.groupBy("page_key", *context, "fetched_at")
        .agg(F.count(F.lit(1)).alias("ties"))
        .groupBy("page_key", *context)
        .agg(F.max(F.struct("fetched_at", "ties")).alias("last"), F.sum("ties").alias("copies"))
    )
    if wanted is None:
        newest = newest.filter(F.col("copies") > 1)  # a page stored once is current as it is
    lookup = materialize(newest.select("page_key", F.col("last.fetched_at").alias("_newest"), F.col("last.ties").alias("_ties"), *context))
    size, tied = lookup.agg(F.count(F.lit(1)), F.count_if(F.col("_ties") > 1)).first()

    def by_key(keys: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(keys) if rows <= BROADCAST_KEYS else keys.hint("shuffle_hash")

    of_kind = F.col("kind").isin(*kinds) if kinds else F.lit(True)
    found = pages.filter(of_kind).join(by_key(lookup, size), "page_key", "left" if wanted is None else "inner")
    alone = F.col("_ties").isNull() | (F.col("fetched_at").eqNullSafe(F.col("_newest")) & (F.col("_ties") == 1))
    current = found.filter(alone).select(*PAGE_COLUMNS, *context)
    if tied:
        rivals = pages.join(by_key(lookup.filter(F.col("_ties") > 1), tied), "page_key").filter(F.col("fetched_at").eqNullSafe(F.col("_newest")))
        greatest = rivals.groupBy("page_key", "fetched_at", *context).agg(F.max(F.struct("html", "url", "kind")).alias("_last"))
        chosen = greatest.select("page_key", "_last.url", "_last.kind", "fetched_at", "_last.html", *context)
        current = current.unionByName(chosen.filter(of_kind))
    return current


def _spread(pages: DataFrame) -> DataFrame:
    """Deal chosen pages evenly: parsing a page takes far longer than moving it,
    and a scan gives out whole files.  The number of parts is fixed, since adaptive
    execution would join parts that are small to move but long to parse."""
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_key")


def current_pages(spark: SparkSession, root: str, kinds: Sequence[str] | None = None, tables=PAGE_TABLES) -> DataFrame:
    """Current copies of the pages of the given kinds (all kinds by default), ready to be parsed."""
    return _spread(latest_pages(read_pages(spark, root, tables), kinds))


def linked_pages(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """The current copies of the pages that ``wanted`` names by ``page_key``,
    with its other columns, ready to be parsed.

    ``pages`` holds all stored copies; the wanted keys are applied to its scan,
    so no other page moves.  Pages parsed earlier (see ``parse_pages``) are
    current already and are looked up as they are.
    """
    if "html" not in pages.columns:
        return pages.join(wanted.distinct(), "page_key")
    return _spread(latest_pages(pages, wanted=wanted))


def is_truncated(html: Column | str = "html") -> Column:
    """A stored body without a closing ``</html>`` was cut off."""
    html = F.col(html) if isinstance(html, str) else html
    return ~html.contains("</html>")


# -- archive upserts ----------------------------------------------------------

_ARCHIVE = "page_key string, url string, fetched_at timestamp_ntz, html string, digest long, kind string"
# An archive of more folders than this is compacted after a merge.
MAX_FOLDERS = 64


def _digest() -> Column:
    """Tells copies with the same fetch time apart without reading bodies."""
    return F.xxhash64("html")


def read_archive(spark: SparkSession, archive_path: str, wanted: DataFrame | None = None) -> DataFrame:
    """The archive's current copies (empty when nothing was merged yet), or those that ``wanted`` names."""
    stored = read_commits(spark, archive_path, live(commits(spark, archive_path)), _ARCHIVE)
    return latest_pages(stored.select(*PAGE_COLUMNS), wanted=wanted)


def changed_pages(spark: SparkSession, archive_path: str, batch_id: str) -> DataFrame:
    """Current copies of the pages that the batch ``batch_id`` wrote to the archive.

    Bodies of other batches are read only where one of their copies has the same fetch time.
    """
    known = live(commits(spark, archive_path))
    written = read_commits(spark, archive_path, [c for c in known if c.batch == batch_id], _ARCHIVE)
    earlier = read_commits(spark, archive_path, [c for c in known if c.batch != batch_id], _ARCHIVE)
    keys = written.select("page_key", "fetched_at")
    if keys.join(earlier.select("page_key", "fetched_at"), ["page_key", "fetched_at"], "left_semi").isEmpty():
        return latest_pages(written.select(*PAGE_COLUMNS))
    return read_archive(spark, archive_path, keys.select("page_key"))


def new_copies(spark: SparkSession, pages: DataFrame, archive_path: str, known: Sequence[Commit] | None = None) -> DataFrame:
    """``page_key, fetched_at, digest`` of every copy in ``pages`` that the
    archive lacks and that is not older than what it has of the page."""
    known = live(commits(spark, archive_path)) if known is None else known
    incoming = pages.filter(F.col("html").isNotNull() & F.col("fetched_at").isNotNull())
    incoming = incoming.select("page_key", "fetched_at", _digest().alias("digest")).distinct()
    if not known:
        return incoming
    stored = read_commits(spark, archive_path, known, _ARCHIVE).select(
        "page_key", F.col("fetched_at").alias("_at"), F.col("digest").alias("_digest")
    )
    same = (F.col("fetched_at") == F.col("_at")) & (F.col("digest") == F.col("_digest"))
    by_key = incoming["page_key"] == stored["page_key"]
    return incoming.join(stored, by_key & ((F.col("_at") > F.col("fetched_at")) | same), "left_anti")


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    archive_path: str,
    batch_id: str,
    known: list[Commit] | None = None,
    fresh: DataFrame | None = None,
) -> None:
    """Upsert one batch of fetched pages into the archive.

    A NULL body changes nothing; a page absent from the archive is added; a
    stored copy is replaced by a later fetch, or by an equal fetch time with a
    greater body.  What is new is decided row by row against the keys, fetch
    times and digests in the archive, and only new copies are written, by kind.
    So a batch merged again adds nothing, rows that arrive late for an earlier
    batch are found, and a stopped merge is simply run again.

    ``known`` may pass the archive's commits and ``fresh`` the result of
    ``new_copies``, each read once by a caller that merges many batches.
    """
    known = commits(spark, archive_path) if known is None else known
    fresh = materialize(new_copies(spark, batch, archive_path, live(known))) if fresh is None else fresh
    wanted = fresh.select("page_key", F.col("fetched_at").alias("_at"), F.col("digest").alias("_digest"))
    copies = latest_pages(batch, wanted=wanted).withColumn("digest", _digest())
    copies = copies.filter((F.col("fetched_at") == F.col("_at")) & (F.col("digest") == F.col("_digest"))).drop("_at", "_digest")
    known.append(commit(archive_path, batch_id, copies, len(known) + 1, ["kind"]))


def compact(spark: SparkSession, archive_path: str) -> None:
    """Join all folders of the archive into one that holds current copies only."""
    known = commits(spark, archive_path)
    if len(live(known)) > 1:
        current = read_archive(spark, archive_path).withColumn("digest", _digest())
        commit(archive_path, "compacted", current, len(known) + 1, ["kind"], live(known))


def merge_by_month(spark: SparkSession, pages: DataFrame, archive_path: str) -> DataFrame:
    """Merge ``pages`` into the archive one calendar month of ``fetched_at``
    at a time, oldest first; return the archive.

    Only months that hold copies new to the archive are merged: after a stop
    the run goes on where it was, and pages fetched late in a month that was
    merged before still arrive.
    """
    known = commits(spark, archive_path)
    month = F.substring(F.col("fetched_at").cast("string"), 1, 7)
    fresh = materialize(new_copies(spark, pages, archive_path, live(known)).withColumn("month", month))
    for (start,) in fresh.select("month").distinct().orderBy("month").collect():
        # A range of fetch times reaches the scan, so other months are not read.
        first = F.lit(f"{start}-01 00:00:00").cast(pages.schema["fetched_at"].dataType)
        batch = pages.filter((F.col("fetched_at") >= first) & (F.col("fetched_at") < F.add_months(first, 1).cast(pages.schema["fetched_at"].dataType)))
        merge_batch(spark, batch, archive_path, start, known, fresh.filter(F.col("month") == start))
    if len(live(known)) > MAX_FOLDERS:
        compact(spark, archive_path)
    return read_archive(spark, archive_path)


def read_html_files(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Stored pages kept as one HTML file each (the archive key is the file
    name), in the page-table layout.  Each file is read whole, one row per
    file; ``url`` is unknown and ``fetched_at`` is the file's modification time."""
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("page_key"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("html"),
    )
    return raw.select(
        "page_key",
        F.lit(None).cast("string").alias("url"),
        F.lit(kind).cast("string").alias("kind"),
        "fetched_at",
        "html",
    )


def archived(wanted: DataFrame, pages: DataFrame, key: str = "page_key") -> DataFrame:
    """Wanted rows whose page is in the archive (semi-join on the key)."""
    return wanted.join(pages.select(F.col("page_key").alias(key)), key, "left_semi")


def missing(wanted: DataFrame, pages: DataFrame, key: str = "page_key") -> DataFrame:
    """Wanted rows whose page the archive lacks (anti-join on the key)."""
    return wanted.join(pages.select(F.col("page_key").alias(key)), key, "left_anti")
