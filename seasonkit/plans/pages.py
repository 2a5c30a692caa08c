"""Generic page extractors and archive checks over current page copies.

Each function takes a DataFrame of current pages (``page_key, url, kind,
fetched_at, html``, see ``seasonkit.sources.archive.latest_pages``) and parses
every page once, whatever the number of tables, labels or lists requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.functions.columns import strip_marker
from seasonkit.operators.html import parse_pages
from seasonkit.operators.tables import first_table, header_names, row_filter
from seasonkit.sources.archive import is_truncated

# Table each page kind is built around, and how its header cells are named.
KIND_TABLES = {
    "season": "fantasy",
    "gamelog": "stats",
    "career_gamelog": "stats",
    "team": "team_stats",
    "franchise_index": "teams_active",
    "franchise": "team_index",
}
TABLE_NAMING = {
    "fantasy": "data-stat",
    "stats": "data-stat",
    "team_stats": "aria-label",
    "passing": "text",
    "rushing_and_receiving": "text",
    "defense": "text",
    "scoring": "text",
    "teams_active": "text",
    "team_index": "text",
}
# Labelled lines every team page carries.
TEAM_LABELS = ("Record:", "Coach:", "Points For:", "Points Against:")
# Labelled lines read from team pages, the coordinators being optional.
STAFF_LABELS = TEAM_LABELS + ("Offensive Coordinator:", "Defensive Coordinator:")


def _per_request(docs: DataFrame, requests, keep: Sequence[str]) -> DataFrame:
    """One row per (page, request) whose table the page holds, with ``header``
    and ``rows`` of that table; the page is parsed once for all requests."""
    entries = []
    for table_id, naming, *rest in requests:
        t = first_table(docs, table_id)
        entries.append(
            F.struct(
                F.lit(table_id).alias("table_id"),
                F.lit(naming).alias("naming"),
                F.lit(rest[0] if rest else None).cast("string").alias("mode"),
                t["header"].alias("header"),
                t["rows"].alias("rows"),
                header_names(t["header"], naming).alias("names"),
            )
        )
    exploded = docs.select(*keep, F.explode(F.array(*entries)).alias("req"))
    return exploded.filter(F.col("req.rows").isNotNull()).select(*keep, "req.*")


def table_headers(pages: DataFrame, requests: Sequence[tuple[str, str]]) -> DataFrame:
    """Column names of the first table with each requested id, per page.

    ``requests`` are (table_id, naming) pairs.  One row per page holding the
    table: ``page_key, table_id, naming, headers``.
    """
    docs = parse_pages(pages, ["page_key"], table_ids=sorted({t for t, _ in requests}))
    per = _per_request(docs, requests, ["page_key"])
    return per.select("page_key", "table_id", "naming", F.col("names").alias("headers"))


def extract_html_table(pages: DataFrame, requests: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Body rows of named tables as arrays of named cells.

    ``requests`` are (table_id, naming, row_mode) triples.  Each kept row:
    ``page_key, table_id, row_index, classes, cells, error``; ``cells`` holds
    the row header first (text without ``*``) then the data cells, cell ``i``
    taking header name ``i``; ``error`` is ``no_row_header`` for a row
    without a row header, whose cells then start with the data cells.
    """
    for _, _, mode in requests:
        row_filter(mode)  # validates the mode
    docs = parse_pages(pages, ["page_key"], table_ids=sorted({t for t, _, _ in requests}))
    per = _per_request(docs, requests, ["page_key"])
    rows = per.select("page_key", "table_id", "mode", "names", F.explode("rows").alias("row"))
    rows = rows.select(
        "page_key",
        "table_id",
        "mode",
        "names",
        F.col("row.row_index").alias("row_index"),
        F.col("row.has_class").alias("has_class"),
        F.col("row.classes").alias("classes"),
        F.get(F.filter("row.cells", lambda c: c["tag"] == "th"), 0).alias("th"),
        F.filter("row.cells", lambda c: c["tag"] == "td").alias("tds"),
    )
    keep = (
        F.when(F.col("mode") == "has_td", row_filter("has_td"))
        .when(F.col("mode") == "full_table", row_filter("full_table"))
        .otherwise(row_filter("no_class"))
    )
    th = F.col("th")
    th_cell = F.struct(strip_marker(th["text"]).alias("text"), th["href"].alias("href"))
    td_cells = F.transform("tds", lambda c: F.struct(c["text"].alias("text"), c["href"].alias("href")))
    cells = F.when(th.isNull(), td_cells).otherwise(F.concat(F.array(th_cell), td_cells))
    named = F.transform(
        cells,
        lambda c, i: F.struct(F.get(F.col("names"), i).alias("name"), c["text"].alias("text"), c["href"].alias("href")),
    )
    return rows.filter(keep).select(
        "page_key",
        "table_id",
        "row_index",
        "classes",
        named.alias("cells"),
        F.when(th.isNull(), F.lit("no_row_header")).alias("error"),
    )


def extract_labelled(pages: DataFrame, labels: Sequence[str]) -> DataFrame:
    """For each page and label, the first ``strong`` whose text contains the
    label: the text right after it and the next element's text and href.
    No such ``strong``, no row."""
    docs = parse_pages(pages, ["page_key"], strongs=True)
    per_label = docs.select("page_key", "doc", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    hit = F.get(F.filter("doc.strongs", lambda s: s["text"].contains(F.col("label"))), 0)
    return (
        per_label.select("page_key", "label", hit.alias("hit"))
        .filter(F.col("hit").isNotNull())
        .select(
            "page_key",
            "label",
            F.col("hit.after_text").alias("after_text"),
            F.col("hit.next_text").alias("next_text"),
            F.col("hit.next_href").alias("next_href"),
        )
    )


def extract_link_list(pages: DataFrame, requests: Sequence[tuple[str, str]]) -> DataFrame:
    """Text and target of the first anchor in each item of a container.

    ``requests`` are (container, item) pairs; a container is an element id,
    or else a tag name meaning the first element of that tag.  One row per
    item holding an anchor: ``page_key, container, item_index, text, href``.
    """
    docs = parse_pages(pages, ["page_key"], lists=requests)
    wanted = F.lit(False)
    for container, item in requests:
        wanted = wanted | ((F.col("it.container") == container) & (F.col("it.item") == item))
    items = docs.select("page_key", F.explode("doc.items").alias("it")).filter(wanted)
    return items.select(
        "page_key",
        F.col("it.container").alias("container"),
        F.col("it.item_index").alias("item_index"),
        F.col("it.text").alias("text"),
        F.col("it.href").alias("href"),
    )


def extraction_errors(pages: DataFrame) -> DataFrame:
    """Pages the jobs cannot read fully, one row per (page, error):
    ``truncated``, ``unreadable`` (markup that stopped the parser half-way),
    ``no_table``, ``no_row_header`` and ``missing_label``."""
    if "truncated" not in pages.columns:
        pages = pages.withColumn("truncated", is_truncated("html"))
    docs = parse_pages(pages, ["page_key", "kind", "truncated"], table_ids=sorted(set(KIND_TABLES.values())), strongs=True)
    wanted = F.create_map(*[F.lit(x) for kv in KIND_TABLES.items() for x in kv])
    table = F.get(F.filter("doc.tables", lambda t: t["table_id"] == F.element_at(wanted, F.col("kind"))), 0)
    needs_table = F.col("kind").isin(*KIND_TABLES)
    headless = F.exists(
        table["rows"],
        lambda r: F.exists(r["cells"], lambda c: c["tag"] == "td") & ~F.exists(r["cells"], lambda c: c["tag"] == "th"),
    )
    strongs = F.col("doc.strongs")
    label_missing = F.exists(
        F.array(*[F.lit(x) for x in TEAM_LABELS]),
        lambda label: ~F.exists(strongs, lambda s: s["text"].contains(label)),
    )
    checks = F.array(
        F.when(F.col("truncated"), F.lit("truncated")),
        F.when(~F.col("truncated") & F.col("doc.broken"), F.lit("unreadable")),
        F.when(needs_table & table.isNull(), F.lit("no_table")),
        F.when(needs_table & table.isNotNull() & headless, F.lit("no_row_header")),
        F.when((F.col("kind") == "team") & label_missing, F.lit("missing_label")),
    )
    return docs.select("page_key", "kind", F.explode(F.array_compact(checks)).alias("error"))


def url_season(url: Column | str = "url") -> Column:
    """First four-digit number in the URL path (scheme, host and query
    removed), as bigint; NULL when there is none."""
    url = F.col(url) if isinstance(url, str) else url
    path = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", ""), r"[?#].*$", "")
    year = F.regexp_extract(path, r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.when(year != "", year.cast("bigint"))


def column_discovery(pages: DataFrame, table_naming: dict[str, str] | None = None) -> DataFrame:
    """Every column name each table id carries across the archive, with the
    number of pages holding it and the first and last season of those pages."""
    table_naming = table_naming or TABLE_NAMING
    docs = parse_pages(pages, ["page_key", "url"], table_ids=sorted(table_naming))
    per = _per_request(docs, list(table_naming.items()), ["page_key", "url"])
    names = per.select(
        url_season("url").alias("season"),
        "table_id",
        F.explode(F.array_distinct(F.array_compact("names"))).alias("name"),
    )
    return names.groupBy("table_id", "name").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("season").alias("first_year"),
        F.max("season").alias("last_year"),
    )


# Everything the page jobs read from a page, parsed once into the archive.
PARSED_TABLES = sorted(TABLE_NAMING)
PARSED_LISTS = [("nav", "li"), ("div_players", "p")]


def parse_archive(pages: DataFrame) -> DataFrame:
    """Parse current page copies once for all page jobs: ``page_key, url,
    kind, fetched_at, truncated, doc`` with every known table, the labelled
    lines, the link lists and all anchors.  Write it partitioned by kind and
    hand it to any page job in place of the pages (see ``parse_pages``)."""
    with_flag = pages.withColumn("truncated", is_truncated("html"))
    return parse_pages(
        with_flag,
        ["page_key", "url", "kind", "fetched_at", "truncated"],
        table_ids=PARSED_TABLES,
        lists=PARSED_LISTS,
        strongs=True,
        hrefs=True,
    )
