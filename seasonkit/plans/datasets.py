"""Dataset jobs: stored pages to typed season, team, game-log, career and
franchise tables.

Jobs that read pages of a kind take current copies.  Jobs that follow links take
all stored copies and look their pages up by key, so only wanted pages are read,
whatever their kind.  Each page is parsed once and its rows are shaped with
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.functions.columns import (
    decimal_only,
    digits_only,
    link_part,
    safe_name,
    strip_marker,
    strip_text,
    typed,
)
from seasonkit.operators.html import parse_pages
from seasonkit.operators.order import contiguous_shard, with_ordinal
from seasonkit.operators.tables import first_table, header_names, row_filter
from seasonkit.sources.archive import linked_pages

# -- column lists ------------------------------------------------------------

# Season fantasy table: output column and its type ("string" keeps text).
SEASON_TYPES = {
    "year": "bigint", "ranker": "bigint", "player": "string", "team": "string",
    "fantasy_pos": "string", "age": "bigint", "g": "bigint", "gs": "bigint",
    "pass_cmp": "bigint", "pass_att": "bigint", "pass_yds": "bigint", "pass_td": "bigint",
    "pass_int": "bigint", "rush_att": "bigint", "rush_yds": "bigint",
    "rush_yds_per_att": "double", "rush_td": "bigint", "targets": "bigint", "rec": "bigint",
    "rec_yds": "bigint", "rec_yds_per_rec": "double", "rec_td": "bigint", "fumbles": "bigint",
    "fumbles_lost": "bigint", "all_td": "bigint", "fantasy_points": "double",
    "fantasy_points_ppr": "double", "fantasy_rank_pos": "bigint", "vbd": "bigint",
    "fantasy_rank_overall": "bigint", "player_link": "string", "team_link": "string",
}
SEASON_COLUMNS = list(SEASON_TYPES)

CAREER_GAMELOG_COLUMNS = [
    "player_link", "ranker", "year_id", "game_date", "game_num", "week_num", "age", "team",
    "game_location", "opp", "game_result", "gs", "rush_att", "rush_yds", "rush_yds_per_att",
    "rush_td", "targets", "rec", "rec_yds", "rec_yds_per_rec", "rec_td", "catch_pct", "fumbles",
    "offense", "off_pct", "team_link", "opp_link", "game_result_link",
]
SEASON_GAMELOG_COLUMNS = [
    "year", "player_link", "ranker", "game_date", "game_num", "age", "team", "game_location",
    "opp", "game_result", "gs", "rush_att", "rush_yds", "rush_yds_per_att", "rush_td", "targets",
    "rec", "rec_yds", "rec_yds_per_rec", "rec_td", "catch_pct", "fumbles", "offense", "off_pct",
    "team_link",
]
CAREER_TABLE_IDS = ["passing", "rushing_and_receiving", "defense", "scoring"]
CAREER_COLUMNS = [
    "table_id", "player", "player_link", "year", "age", "tm", "pos", "no", "g", "gs", "qbrec",
    "cmp", "att", "cmp_pct", "yds", "td", "int", "y_per_a", "rate", "av", "tgt", "rec", "yds_2",
    "y_per_r", "td_2", "ctch_pct", "touch", "fmb", "year_link", "tm_link", "gs_link", "pd", "ff",
    "fr", "sk", "comb", "rshtd", "rectd", "pr_td", "kr_td", "alltd", "_2pm", "pts", "pts_per_g",
    "rshtd_link",
]
PASSING_COLUMNS = [
    "player", "player_link", "year", "age", "tm", "pos", "no", "g", "gs", "qbrec", "cmp", "att",
    "cmp_pct", "yds", "td", "int", "y_per_a", "rate", "av", "tm_link",
]
FRANCHISE_COLUMNS = [
    "name", "tm_link", "from", "to", "w", "l", "t", "w_l_pct", "av", "passer", "rusher",
    "receiver", "coaching", "yrs_plyf", "chmp", "sbwl", "conf", "div",
]
FRANCHISE_SEASON_COLUMNS = [
    "team_code", "year", "year_link", "lg", "tm", "w", "l", "t", "div_finish", "playoffs", "pf",
    "pa", "pd", "coaches", "av", "passer", "rusher", "receiver", "offpts", "offyds", "defpts",
    "defyds", "t_per_g", "mov", "sos", "srs",
]
# Typed team table: the heading facts, then the stats table's Team and
# Opponent rows (opponent columns prefixed ``opp_``).
TEAM_STAT_TYPES = {
    "yds": "bigint", "rushing_att": "bigint", "rushing_yds": "bigint",
    "first_downs_by_rushing": "bigint", "passes_completed": "bigint", "passing_yds": "bigint",
    "first_downs_by_passing": "bigint", "_1st_downs": "bigint",
    "yards_per_offensive_play": "double", "yds_per_rushing_att": "double",
    "points": "bigint", "offensive_plays": "bigint", "turnovers": "bigint", "fumbles_lost": "bigint",
    "passes_attempted": "bigint", "passing_td": "bigint", "passes_intercepted": "bigint",
    "net_yds_per_pass_att": "double", "rushing_td": "bigint", "penalties": "bigint", "penalty_yds": "bigint",
    "first_downs_by_penalty": "bigint", "drives": "bigint", "score_pct": "double", "turnover_pct": "double",
}
TEAM_COLUMNS = [
    "team_link", "wins", "losses", "ties", "coach_name", "coach_link", "def_coach_name",
    "def_coach_link", "off_coach_name", "off_coach_link", "points_for", "points_for_rank",
    "points_against", "points_against_rank", "points_per_game", "points_against_per_game",
    *TEAM_STAT_TYPES, *["opp_" + c for c in TEAM_STAT_TYPES],
]

# -- shared row helpers ------------------------------------------------------


def _rows(docs: DataFrame, table_id: str, naming: str, keep: list[str], rename: bool = False) -> DataFrame:
    """Body rows of one table: ``keep`` columns, ``names`` (header names),
    ``row_index``, ``has_class``, ``classes``, ``th`` and ``tds``."""
    return _rows_of_tables(docs, [table_id], naming, keep, rename)


def _rows_of_tables(docs: DataFrame, table_ids: list[str], naming: str, keep: list[str], rename: bool = False) -> DataFrame:
    """Body rows of several tables of each page at once (a ``table_id``
    column tells them apart), from one pass over the parsed pages."""
    per_table = []
    for table_id in table_ids:
        t = first_table(docs, table_id)
        names = header_names(t["header"], naming)
        if rename:
            names = F.transform(names, safe_name)
        per_table.append(F.struct(F.lit(table_id).alias("table_id"), names.alias("names"), t["rows"].alias("rows")))
    tables = docs.select(*keep, F.explode(F.array(*per_table)).alias("t")).filter(F.col("t.rows").isNotNull())
    exploded = tables.select(*keep, F.col("t.table_id").alias("table_id"), F.col("t.names").alias("names"), F.explode("t.rows").alias("row"))
    return exploded.select(
        *keep,
        "table_id",
        "names",
        F.col("row.row_index").alias("row_index"),
        F.col("row.has_class").alias("has_class"),
        F.col("row.classes").alias("classes"),
        F.get(F.filter("row.cells", lambda c: c["tag"] == "th"), 0).alias("th"),
        F.filter("row.cells", lambda c: c["tag"] == "td").alias("tds"),
    )


def _by_name(name: str) -> Column:
    """The row's text under the first header cell called ``name``, NULL when the
    page lacks the column or the row is shorter.  Position 1 is the row header
    (without ``*``), position ``i`` the data cell ``i - 2``."""
    position = F.array_position("names", F.lit(name))
    cell = F.get(F.col("tds"), (position - 2).cast("int"))
    return F.when(position == 1, strip_marker(F.col("th.text"))).when(position > 1, cell["text"])


def _td_link(index: int, fallback: str | None = None) -> Column:
    """First href of data cell ``index``, else its text (or ``fallback``);
    NULL when the row is shorter (``fallback`` applies then too)."""
    cell = F.get(F.col("tds"), index)
    if fallback is not None:
        return F.coalesce(cell["href"], F.lit(fallback))
    return F.coalesce(cell["href"], cell["text"])


def _link_id(link: Column) -> Column:
    """``DoeJ00`` from ``/players/D/DoeJ00.htm``."""
    return F.regexp_replace(link_part(link, 3), r"\.htm$", "")


# -- season job ----------------------------------------------------------------


def url_path(url: Column | str = "url") -> Column:
    """Site-relative path of an absolute URL (``/teams/abc/2019.htm``)."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", ""), r"[?#].*$", "")


def season_year(url: Column | str = "url") -> Column:
    """Season of a season page: the number after ``/years/`` in its URL."""
    url = F.col(url) if isinstance(url, str) else url
    y = F.regexp_extract(url, r"/years/([0-9]+)", 1)
    return F.when(y != "", y.cast("bigint"))


def player_fantasy_year(pages: DataFrame, start: int = 1992, end: int = 1993, keep_page_key: bool = False) -> DataFrame:
    """Player seasons from the fantasy table of each season page, for seasons
    in ``[start, end)``.

    Columns are matched to the header by name (a season lacking a column
    gives NULL); the row header loses ``*``; the player text keeps its markers;
    ``team_link`` falls back to the cell text (``2TM``) when there is no link.
    """
    seasons = pages.filter(F.col("kind") == "season").withColumn("year", season_year("url"))
    seasons = seasons.filter((F.col("year") >= start) & (F.col("year") < end))
    context = ["page_key", "year"] if keep_page_key else ["year"]
    docs = parse_pages(seasons, context, table_ids=["fantasy"])
    rows = _rows(docs, "fantasy", "data-stat", context).filter(row_filter("has_td"))
    player_pos = F.array_position("names", F.lit("player"))
    team_pos = F.array_position("names", F.lit("team"))
    player_cell = F.get(F.col("tds"), (player_pos - 2).cast("int"))
    team_cell = F.get(F.col("tds"), (team_pos - 2).cast("int"))
    out = []
    for name, dtype in SEASON_TYPES.items():
        if name == "year":
            out.append(F.col("year"))
        elif name == "player_link":
            out.append(typed(F.when(player_pos > 1, player_cell["href"]), "string").alias(name))
        elif name == "team_link":
            out.append(typed(F.when(team_pos > 1, F.coalesce(team_cell["href"], team_cell["text"])), "string").alias(name))
        elif name == "player":
            out.append(typed(_by_name(name), "string").alias(name))
        else:
            out.append(typed(_by_name(name), dtype).alias(name))
    if keep_page_key:
        out.append(F.col("page_key"))
    return rows.select(*out)


# -- team job ----------------------------------------------------------------


def _record(text: Column) -> tuple[Column, Column, Column]:
    """Wins, losses and ties from ``W-L[-T], ...``; ties default to 0."""
    parts = F.split(F.substring_index(text, ",", 1), "-")

    def piece(i: int) -> Column:
        return typed(F.get(parts, i), "bigint")

    return piece(0), piece(1), F.coalesce(piece(2), F.when(text.isNotNull(), F.lit(0).cast("bigint")))


def _points(text: Column) -> tuple[Column, Column, Column]:
    """Total, per game and rank from ``384 (24.0/g) 25th of 32``."""
    parts = F.split(strip_text(text), r"(?U)\s+")
    total = typed(F.get(parts, 0), "bigint")
    per_game = typed(decimal_only(F.get(parts, 1)), "double")
    rank = typed(digits_only(F.get(parts, 2)), "bigint")
    return total, per_game, rank


def team_year(pages: DataFrame) -> DataFrame:
    """Typed team seasons from team pages: record, staff, points lines and the
    team and opponent rows of the ``team_stats`` table (``aria-label`` names;
    a repeated name takes its last column)."""
    teams = pages.filter(F.col("kind") == "team").withColumn("team_link", url_path("url"))
    docs = parse_pages(teams, ["team_link"], table_ids=["team_stats"], strongs=True)

    def fact(label: str) -> Column:
        return F.get(F.filter("doc.strongs", lambda s: s["text"].contains(label)), 0)

    record, coach, pf, pa_, off, dfc = (
        fact("Record:"), fact("Coach:"), fact("Points For:"), fact("Points Against:"),
        fact("Offensive Coordinator:"), fact("Defensive Coordinator:"),
    )
    t = first_table(docs, "team_stats")
    names = header_names(t["header"], "aria-label")
    row0 = F.get(F.filter(t["rows"], lambda r: r["row_index"] == 0), 0)
    row1 = F.get(F.filter(t["rows"], lambda r: r["row_index"] == 1), 0)
    staged = docs.select(
        "team_link",
        record["after_text"].alias("_record"),
        coach.alias("_coach"),
        pf["after_text"].alias("_pf"),
        pa_["after_text"].alias("_pa"),
        off.alias("_off"),
        dfc.alias("_def"),
        names.alias("names"),
        row0.alias("_row0"),
        row1.alias("_row1"),
    )

    def stat(row: str, name: str) -> Column:
        # Column 0 names the row; data cell i sits under header position i + 1.
        names_col = F.col("names")
        rev = F.array_position(F.reverse(names_col), F.lit(name))
        pos = F.when(rev > 0, F.size(names_col) - rev + 1).otherwise(F.lit(0))
        tds = F.filter(F.col(row)["cells"], lambda c: c["tag"] == "td")
        return F.when(pos > 1, F.get(tds, (pos - 2).cast("int"))["text"])

    wins, losses, ties = _record(F.col("_record"))
    points_for, points_per_game, points_for_rank = _points(F.col("_pf"))
    points_against, points_against_per_game, points_against_rank = _points(F.col("_pa"))
    out = [
        F.col("team_link"),
        wins.alias("wins"),
        losses.alias("losses"),
        ties.alias("ties"),
        F.col("_coach.next_text").alias("coach_name"),
        F.col("_coach.next_href").alias("coach_link"),
        F.col("_def.next_text").alias("def_coach_name"),
        F.col("_def.next_href").alias("def_coach_link"),
        F.col("_off.next_text").alias("off_coach_name"),
        F.col("_off.next_href").alias("off_coach_link"),
        points_for.alias("points_for"),
        points_for_rank.alias("points_for_rank"),
        points_against.alias("points_against"),
        points_against_rank.alias("points_against_rank"),
        points_per_game.alias("points_per_game"),
        points_against_per_game.alias("points_against_per_game"),
    ]
    out += [typed(stat("_row0", n), d).alias(n) for n, d in TEAM_STAT_TYPES.items()]
    out += [typed(stat("_row1", n), d).alias("opp_" + n) for n, d in TEAM_STAT_TYPES.items()]
    return staged.select(*out)


# -- work lists ----------------------------------------------------------------


def gamelog_shards(links: DataFrame, column: str = "player_link", shards: int = 3) -> DataFrame:
    """Distinct links in ascending binary order (a NULL link first), cut into
    ``shards`` contiguous runs (larger runs first); ``page_link`` tells whether
    the link is a page.  Shards are assigned before that test, so links that
    are not pages still take a place."""
    distinct = links.select(column).distinct()
    numbered = with_ordinal(distinct, [F.col(column).asc()])
    return numbered.select(
        column,
        contiguous_shard(F.col("ordinal") - 1, F.col("_total"), shards).alias("shard"),
        F.col(column).contains(".htm").alias("page_link"),
    )


# -- game-log jobs -------------------------------------------------------------


def player_gamelog(seasons: DataFrame, pages: DataFrame, shard: int = 0, shards: int = 3) -> DataFrame:
    """Career game logs of the players in one shard of the season table's
    player links; all values are text (blank is '')."""
    links = gamelog_shards(seasons, "player_link", shards)
    return _career_gamelogs(links.filter((F.col("shard") == shard) & F.col("page_link")), pages)


def _career_gamelogs(links: DataFrame, pages: DataFrame) -> DataFrame:
    wanted = links.select(
        "player_link", F.concat(F.lit("player_gamelog_"), _link_id(F.col("player_link")), F.lit(".htm")).alias("page_key")
    )
    return _gamelog_rows(linked_pages(pages, wanted), ["player_link"], CAREER_GAMELOG_COLUMNS, {"team_link": 5, "opp_link": 7, "game_result_link": 8})


def _gamelog_rows(joined: DataFrame, keep: list[str], columns: list[str], links: dict[str, int]) -> DataFrame:
    docs = parse_pages(joined, keep, table_ids=["stats"])
    rows = _rows(docs, "stats", "data-stat", keep).filter(row_filter("has_td"))
    out = []
    for name in columns:
        if name in keep:
            out.append(F.col(name))
        elif name in links:
            out.append(_td_link(links[name]).alias(name))
        else:
            out.append(_by_name(name).alias(name))
    return rows.select(*out)


def player_gamelog_all(seasons: DataFrame, pages: DataFrame, shards: int = 3) -> DataFrame:
    """All shards of the career game logs in one dataset, columns by name in
    ascending order.

    Every distinct link falls in exactly one shard, so the union of the
    shards is the extraction over all page links: it is computed once, with
    no shard numbering, instead of three times.
    """
    links = seasons.select("player_link").distinct().filter(F.col("player_link").contains(".htm"))
    out = _career_gamelogs(links, pages)
    return out.select(*sorted(out.columns))


def weekly_stats(seasons: DataFrame, pages: DataFrame) -> DataFrame:
    """Game logs of every player season from the season game-log pages."""
    wanted = (
        seasons.filter(F.col("player_link").isNotNull() & F.col("year").isNotNull())
        .select("year", "player_link")
        .distinct()
        .withColumn(
            "page_key",
            F.concat(
                F.lit("players"), link_part(F.col("player_link"), 2), _link_id(F.col("player_link")),
                F.col("year").cast("string"), F.lit(".html"),
            ),
        )
    )
    return _gamelog_rows(linked_pages(pages, wanted), ["year", "player_link"], SEASON_GAMELOG_COLUMNS, {"team_link": 3})


# -- player directory and career tables ---------------------------------------


def player_list(pages: DataFrame) -> DataFrame:
    """Player name and link of every ``p`` in ``div#div_players`` of the index pages."""
    index = pages.filter(F.col("kind") == "index")
    docs = parse_pages(index, ["page_key"], lists=[("div_players", "p")])
    items = docs.select(F.explode("doc.items").alias("it")).filter(F.col("it.container") == "div_players")
    return items.select(F.col("it.text").alias("player"), F.col("it.href").alias("player_link"))


def _player_pages(players: DataFrame, pages: DataFrame) -> DataFrame:
    # A player listed on several index pages is read once.
    wanted = players.select("player", "player_link").distinct().select(
        "player", "player_link", F.concat(F.lit("player_"), _link_id(F.col("player_link")), F.lit(".htm")).alias("page_key")
    )
    return linked_pages(pages, wanted)


def career_tables(players: DataFrame, pages: DataFrame) -> DataFrame:
    """Full-season rows of the four career tables of each listed player's
    page, from a single parse of the page; text header names made safe."""
    docs = parse_pages(_player_pages(players, pages), ["player", "player_link"], table_ids=CAREER_TABLE_IDS)
    rows = _rows_of_tables(docs, CAREER_TABLE_IDS, "text", ["player", "player_link"], rename=True)
    rows = rows.filter(row_filter("full_table"))
    names = F.col("names")
    link_sources = [
        (F.concat(F.get(names, 0), F.lit("_link")), F.coalesce(F.col("th.href"), strip_marker(F.col("th.text")))),
        (F.concat(F.get(names, 2), F.lit("_link")), _td_link(1)),
        (F.concat(F.get(names, 6), F.lit("_link")), _td_link(5)),
    ]
    out = []
    for name in CAREER_COLUMNS:
        if name in ("table_id", "player", "player_link"):
            out.append(F.col(name))
        elif name.endswith("_link"):
            expr = None
            for link_name, value in link_sources:
                expr = (F.when(link_name == name, value) if expr is None else expr.when(link_name == name, value))
            out.append(expr.alias(name))
        else:
            out.append(_by_name(name).alias(name))
    return rows.select(*out)


def passing_seasons(players: DataFrame, pages: DataFrame) -> DataFrame:
    """Full-season passing rows of each listed player, digits-only year and
    the team link (``'none'`` when the team cell has no link)."""
    docs = parse_pages(_player_pages(players, pages), ["player", "player_link"], table_ids=["passing"])
    rows = _rows(docs, "passing", "text", ["player", "player_link"], rename=True).filter(row_filter("full_table"))
    out = []
    for name in PASSING_COLUMNS:
        if name in ("player", "player_link"):
            out.append(F.col(name))
        elif name == "year":
            out.append(digits_only(F.col("th.text")).alias(name))
        elif name == "tm_link":
            out.append(_td_link(1, fallback="none").alias(name))
        else:
            out.append(_by_name(name).alias(name))
    return rows.select(*out)


# -- franchises ----------------------------------------------------------------


def franchises(pages: DataFrame) -> DataFrame:
    """Active franchises from the franchise index (rows without a class)."""
    index = pages.filter(F.col("kind") == "franchise_index")
    docs = parse_pages(index, ["page_key"], table_ids=["teams_active"])
    rows = _rows(docs, "teams_active", "text", [], rename=True).filter(row_filter("no_class"))
    out = []
    for name in FRANCHISE_COLUMNS:
        if name == "name":
            out.append(F.col("th.text").alias(name))
        elif name == "tm_link":
            out.append(F.coalesce(F.col("th.href"), F.col("th.text")).alias(name))
        else:
            out.append(_by_name(name).alias(name))
    return rows.select(*out)


def franchise_seasons(franchise_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Every season row of each franchise's history page."""
    wanted = franchise_rows.select(link_part(F.col("tm_link"), 2).alias("team_code")).filter(
        F.col("team_code").isNotNull() & (F.col("team_code") != "")
    ).distinct().withColumn("page_key", F.concat(F.lit("team_"), F.col("team_code"), F.lit(".htm")))
    docs = parse_pages(linked_pages(pages, wanted), ["team_code"], table_ids=["team_index"])
    rows = _rows(docs, "team_index", "text", ["team_code"], rename=True).filter(row_filter("no_class"))
    out = []
    for name in FRANCHISE_SEASON_COLUMNS:
        if name == "team_code":
            out.append(F.col(name))
        elif name == "year":
            out.append(F.col("th.text").alias(name))
        elif name == "year_link":
            out.append(F.col("th.href").alias(name))
        else:
            out.append(_by_name(name).alias(name))
    return rows.select(*out)
