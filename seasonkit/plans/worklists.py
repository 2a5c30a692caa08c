"""Work lists: which pages the jobs want, which are missing, and which the
archive reaches by following links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.functions.columns import link_part
from seasonkit.functions.links import page_key, page_path
from seasonkit.sources.archive import missing
from seasonkit.operators.html import parse_pages
from seasonkit.operators.order import with_ordinal
from seasonkit.session import materialize


def team_page_worklist(seasons: DataFrame) -> DataFrame:
    """Distinct team-season links that are pages (contain ``.htm``), numbered
    1, 2, ... in descending binary order."""
    links = seasons.select("team_link").filter(F.col("team_link").contains(".htm")).distinct()
    return with_ordinal(links, [F.col("team_link").desc()]).select("team_link", "ordinal")


def link_parts(seasons: DataFrame) -> DataFrame:
    """Path parts of each distinct (player link, team link) pair: directory
    letter and id of the player, code and season of the team."""
    pairs = seasons.select("player_link", "team_link").distinct()
    return pairs.select(
        "player_link",
        "team_link",
        link_part("player_link", 2).alias("player_letter"),
        F.regexp_replace(link_part("player_link", 3), r"\.htm$", "").alias("player_id"),
        link_part("team_link", 2).alias("team_code"),
        F.regexp_replace(link_part("team_link", 3), r"\.htm$", "").try_cast("bigint").alias("team_season"),
    )


def wanted_pages(seasons: DataFrame) -> DataFrame:
    """Team, season game-log and career game-log pages the season rows point
    to: ``kind, page_key, path``.  One pass over the season rows: each row
    offers up to three pages, then the list is made distinct."""
    team, player, year = F.col("team_link"), F.col("player_link"), F.col("year")
    is_page = player.contains(".htm")

    def wanted(kind: str, condition: Column, key: Column, path: Column) -> Column:
        return F.when(condition, F.struct(F.lit(kind).alias("kind"), key.alias("page_key"), path.alias("path")))

    offers = F.array(
        wanted("team", team.contains(".htm"), page_key("team", team), page_path("team", team)),
        wanted("gamelog", is_page & year.isNotNull(), page_key("gamelog", player, year), page_path("gamelog", player, year)),
        wanted("career_gamelog", is_page, page_key("career_gamelog", player), page_path("career_gamelog", player)),
    )
    exploded = seasons.select(F.explode(F.array_compact(offers)).alias("w"))
    return exploded.select("w.kind", "w.page_key", "w.path").distinct()


def missing_pages(seasons: DataFrame, current: DataFrame) -> DataFrame:
    """Wanted pages without a current copy in the archive (anti-join on the key),
    one row for each key; of several paths to one key the smallest counts."""
    wanted = wanted_pages(seasons).groupBy("page_key").agg(F.min(F.struct("kind", "path")).alias("w"))
    return missing(wanted, current).select("w.kind", "page_key", "w.path")


def href_target(href: Column) -> Column:
    """Archive key a link leads to: ``/teams/c/y.htm`` to ``team_c_y.htm``,
    ``/teams/c/`` to ``team_c.htm``, ``/players/X/id.htm`` to ``player_id.htm``;
    NULL for any other link."""
    team_season = F.regexp_extract(href, r"^/teams/([^/]+)/([^/]+\.htm)$", 0)
    franchise = F.regexp_extract(href, r"^/teams/([^/]+)/$", 0)
    player = F.regexp_extract(href, r"^/players/[^/]+/([^/]+)\.htm$", 0)
    return (
        F.when(team_season != "", F.regexp_replace(href, r"^/teams/([^/]+)/([^/]+\.htm)$", "team_$1_$2"))
        .when(franchise != "", F.regexp_replace(href, r"^/teams/([^/]+)/$", "team_$1.htm"))
        .when(player != "", F.regexp_replace(href, r"^/players/[^/]+/([^/]+)\.htm$", "player_$1.htm"))
    )


def reachable_pages(current: DataFrame, seed_kinds=("season", "franchise_index")) -> DataFrame:
    """Pages reached from the seed pages by following links, with the least
    depth.

    Every page is parsed once, into its key, kind and links.  The search goes
    breadth-first: a round joins the pages found last to their links and keeps
    those not reached before.  Each round stores only the pages it adds, and
    its plan reads stored tables, so it does not grow with the depth."""
    docs = parse_pages(current, ["page_key", "kind"], hrefs=True)
    targets = F.array_distinct(F.array_compact(F.transform("doc.hrefs", href_target)))
    links = materialize(docs.select("page_key", "kind", targets.alias("targets")))
    kinds = links.select("page_key", "kind")

    rounds = [materialize(kinds.filter(F.col("kind").isin(*seed_kinds)).select("page_key", F.lit(0).cast("bigint").alias("depth")))]
    while not rounds[-1].isEmpty():
        reached = reduce(DataFrame.union, rounds).select("page_key")
        found = links.join(rounds[-1], "page_key", "left_semi").select(F.explode("targets").alias("page_key")).distinct()
        new = found.join(kinds, "page_key", "left_semi").join(reached, "page_key", "left_anti")
        rounds.append(materialize(new.withColumn("depth", F.lit(len(rounds)).cast("bigint"))))
    return reduce(DataFrame.union, rounds).join(kinds, "page_key").select("page_key", "kind", "depth")
