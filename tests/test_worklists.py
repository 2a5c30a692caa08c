"""Work lists, link parts and link following against plain Python."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from seasonkit import jobs
from seasonkit.operators.html import parse_html
from seasonkit.sources import archive


def _season_links(root, column):
    return [r[0] for r in duckdb.sql(f"SELECT {column} FROM '{root}/fantasy_seasons.parquet'").fetchall()]


def test_gamelog_shards_match_array_split(spark, sf001):
    links = sorted({x for x in _season_links(sf001, "player_link") if x is not None}, key=lambda s: s.encode())
    expected = {}
    for shard, part in enumerate(np.array_split(np.array(links, dtype=object), 3)):
        for link in part:
            expected[link] = (shard, ".htm" in link)
    got = {r.player_link: (r.shard, r.page_link) for r in jobs.gamelog_shards(spark, sf001).collect()}
    assert got == expected


def test_team_worklist_descending(spark, odd):
    links = sorted({x for x in _season_links(odd, "team_link") if x is not None and ".htm" in x}, key=lambda s: s.encode(), reverse=True)
    got = sorted((r.ordinal, r.team_link) for r in jobs.team_page_worklist(spark, odd).collect())
    assert got == list(enumerate(links, start=1))


def test_link_parts(spark, odd):
    pairs = set(duckdb.sql(f"SELECT player_link, team_link FROM '{odd}/fantasy_seasons.parquet'").fetchall())

    def piece(link, i):
        parts = link.split("/")
        return parts[i] if i < len(parts) else None

    def season(link):
        p = piece(link, 3)
        p = p[:-4] if p is not None and p.endswith(".htm") else p
        return int(p) if p is not None and p.isdigit() else None

    expected = {
        (p, t, piece(p, 2), (piece(p, 3) or "").removesuffix(".htm") if piece(p, 3) is not None else None, piece(t, 2), season(t))
        for p, t in pairs
    }
    got = {tuple(r) for r in jobs.link_parts(spark, odd).collect()}
    assert got == expected


def _current_pages(root):
    rows = duckdb.sql(
        f"SELECT page_key, url, kind, fetched_at, html FROM '{root}/player_pages.parquet' "
        f"UNION ALL SELECT page_key, url, kind, fetched_at, html FROM '{root}/team_pages.parquet'"
    ).fetchall()
    best = {}
    for row in rows:
        if row[4] is None:
            continue
        order = (row[3], row[4].encode())
        if row[0] not in best or order > best[row[0]][0]:
            best[row[0]] = (order, row)
    return {k: v[1] for k, v in best.items()}


def test_latest_pages_match_plain_python(spark, odd):
    expected = Counter(_current_pages(odd).values())
    got = Counter(tuple(r) for r in jobs.latest_pages(spark, odd).collect())
    assert got == expected


def test_reachable_pages_breadth_first(spark, sf001):
    current = _current_pages(sf001)

    def target(href):
        parts = href.split("/")
        if len(parts) == 4 and parts[1] == "teams" and parts[3].endswith(".htm") and parts[2] and parts[3] != ".htm":
            return f"team_{parts[2]}_{parts[3]}"
        if len(parts) == 4 and parts[1] == "teams" and parts[2] and parts[3] == "":
            return f"team_{parts[2]}.htm"
        if len(parts) == 4 and parts[1] == "players" and parts[2] and parts[3].endswith(".htm") and parts[3] != ".htm":
            return f"player_{parts[3]}"
        return None

    links = {k: {target(h) for h in parse_html(row[4], hrefs=True)["hrefs"]} - {None} for k, row in current.items()}
    depth = {k: 0 for k, row in current.items() if row[2] in ("season", "franchise_index")}
    frontier, level = set(depth), 0
    while frontier:
        level += 1
        frontier = {d for k in frontier for d in links[k] if d in current and d not in depth}
        depth.update({d: level for d in frontier})
    got = {r.page_key: r.depth for r in jobs.reachable_pages(spark, sf001).collect()}
    assert got == depth


def test_missing_pages(spark, sf001):
    current = set(_current_pages(sf001))
    seasons = jobs.player_fantasy_year(spark, sf001).select("year", "player_link", "team_link").collect()
    wanted = set()
    for r in seasons:
        if r.team_link and ".htm" in r.team_link:
            _, _, code, year = r.team_link.split("/")
            wanted.add(("team", f"team_{code}_{year}", r.team_link))
        if r.player_link and ".htm" in r.player_link:
            _, _, letter, name = r.player_link.split("/")
            pid = name.removesuffix(".htm")
            wanted.add(("gamelog", f"players{letter}{pid}{r.year}.html", f"/players/{letter}/{pid}/gamelog/{r.year}/"))
            wanted.add(("career_gamelog", f"player_gamelog_{pid}.htm", r.player_link + "/gamelog"))
    expected = {w for w in wanted if w[1] not in current}
    got = {tuple(r) for r in jobs.missing_pages(spark, sf001).collect()}
    assert got == expected


def test_archive_merge_equals_current_copies_and_reruns_change_nothing(spark, odd, scratch_dir):
    path = f"{scratch_dir}/archive"
    merged = jobs.page_archive_merge(spark, odd, path)
    expected = Counter(_current_pages(odd).values())
    assert Counter(tuple(r) for r in merged.collect()) == expected
    # merging everything again, or any month again, leaves the archive as it was
    archive.merge_batch(spark, archive.read_pages(spark, odd), path, "again")
    assert Counter(tuple(r) for r in archive.read_archive(spark, path).collect()) == expected
    assert jobs.page_archive_merge(spark, odd, path).count() == len(expected)


def test_page_urls_and_keys(spark):
    from pyspark.sql import functions as F

    from seasonkit.functions.links import page_key, page_path, page_url

    df = spark.createDataFrame([("/players/D/DoeJ00.htm", "/teams/abc/2019.htm", 2019)], "player string, team string, year bigint")
    r = df.select(
        page_path("season", year="year").alias("a"), page_key("season", year="year").alias("b"),
        page_key("team", "team").alias("c"), page_path("career_gamelog", "player").alias("d"),
        page_key("career_gamelog", "player").alias("e"), page_path("gamelog", "player", "year").alias("f"),
        page_key("gamelog", "player", "year").alias("g"), page_path("index", F.lit("A")).alias("h"),
        page_url("season", "https://site.example/", year="year").alias("i"),
    ).first()
    assert tuple(r) == (
        "/years/2019/fantasy.htm", "2019_fantasy.htm", "team_abc_2019.htm", "/players/D/DoeJ00.htm/gamelog",
        "player_gamelog_DoeJ00.htm", "/players/D/DoeJ00/gamelog/2019/", "playersDDoeJ002019.html", "/players/A",
        "https://site.example/years/2019/fantasy.htm",
    )


@pytest.mark.parametrize("name", ["link_parts", "team_page_worklist", "gamelog_shards"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_work_lists_match_sql_statement(spark, data_dir, name, which):
    from pathlib import Path

    from helpers import bag, duckdb_rows
    from seasonkit.plans import worklists

    root = f"{data_dir}/{which}"
    sql = (Path(worklists.__file__).parent / f"{name}.sql").read_text()
    assert bag(getattr(jobs, name)(spark, root).collect()) == bag(duckdb_rows(sql, root, ["fantasy_seasons"]))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_latest_pages_match_sql_statement(spark, data_dir, which):
    from pathlib import Path

    from helpers import bag, duckdb_rows

    root = f"{data_dir}/{which}"
    sql = (Path(archive.__file__).parent / "latest_pages.sql").read_text()
    assert bag(jobs.latest_pages(spark, root).collect()) == bag(duckdb_rows(sql, root, ["player_pages", "team_pages"]))
