"""The season and franchise jobs against an independent regular-expression
scan of the stored pages (complete pages only; comments and scripts removed
first).  The site's markup is regular enough for such a scan."""

from __future__ import annotations

import html as html_lib
import re
from collections import Counter

import duckdb
import pytest

from seasonkit.plans import datasets
from seasonkit.sources import archive

COMMENT = re.compile(r"<!--.*?-->", re.S)
SCRIPT = re.compile(r"<(script|style)\b.*?</\1\s*>", re.S | re.I)
ROW = re.compile(r"<tr\b([^>]*)>(.*?)</tr>", re.S)
CELL = re.compile(r"<(th|td)\b([^>]*)>(.*?)</\1>", re.S)
TAG = re.compile(r"<[^>]+>")
HREF = re.compile(r"<a\b[^>]*?\bhref=\"([^\"]*)\"")


def text(cell: str) -> str:
    return html_lib.unescape(TAG.sub("", cell)).strip()


def table(page: str, table_id: str):
    body = SCRIPT.sub("", COMMENT.sub("", page))
    m = re.search(r"<table\b[^>]*\bid=\"" + table_id + r"\"[^>]*>(.*?)</table>", body, re.S)
    if not m:
        return None, []
    inner = m.group(1)
    head = re.search(r"<thead>(.*?)</thead>", inner, re.S)
    header = None
    for attrs, row in ROW.findall(head.group(1) if head else ""):
        if "class=" not in attrs:
            header = [(a, text(c)) for tag, a, c in CELL.findall(row) if tag == "th"]
            break
    body_rows = []
    for part in re.findall(r"<tbody>(.*?)</tbody>", inner, re.S):
        for attrs, row in ROW.findall(part):
            body_rows.append((attrs, [(tag, text(c), (HREF.search(c).group(1) if HREF.search(c) else None)) for tag, _, c in CELL.findall(row)]))
    return header, body_rows


def current(root: str, table_name: str, kind: str):
    rows = duckdb.sql(
        f"SELECT page_key, url, fetched_at, html, kind FROM '{root}/{table_name}.parquet' WHERE html IS NOT NULL"
    ).fetchall()
    best = {}
    for key, url, at, page, copy_kind in rows:
        if key not in best or (at, page.encode()) > best[key][0]:
            best[key] = ((at, page.encode()), url, page, copy_kind)
    return {k: (v[1], v[2]) for k, v in best.items() if v[3] == kind}


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_season_rows_match_scan(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    expected = Counter()
    complete = set()
    for key, (url, page) in current(root, "player_pages", "season").items():
        if "</html>" not in page:
            continue  # rows of cut-off pages are not compared
        complete.add(key)
        year = int(re.search(r"/years/([0-9]+)", url).group(1))
        if not 1992 <= year < 2020:
            continue
        header, rows = table(page, "fantasy")
        if header is None:
            continue
        names = [re.search(r'data-stat="([^"]*)"', a).group(1) for a, _ in header]
        for _, cells in rows:
            th = [c for c in cells if c[0] == "th"]
            tds = [c for c in cells if c[0] == "td"]
            if not tds:
                continue
            values = {names[0]: th[0][1].replace("*", "") if th else None}
            for i, cell in enumerate(tds):
                if i + 1 < len(names):
                    values[names[i + 1]] = cell
            player, team = values.get("player"), values.get("team")
            expected[(
                year,
                values.get("ranker") or None,
                (player[1] or None) if player else None,
                (player[2] or None) if player else None,
                ((team[2] or team[1]) or None) if team else None,
                (values["rush_att"][1] or None) if "rush_att" in values else None,
            )] += 1
    pages = archive.current_pages(spark, root, ["season"], ("player_pages",))
    got_rows = datasets.player_fantasy_year(pages, 1992, 2020, keep_page_key=True).collect()
    got = Counter(
        (r.year, None if r.ranker is None else str(r.ranker), r.player, r.player_link, r.team_link, None if r.rush_att is None else str(r.rush_att))
        for r in got_rows
        if r.page_key in complete
    )
    assert got == expected


def test_franchise_rows_match_scan(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    expected = Counter()
    for _, (_, page) in current(root, "team_pages", "franchise_index").items():
        header, rows = table(page, "teams_active")
        for attrs, cells in rows:
            tds = [c for c in cells if c[0] == "td"]
            if "class=" in attrs or not tds:
                continue
            th = next(c for c in cells if c[0] == "th")
            expected[(th[1], th[2] or th[1], tds[0][1], tds[1][1])] += 1
    pages = archive.current_pages(spark, root, ["franchise_index"], ("team_pages",))
    got = Counter((r.name, r.tm_link, r["from"], r.to) for r in datasets.franchises(pages).collect())
    assert got == expected


def safe(name: str) -> str:
    s = re.sub(r"[^A-Za-z0-9_]+", "_", name.replace("%", "_pct").replace("/", "_per_"))
    s = re.sub(r"_+$", "", s)
    return "_" + s if s[:1].isdigit() else s


def text_names(header):
    seen, out = Counter(), []
    for _, t in header:
        low = t.lower()
        seen[low] += 1
        out.append(low if seen[low] == 1 else f"{low}_{seen[low]}")
    return [safe(n) for n in out]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_career_rows_match_scan(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    players = set()
    for _, (_, page) in current(root, "player_pages", "index").items():
        body = SCRIPT.sub("", COMMENT.sub("", page))
        m = re.search(r'<div\b[^>]*\bid="div_players"[^>]*>(.*?)</div>', body, re.S)
        for p in re.findall(r"<p\b[^>]*>(.*?)</p>", m.group(1) if m else "", re.S):
            a = re.search(r"<a\b([^>]*)>(.*?)</a>", p, re.S)
            if a:
                href = re.search(r'href="([^"]*)"', a.group(1))
                players.add((text(a.group(2)), href.group(1) if href else None))
    pages = current(root, "player_pages", "player")
    expected = Counter()
    for name, link in players:
        if link is None:
            continue
        key = "player_" + link.split("/")[3].removesuffix(".htm") + ".htm"
        if key not in pages or "</html>" not in pages[key][1]:
            continue
        for table_id in datasets.CAREER_TABLE_IDS:
            header, rows = table(pages[key][1], table_id)
            if header is None:
                continue
            names = text_names(header)
            for attrs, cells in rows:
                classes = re.search(r'class="([^"]*)"', attrs)
                if not classes or "full_table" not in classes.group(1).split():
                    continue
                th = next(c for c in cells if c[0] == "th")
                tds = [c for c in cells if c[0] == "td"]
                values = {names[0]: th[1].replace("*", "")}
                values.update({names[i + 1]: c[1] for i, c in enumerate(tds) if i + 1 < len(names)})
                links = {names[0] + "_link": th[2] or th[1].replace("*", "")}
                if len(tds) > 1 and len(names) > 2:
                    links[names[2] + "_link"] = tds[1][2] or tds[1][1]
                if len(tds) > 5 and len(names) > 6:
                    links[names[6] + "_link"] = tds[5][2] or tds[5][1]
                expected[(table_id, link, values.get("year"), values.get("tm"), values.get("yds_2"),
                          links.get("tm_link"), links.get("gs_link"), links.get("rshtd_link"))] += 1
    got = Counter(
        (r.table_id, r.player_link, r.year, r.tm, r.yds_2, r.tm_link, r.gs_link, r.rshtd_link)
        for r in datasets.career_tables(
            spark.createDataFrame(sorted(players, key=str), "player string, player_link string"),
            archive.current_pages(spark, root, ["player"], ("player_pages",)).filter("html like '%</html>%'"),
        ).collect()
    )
    assert got == expected and len(got) > 0
