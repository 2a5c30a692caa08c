"""Page jobs give the same rows from the parsed archive as from raw pages."""

from __future__ import annotations

import pytest

from helpers import bag
from seasonkit import publish
from seasonkit.operators.html import parse_pages
from seasonkit.plans import datasets, pages, worklists
from seasonkit.sources import archive


@pytest.fixture(scope="module")
def both(spark, odd, tmp_path_factory):
    raw = archive.latest_pages(archive.read_pages(spark, odd))
    folder = str(tmp_path_factory.mktemp("parsed"))
    parsed = publish.parsed_archive(spark, odd, folder)
    return raw, parsed


CASES = {
    "table_headers": lambda p: pages.table_headers(p, [("fantasy", "data-stat"), ("team_stats", "aria-label"), ("passing", "text")]),
    "extract_html_table": lambda p: pages.extract_html_table(p, [("stats", "data-stat", "has_td"), ("team_index", "text", "no_class")]),
    "extract_labelled": lambda p: pages.extract_labelled(p.filter("kind = 'team'"), pages.STAFF_LABELS),
    "extract_link_list": lambda p: pages.extract_link_list(p, [("div_players", "p")]),
    "extraction_errors": pages.extraction_errors,
    "column_discovery": pages.column_discovery,
    "reachable_pages": worklists.reachable_pages,
    "player_fantasy_year": lambda p: datasets.player_fantasy_year(p, 1992, 2020),
    "team_year": datasets.team_year,
    "career_tables": lambda p: datasets.career_tables(datasets.player_list(p), p),
    "franchise_seasons": lambda p: datasets.franchise_seasons(datasets.franchises(p), p),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows(both, name):
    raw, parsed = both
    assert bag(CASES[name](parsed).collect()) == bag(CASES[name](raw).collect())


def _python_stages(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("MapInArrow")


def test_one_parse_per_page_for_many_requests(spark, odd):
    raw = archive.latest_pages(archive.read_pages(spark, odd))
    assert _python_stages(pages.table_headers(raw, [("fantasy", "data-stat"), ("stats", "data-stat"), ("passing", "text")])) == 1
    assert _python_stages(pages.column_discovery(raw)) == 1
    players = datasets.player_list(raw)
    assert _python_stages(datasets.career_tables(players, raw)) == 1  # the wanted keys are stored by then


def test_parsed_archive_skips_the_python_stage(both):
    _, parsed = both
    assert _python_stages(pages.column_discovery(parsed)) == 0


def test_what_was_not_parsed_is_an_error(spark, odd, scratch_dir):
    pages.parse_archive(archive.latest_pages(archive.read_pages(spark, odd)).limit(3)).write.parquet(f"{scratch_dir}/parsed")
    parsed = spark.read.parquet(f"{scratch_dir}/parsed")
    parse_pages(parsed, ["page_key"], table_ids=["fantasy"])
    with pytest.raises(ValueError, match="table no_such_table"):
        parse_pages(parsed, ["page_key"], table_ids=["fantasy", "no_such_table"])


def test_pages_that_stop_the_parser_are_reported(spark):
    rows = [("a", "player", "<html><p>x</p><![odd[ y</html>"), ("b", "player", "<html><p>x</p></html>")]
    found = pages.extraction_errors(spark.createDataFrame(rows, "page_key string, kind string, html string")).collect()
    assert [tuple(r) for r in found] == [("a", "player", "unreadable")]
