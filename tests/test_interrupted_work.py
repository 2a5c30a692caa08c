"""Stopped merges, pages that change their kind, and files with other headers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T
from seasonkit.plans.worklists import missing_pages
from seasonkit.sources import archive
from seasonkit.sources.commits import commits, folder_exists, live, replaced_folders
from seasonkit.sources.csv import read_csv

PAGES = "page_key string, url string, kind string, fetched_at timestamp_ntz, html string"


def _page(key: str, day: int = 1, kind: str = "season", html: str = "<html></html>"):
    return (key, f"https://example.org/{key}", kind, dt.datetime(2020, 1, day), html)


def _held(spark, path):
    return {(r.page_key, r.fetched_at.day, r.html) for r in archive.read_archive(spark, path).collect()}


def test_half_written_folders_are_not_used(spark, scratch_dir):
    pages = spark.createDataFrame([_page(f"p{i}") for i in range(8)], PAGES)
    path = f"{scratch_dir}/archive"
    pages.limit(3).write.parquet(f"{path}/data/left-by-a-stopped-run")
    archive.merge_batch(spark, pages, path, "b1")
    assert archive.read_archive(spark, path).count() == 8


def test_pages_fetched_late_in_a_merged_month_arrive(spark, scratch_dir):
    path = f"{scratch_dir}/archive"
    first = [_page("a", 5), _page("b", 5)]
    archive.merge_by_month(spark, spark.createDataFrame(first, PAGES), path)
    late = [_page("c", 20), _page("a", 3, html="<html>old</html>"), _page("b", 25, html="<html>new</html>"), _page("a", 28, html=None)]
    pages = spark.createDataFrame(first + late, PAGES)
    archive.merge_by_month(spark, pages, path)
    assert _held(spark, path) == {("a", 5, "<html></html>"), ("b", 25, "<html>new</html>"), ("c", 20, "<html></html>")}
    assert sorted(_held(spark, path)) == sorted((r.page_key, r.fetched_at.day, r.html) for r in archive.latest_pages(pages).collect())


def test_a_merge_writes_only_what_changed(spark, scratch_dir):
    path = f"{scratch_dir}/archive"
    pages = spark.createDataFrame([_page(f"p{i}") for i in range(8)], PAGES)
    archive.merge_by_month(spark, pages, path)
    archive.merge_by_month(spark, pages, path)  # nothing new: no further commit
    assert len(commits(spark, path)) == 1
    archive.merge_batch(spark, pages.union(spark.createDataFrame([_page("p3", 9)], PAGES)), path, "again")
    last = commits(spark, path)[-1]
    assert [r.page_key for r in spark.read.parquet(f"{path}/data/{last.folder}").collect()] == ["p3"]


def test_equal_fetch_times_are_settled_by_the_body(spark, scratch_dir):
    path = f"{scratch_dir}/archive"
    for html in ("<html>b</html>", "<html>c</html>", "<html>a</html>"):
        archive.merge_batch(spark, spark.createDataFrame([_page("p", html=html)], PAGES), path, html[6])
    assert _held(spark, path) == {("p", 1, "<html>c</html>")}


def test_compaction_keeps_current_copies_only(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archive, "MAX_FOLDERS", 2)
    path = f"{scratch_dir}/archive"
    rows = [(key, url, kind, at.replace(month=day), html) for day in (1, 2, 3) for key, url, kind, at, html in [_page("a", day), _page(f"b{day}", day)]]
    merged = archive.merge_by_month(spark, spark.createDataFrame(rows, PAGES), path)
    assert {r.page_key for r in merged.collect()} == {"a", "b1", "b2", "b3"}
    (only,) = live(commits(spark, path))
    assert spark.read.parquet(f"{path}/data/{only.folder}").count() == 4
    assert len(replaced_folders(spark, path)) == 3


def test_failed_read_is_not_an_empty_table(spark, scratch_dir):
    with open(f"{scratch_dir}/part-0.parquet", "wb") as file:
        file.write(b"not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        folder_exists(spark, scratch_dir)
    assert not folder_exists(spark, f"{scratch_dir}/absent")


def test_current_copy_is_chosen_before_its_kind(spark, scratch_dir):
    rows = [_page("a"), _page("a", 2, "player", "<html>new</html>"), _page("b"), _page("c"), _page("c", kind="player", html="<html>z</html>")]
    pages = spark.createDataFrame(rows, PAGES)
    pages.write.parquet(f"{scratch_dir}/player_pages.parquet")
    found = archive.current_pages(spark, scratch_dir, ["season"], ("player_pages",))
    assert {(r.page_key, r.kind) for r in found.collect()} == {("b", "season")}
    wanted = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("c", 3), ("x", 4)], "page_key string, n int")
    linked = archive.linked_pages(pages, wanted).collect()
    assert sorted((r.page_key, r.kind, r.n) for r in linked) == [("a", "player", 1), ("a", "player", 2), ("c", "player", 3)]


def test_bodies_do_not_move_to_choose_a_copy(spark):
    rows = [_page("a"), _page("a", 2), _page("b")]
    plan = archive.latest_pages(spark.createDataFrame(rows, PAGES))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_missing_pages_has_one_row_for_each_key(spark):
    seasons = spark.createDataFrame(
        [("/players/A/Q.htm", "2TM", 2000), ("/players/B/Q.htm", "2TM", 2000)], "player_link string, team_link string, year long"
    )
    keys = [r.page_key for r in missing_pages(seasons, spark.createDataFrame([], PAGES)).collect()]
    assert len(keys) == len(set(keys)) and "player_gamelog_Q.htm" in keys


def test_csv_files_are_aligned_by_header(spark, scratch_dir):
    for name, text in (("1.csv", "a,b\n1,x\n"), ("2.csv", "b,a\ny,2\n"), ("3.csv", "a\n3\n")):
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write(text)
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    assert {tuple(r) for r in read_csv(spark, scratch_dir, schema).collect()} == {(1, "x"), (2, "y"), (3, None)}
