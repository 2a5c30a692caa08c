"""CSV round trips, streaming jobs fed in several batches, and the model."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import bag
from seasonkit import jobs
from seasonkit.plans.model import holdout_error
from seasonkit.sources import csv
from seasonkit.sources.commits import commits
from seasonkit.streaming import jobs as streams
from seasonkit.streaming import upsert


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up values with separators, quotes, line breaks and spaces.
    rows = [(1, 'Jo "JJ" Doe, Jr.', "  lead and trail  ", 1.5), (2, "line\nbreak", "", None), (3, None, "Bét'Uault*+", -2.0)]
    df = spark.createDataFrame(rows, "id bigint, name string, note string, points double")
    csv.write_csv(df, f"{scratch_dir}/out")
    back = csv.read_csv(spark, f"{scratch_dir}/out", df.schema)
    expected = [(1, 'Jo "JJ" Doe, Jr.', "  lead and trail  ", 1.5), (2, "line\nbreak", None, None), (3, None, "Bét'Uault*+", -2.0)]
    assert sorted(tuple(r) for r in back.collect()) == expected
    with open(next(iter(glob.glob(f"{scratch_dir}/out/part-*.csv")))) as f:
        raw = f.read()
    assert raw.splitlines()[0] == "id,name,note,points"


def test_csv_reads_by_header_name(spark, scratch_dir):
    spark.createDataFrame([("x", 1)], "b string, a bigint").write.options(header="true").csv(f"{scratch_dir}/swapped")
    back = csv.read_csv(spark, f"{scratch_dir}/swapped", spark.createDataFrame([], "a bigint, b string, c double").schema)
    assert [tuple(r) for r in back.collect()] == [(1, "x", None)]


def test_season_csv_export_round_trip(spark, odd):
    back = jobs.csv_export_round_trip(spark, odd)
    rows = jobs.player_fantasy_year(spark, odd)
    blanked = rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in rows.dtypes])
    assert bag(back.collect()) == bag(blanked.collect())


def test_append_aligns_batches_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/appended"
    columns = ["year", "player", "rush_att"]
    csv.append_csv(spark.createDataFrame([(1992, "A", "10")], "year int, player string, rush_att string"), path, columns)
    later = spark.createDataFrame([("B", 1993, "x")], "player string, year int, targets string")  # other order, other column
    csv.append_csv(later, path, columns)
    back = csv.read_csv(spark, path, spark.createDataFrame([], "year int, player string, rush_att string").schema)
    assert sorted(tuple(r) for r in back.collect()) == [(1992, "A", "10"), (1993, "B", None)]


def test_partitioned_write_replaces_only_that_value(spark, scratch_dir):
    path = f"{scratch_dir}/by_year"
    csv.write_partitioned(spark.createDataFrame([(2000, "a"), (2001, "b")], "year int, v string"), path, ["year"])
    csv.write_partitioned(spark.createDataFrame([(2001, "c")], "year int, v string"), path, ["year"])
    back = spark.read.options(header="true").csv(path)
    assert sorted((int(r.year), r.v) for r in back.collect()) == [(2000, "a"), (2001, "c")]


def _split_files(spark, df, folder, parts, order):
    """Write ``df`` as several Parquet files in ``order`` so a file stream
    sees them as separate batches."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch_{i:03d}")
    return [f"{folder}/batch_{i:03d}" for i in range(1, parts + 1)]


def _stage_files(spark, folders, target):
    """Copy the batch folders' data into one folder, one file per batch."""
    for folder in folders:
        spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(target)


def test_stream_season_rows_equals_batch(spark, sf001, scratch_dir):
    pages = spark.read.parquet(f"{sf001}/player_pages.parquet").filter(F.col("kind") == "season")
    folders = _split_files(spark, pages, f"{scratch_dir}/parts", 4, ["fetched_at", "page_key"])
    _stage_files(spark, folders, f"{scratch_dir}/incoming")
    out = streams.stream_season_rows(spark, f"{scratch_dir}/incoming", state=f"{scratch_dir}/state")
    assert bag(out.collect()) == bag(jobs.player_fantasy_year(spark, sf001).collect())


def test_stream_feed_records_equals_batch(spark, odd, scratch_dir):
    responses = spark.read.parquet(f"{odd}/feed_responses.parquet")
    folders = _split_files(spark, responses, f"{scratch_dir}/parts", 4, [F.desc("requested_at"), "response_id"])
    _stage_files(spark, folders, f"{scratch_dir}/incoming")
    state = f"{scratch_dir}/state"
    out = streams.stream_feed_records(spark, f"{scratch_dir}/incoming", state=state)
    assert bag(out.collect()) == bag(jobs.player_fantasy_week(spark, odd).collect())
    side = spark.read.parquet(f"{state}/errors")
    assert Counter(r.reason for r in side.collect()) == Counter(r.reason for r in jobs.response_errors(spark, odd).collect())


@pytest.mark.parametrize("which", ["sf0.01"])
def test_model_beats_mean_on_held_out_seasons(spark, data_dir, which):
    scored = jobs.next_season_points_model(spark, f"{data_dir}/{which}")
    (err,) = holdout_error(scored).collect()
    assert err.rows > 0 and err.model_rmse < err.baseline_rmse


def test_publishers_write_readable_datasets(spark, sf001, scratch_dir):
    from seasonkit import publish

    rows = publish.weekly_stats(spark, sf001, f"{scratch_dir}/weekly")
    back = spark.read.options(header="true").csv(f"{scratch_dir}/weekly")
    assert back.count() == rows.count()
    years = {int(r.year) for r in back.select("year").distinct().collect()}
    assert years == {r.year for r in rows.select("year").distinct().collect()}
    publish.career_tables(spark, sf001, f"{scratch_dir}/career")
    tables = {r.table_id for r in spark.read.options(header="true").csv(f"{scratch_dir}/career").select("table_id").distinct().collect()}
    assert tables <= {"passing", "rushing_and_receiving", "defense", "scoring"} and tables
    features = publish.pages_to_rb_features(spark, sf001, f"{scratch_dir}/chain")
    assert bag(features.collect()) == bag(jobs.pages_to_rb_features(spark, sf001).collect())


def test_empty_feed_dataset_is_written(spark, scratch_dir):
    empty = spark.createDataFrame([], "year bigint, Rank string")
    csv.write_csv(empty, f"{scratch_dir}/empty")
    back = csv.read_csv(spark, f"{scratch_dir}/empty", empty.schema)
    assert back.count() == 0 and back.columns == ["year", "Rank"]


def test_html_files_and_response_files(spark, scratch_dir):
    import os

    from seasonkit.sources import archive, feeds

    os.makedirs(f"{scratch_dir}/html")
    with open(f"{scratch_dir}/html/team_abc_2019.htm", "w") as f:
        f.write("<html><body><p>made-up page</p></body></html>")
    (page,) = archive.read_html_files(spark, f"{scratch_dir}/html", kind="team").collect()
    assert page.page_key == "team_abc_2019.htm" and "made-up" in page.html
    os.makedirs(f"{scratch_dir}/responses/feed=adp/season=2019")
    with open(f"{scratch_dir}/responses/feed=adp/season=2019/body.json", "w") as f:
        f.write('{"Total": 1, "Data": [{"Rank": 1}]}')
    (resp,) = feeds.current_responses(feeds.read_response_files(spark, f"{scratch_dir}/responses")).collect()
    assert (resp.feed, resp.season, resp.total, resp.data_count) == ("adp", 2019, 1, 1)


def test_command_line_writes_results(spark, sf001, scratch_dir):
    from seasonkit.__main__ import main

    main(["franchise_seasons", "--tables", sf001, "--output", f"{scratch_dir}/franchise_seasons"])
    codes = spark.read.options(header="true").csv(f"{scratch_dir}/franchise_seasons").select("team_code").distinct().count()
    assert codes == jobs.franchise_seasons(spark, sf001).select("team_code").distinct().count()
    main(["link_parts", "--tables", sf001, "--output", f"{scratch_dir}/link_parts"])
    assert spark.read.parquet(f"{scratch_dir}/link_parts").count() == jobs.link_parts(spark, sf001).count()


def test_stream_restarts_repeat_nothing(spark, odd, scratch_dir):
    responses = spark.read.parquet(f"{odd}/feed_responses.parquet")
    folders = _split_files(spark, responses, f"{scratch_dir}/parts", 3, ["response_id"])
    _stage_files(spark, folders, f"{scratch_dir}/incoming")
    state = f"{scratch_dir}/state"
    first = bag(streams.stream_feed_records(spark, f"{scratch_dir}/incoming", state=state).collect())
    again = bag(streams.stream_feed_records(spark, f"{scratch_dir}/incoming", state=state).collect())
    assert first == again == bag(jobs.player_fantasy_week(spark, odd).collect())


def test_streamed_page_that_changes_its_kind_loses_its_rows(spark, sf001, scratch_dir):
    pages = spark.read.parquet(f"{sf001}/player_pages.parquet").filter("kind = 'season' AND html IS NOT NULL").limit(2)
    pages.coalesce(1).write.parquet(f"{scratch_dir}/incoming")
    state = f"{scratch_dir}/state"
    before = streams.stream_season_rows(spark, f"{scratch_dir}/incoming", state=state)
    assert not before.isEmpty()
    later = pages.withColumn("kind", F.lit("player")).withColumn("fetched_at", F.expr("fetched_at + interval 900 days"))
    later.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/incoming")
    assert streams.stream_season_rows(spark, f"{scratch_dir}/incoming", state=state).isEmpty()


def test_upserts_compact_and_drop_emptied_keys(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(upsert, "MAX_FOLDERS", 2)
    table, schema = f"{scratch_dir}/table", "k string, v int"
    for i, rows in enumerate([[("a", 1), ("a", 2), (None, 3)], [("a", 4)], [("b", 5)], [(None, 6)]]):
        content = spark.createDataFrame(rows, schema)
        upsert.replace_rows(spark, table, str(i), content.select("k"), content, schema)
    upsert.replace_rows(spark, table, "4", spark.createDataFrame([("a",)], "k string"), spark.createDataFrame([], schema), schema)
    assert {tuple(r) for r in upsert.read_rows(spark, table, ["k"], schema).collect()} == {("b", 5), (None, 6)}


def test_small_files_share_a_batch(spark, odd, scratch_dir):
    """Many small files that wait for the stream are taken at once, not in a batch each."""
    spark.read.parquet(f"{odd}/fantasy_seasons.parquet").limit(40).repartition(5).write.parquet(f"{scratch_dir}/in")
    teams = spark.read.parquet(f"{odd}/team_seasons.parquet")
    streams.stream_rb_features(spark, f"{scratch_dir}/in", teams, f"{scratch_dir}/state", files_per_batch=None)
    assert len(commits(spark, f"{scratch_dir}/state/features")) == 1
