"""Feed validation and flattening: hand-made responses, and a plain-Python
flattening of every stored response compared with the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import subprocess
import sys
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from seasonkit import jobs
from seasonkit.plans import feeds as feed_plans
from seasonkit.sources import feeds

SCHEMA = "response_id bigint, feed string, season bigint, page bigint, requested_at timestamp_ntz, status int, body string"
T0 = dt.datetime(2020, 1, 1)


def responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_envelopes_and_reasons(spark):
    rows = [
        (1, "team_year", 2017, 1, T0, 200, '{"Total":0,"Data":[]}'),
        (2, "team_year", 2018, 1, T0, 200, '{"Total":1,"Data":[{"Id":1,"Team":{"Code":"ABC"}}]}'),
        (3, "team_year", 2019, 1, T0, 200, '{"Total":9,"Data":[{"Id":2,"Points":1.5}]}'),
        (4, "team_year", 2020, 1, T0, 200, '{"Total":1,"Data":[{"Id":3}]}'),
        (5, "team_year", 2016, 1, T0, 502, "<html>Bad gateway</html>"),
        (6, "team_year", 2016, 1, T0, 0, None),
        (7, "team_year", 2016, 1, T0, 200, '{"Total": 3, "Data": [{"Id"'),
        (8, "team_year", 2016, 1, T0, 200, '{"Total": "3", "Data": []}'),
        (9, "team_year", 2016, 1, T0, 200, "[1, 2]"),
    ]
    df = responses(spark, rows)
    reasons = {r.response_id: r.reason for r in feeds.response_errors(df).collect()}
    assert reasons == {5: "http_error", 6: "no_body", 7: "not_json", 8: "bad_envelope", 9: "bad_envelope"}
    current = feeds.current_responses(df, with_body=True)
    assert {(r.season, r.total, r.data_count) for r in current.collect()} == {(2017, 0, 0), (2018, 1, 1), (2019, 9, 1), (2020, 1, 1)}
    out = feed_plans.feed_rows(current, "team_year", 1992, 2020, ["Id", "Team_Code", "Points"]).collect()
    assert sorted(tuple(r) for r in out) == [(2018, "1", "ABC", None), (2019, "2", None, "1.5")]


def test_latest_usable_response_wins(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        (1, "adp", 2019, 1, T0, 200, '{"Total":1,"Data":[{"Rank":1}]}'),
        (2, "adp", 2019, 1, later, 200, '{"Total":1,"Data":[{"Rank":2}]}'),
        (3, "adp", 2019, 1, later, 200, '{"Total":1,"Data":[{"Rank":3}]}'),  # same time, larger id
        (4, "adp", 2019, 1, later + dt.timedelta(days=1), 502, '{"Total":1,"Data":[{"Rank":4}]}'),
    ]
    (r,) = feeds.current_responses(responses(spark, rows)).collect()
    assert r.response_id == 2


def test_values_stay_text_and_drift_gives_both_columns(spark):
    body = {"Total": 2, "Data": [
        {"PlayerID": 1, "Team": "ABC", "Points": 346.0, "Active": True, "Tags": [1, 2], "Year": 2005, "Note": None},
        {"PlayerID": 2, "Team": {"Code": "XYZ", "Name": "X"}, "Points": -14, "Stats": {"Targets": 7}},
    ]}
    df = responses(spark, [(1, "player_week", 2010, 1, T0, 200, json.dumps(body))])
    current = feeds.current_responses(df, with_body=True)
    cols = ["PlayerID", "Team", "Team_Code", "Team_Name", "Points", "Active", "Tags", "record_year", "Note", "Stats_Targets"]
    out = sorted(tuple(r) for r in feed_plans.feed_rows(current, "player_week", 1992, 2020, cols).collect())
    assert out == [
        (2010, "1", "ABC", None, None, "346.0", "true", "[1,2]", "2005", None, None),
        (2010, "2", None, "XYZ", "X", "-14", None, None, None, None, "7"),
    ]
    fields = {(r.field, r.records) for r in feed_plans.feed_columns(current).collect()}
    assert ("Team", 1) in fields and ("Team.Code", 1) in fields and ("Year", 1) in fields and ("Note", 1) in fields


def test_values_come_back_exactly_as_written(spark):
    # Bodies made up for the test.
    body = (
        '{"Total":1,"Total":2,"Data":[{"A":12.10,"B":1e-05,"C":12345678901234567890.12345,"L":[1.50,"é",null],'
        '"f":{"g":{"h":{"i":{"j":{"k":{"l":1.0}}}}}},"S":"\\ud800"},{"A":1,"A":-0.0}]}'
    )
    current = feeds.current_responses(responses(spark, [(1, "adp", 2019, 1, T0, 200, body)]), with_body=True)
    out = feed_plans.feed_rows(current, "adp", 2014, 2020, ["A", "B", "C", "L", "f_g_h_i_j_k_l", "S"]).collect()
    assert sorted(tuple(r) for r in out) == [
        (2019, "-0.0", None, None, None, None, None),
        (2019, "12.10", "1e-05", "12345678901234567890.12345", '[1.50,"é",null]', "1.0", "?"),
    ]


def test_trailing_text_is_not_json(spark):
    rows = [(1, "adp", 2019, 1, T0, 200, '{"Total":1,"Data":[]} <html>'), (2, "adp", 2019, 1, T0, 200, '{"Total":NaN,"Data":[]}')]
    assert [r.reason for r in feeds.response_errors(responses(spark, rows)).collect()] == ["not_json"] * 2


def test_deep_bodies_are_read_or_reported(spark):
    nested = lambda levels: '{"Total":1,"Data":[{"Note":' + "[" * levels + "1.50" + "]" * levels + "}]}"
    df = responses(spark, [(1, "adp", 2019, 1, T0, 200, nested(5000)), (2, "adp", 2019, 2, T0, 200, nested(100_000))])
    assert [(r.response_id, r.reason) for r in feeds.response_errors(df).collect()] == [(2, "too_deep")]
    (record,) = feed_plans.records(feeds.current_responses(df, with_body=True)).collect()
    assert record.fields[0].value == "[" * 5000 + "1.50" + "]" * 5000


LARGE_BODY = """
from pyspark.sql import SparkSession, functions as F
from seasonkit.sources import feeds

spark = SparkSession.builder.master("local[1]").config("spark.driver.memory", "6g").config("spark.ui.enabled", "false").getOrCreate()
row = spark.range(1).select(F.lit(3).alias("response_id"), F.lit("adp").alias("feed"), F.lit(200).alias("status"))
row = row.select("*", *[F.lit(1).alias(c) for c in ("season", "page")])
body = F.concat(F.lit('{"Total":1,"Data":[{"Note":"'), F.repeat(F.lit("x"), 135_000_000), F.lit('"}]}'))
assert feeds.response_errors(row.withColumn("body", body)).count() == 0
print("read")
"""


def test_large_bodies_are_json():
    """A body of 135 MB takes several copies of it in memory, so it gets a process of its own."""
    done = subprocess.run([sys.executable, "-c", LARGE_BODY], capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("read"), done.stderr[-2000:]


def _flatten(obj, prefix=""):
    out = {}
    for key, value in obj.items():
        name = prefix + key
        if isinstance(value, dict):
            out.update(_flatten(value, name + "."))
        elif value is None or isinstance(value, str):
            out[name] = value
        elif isinstance(value, bool):
            out[name] = "true" if value else "false"
        elif isinstance(value, list):
            out[name] = json.dumps(value, separators=(",", ":"))
        else:
            out[name] = value
    return out


def _expected(root: str, feed: str) -> Counter:
    """The feed job's rows computed in plain Python from the stored table."""
    columns, start, end = feed_plans.FEEDS[feed]
    current = {}
    for rid, fd, season, page, at, status, body in duckdb.sql(
        f"SELECT response_id, feed, season, page, requested_at, status, body FROM '{root}/feed_responses.parquet'"
    ).fetchall():
        if body is None or status != 200:
            continue
        try:
            env = json.loads(body, parse_float=str, parse_int=str)  # numbers keep their written text
        except ValueError:
            continue
        if not isinstance(env, dict) or not isinstance(env.get("Total"), str) or not isinstance(env.get("Data"), list):
            continue
        key, order = (fd, season, page), (at, -rid)
        if key not in current or order > current[key][0]:
            current[key] = (order, env)
    out = Counter()
    for (fd, season, _), (_, env) in current.items():
        if fd != feed or not start <= season < end or float(env["Total"]) == 0:
            continue
        for record in env["Data"]:
            named = {}
            for name, value in _flatten(record).items():
                named.setdefault("record_year" if name.lower() == "year" else name.replace(".", "_"), value)
            out[(season, *[named.get(c) for c in columns])] += 1
    return out


@pytest.mark.parametrize("feed,job", [("player_week", "player_fantasy_week"), ("team_year", "team_year_feed"), ("adp", "adp_year")])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_jobs_match_plain_python(spark, data_dir, feed, job, which):
    root = f"{data_dir}/{which}"
    got = Counter(tuple(r) for r in getattr(jobs, job)(spark, root).collect())
    assert got == _expected(root, feed)


def test_empty_feed_gives_empty_dataset(spark):
    df = responses(spark, [(1, "adp", 2019, 1, T0, 200, '{"Total":0,"Data":[]}')])
    current = feeds.current_responses(df, with_body=True)
    out = feed_plans.feed_rows(current, "adp", 2014, 2020, feed_plans.ADP_COLUMNS)
    assert out.count() == 0 and out.columns == ["year"] + feed_plans.ADP_COLUMNS


@pytest.mark.parametrize("name", ["read_responses", "response_errors"])
@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_responses_match_sql_statement(spark, data_dir, name, which):
    from pathlib import Path

    from helpers import bag, duckdb_rows

    root = f"{data_dir}/{which}"
    sql = (Path(feeds.__file__).parent / f"{name}.sql").read_text()
    assert bag(getattr(jobs, name)(spark, root).collect()) == bag(duckdb_rows(sql, root, ["feed_responses"]))


@pytest.mark.parametrize("job", ["player_fantasy_week", "team_year_feed", "adp_year"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_jobs_match_sql_statement(spark, data_dir, job, which):
    from pathlib import Path

    from helpers import bag, duckdb_rows

    root = f"{data_dir}/{which}"
    sql = (Path(feed_plans.__file__).parent / f"{job}.sql").read_text()
    assert bag(getattr(jobs, job)(spark, root).collect()) == bag(duckdb_rows(sql, root, ["feed_responses"]))


def test_bodies_of_one_file_are_read_by_many_tasks(spark, scratch_dir):
    rows = [(i, "adp", 2015, i, T0, 200, '{"Total":1,"Data":[{"Rank":%d}]}' % i) for i in range(100)]
    responses(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/feed_responses.parquet")
    out = jobs.adp_year(spark, scratch_dir)
    used = {r[0] for r in out.select(F.spark_partition_id()).distinct().collect()}
    assert out.count() == 100 and len(used) > 1
