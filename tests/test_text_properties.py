"""Text helpers against plain-Python equivalents on generated strings."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonkit.functions.columns import digits_only, safe_name, strip_text
from seasonkit.operators.tables import dedupe_names

SPACES = " \t\n\r\x0b\x0c\xa0 　\x1c\x1f"
TEXT = st.text(alphabet=st.sampled_from(list("ab Yds%/.#9_") + list(SPACES) + ["é", "ß"]), max_size=12)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_text("v")).collect()]
    assert got == [v.strip() for v in values]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["yds", "td", "att", "g", "yds_2"]), min_size=1, max_size=8), min_size=1, max_size=10))
def test_repeated_names_get_suffixes(spark, headers):
    df = spark.createDataFrame([(h,) for h in headers], "names array<string>")
    got = [r[0] for r in df.select(dedupe_names(F.col("names"))).collect()]

    def expected(names):
        seen, out = Counter(), []
        for n in names:
            seen[n] += 1
            out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
        return out

    assert got == [expected(h) for h in headers]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ09_%/. -#")), min_size=1, max_size=10), min_size=1, max_size=40))
def test_safe_names_and_digits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(safe_name(F.col("v")), digits_only("v")).collect()

    def safe(s):
        s = re.sub(r"[^A-Za-z0-9_]+", "_", s.replace("%", "_pct").replace("/", "_per_"))
        s = re.sub(r"_+$", "", s)
        return "_" + s if s[:1].isdigit() else s

    assert [tuple(r) for r in rows] == [(safe(v), re.sub(r"[^0-9]", "", v)) for v in values]
