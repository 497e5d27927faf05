"""Property check: the year taken from time text follows the calendar rule."""

from __future__ import annotations

import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threatlens.functions.columns import year_from_text

RULE = re.compile(r"(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)?")


def expected_year(text):
    m = RULE.fullmatch(text) if text is not None else None
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3))).year
    except ValueError:
        return None


@st.composite
def time_texts(draw):
    year = draw(st.integers(1, 9999))
    month = draw(st.integers(0, 13))
    day = draw(st.integers(0, 32))
    text = f"{year:04d}-{month:02d}-{day:02d}"
    if draw(st.booleans()):
        sep = draw(st.sampled_from([" ", "T", "t", "_"]))
        hh, mm, ss = draw(st.integers(0, 25)), draw(st.integers(0, 61)), draw(st.integers(0, 61))
        text += f"{sep}{hh:02d}:{mm:02d}:{ss:02d}"
        text += draw(st.sampled_from(["", ".5", ".123456", "Z", ".9Z", "+01:00", " "]))
    return draw(st.sampled_from([text, text, f"{day:02d}/{month:02d}/{year:04d}", text + "\n", "n/a", ""]))


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(time_texts(), min_size=300, max_size=300))
def test_year_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.y for r in df.select("i", year_from_text(F.col("t")).alias("y")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_year(t), (t, got[i])
