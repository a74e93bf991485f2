"""Column functions on edge cases, in a UTC and a daylight-saving session zone, plus a randomised
comparison of the visit-time parser with a plain-Python reading of the same rule."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import functions as S
from starloom.sources.tables import checked_length


def one(spark, expr, value, dtype):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("c", dtype, True)]))
    return df.select(expr(F.col("c")).alias("r")).first()["r"]


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_code_text(spark):
    assert one(spark, lambda c: S.code_text(c, T.LongType()), 501, T.LongType()) == "501"
    assert one(spark, lambda c: S.code_text(c, T.DoubleType()), 55101.0, T.DoubleType()) == "55101"
    assert one(spark, lambda c: S.code_text(c, T.StringType()), "00501", T.StringType()) == "00501"
    assert one(spark, lambda c: S.code_text(c, T.LongType()), None, T.LongType()) is None


def test_rounding(spark):
    assert one(spark, S.round_half_away_int, 2.5, T.DoubleType()) == 3
    assert one(spark, S.round_half_away_int, -2.5, T.DoubleType()) == -3
    assert one(spark, S.round_half_away_int, "2.5", T.StringType()) == 3
    with pytest.raises(Exception):
        one(spark, S.round_half_away_int, "abc", T.StringType())
    assert one(spark, lambda c: S.round_decimal(c, 15, 2), "1.005", T.StringType()) == Decimal("1.01")
    with pytest.raises(Exception):
        one(spark, lambda c: S.round_decimal(c, 10, 8), 100.5, T.DoubleType())


def test_dates(spark, zone):
    for text in ["2024-03-05", "03/05/2024", "05-MAR-2024", "5-mar-2024", " 2024-3-5 "]:
        assert one(spark, S.lenient_date, text, T.StringType()) == dt.date(2024, 3, 5), text
    for text in ["2024", "n/a", "", " ", "0000-00-00", "2019-02-30", None, "2015-APR-11", "3/5/24", "05-MAR-24",
                 "003/05/2024", "2024-003-05", "005-Mar-2024", "3/5/+12024", "2024-3-5 1", "+2024-3-5"]:
        assert one(spark, S.lenient_date, text, T.StringType()) is None, text
    # any format list works; the default list is dispatched on the text's shape
    assert one(spark, lambda c: S.lenient_date(c, ("d.M.yyyy",)), "5.3.2024", T.StringType()) == dt.date(2024, 3, 5)
    assert one(spark, S.packed_date, 20240305, T.LongType()) == dt.date(2024, 3, 5)
    assert one(spark, S.packed_date, 20240305.0, T.DoubleType()) == dt.date(2024, 3, 5)
    for bad in [20240300, 0, 20230229, None]:
        assert one(spark, S.packed_date, bad, T.LongType()) is None


def test_visit_time(spark, zone):
    want = dt.datetime(2024, 3, 5, 7, 4)
    assert one(spark, S.parse_visit_time, "3/5/2024 7:04", T.StringType()) == want
    assert one(spark, S.parse_visit_time, " 03/05/2024 07:04 ", T.StringType()) == want
    for bad in ["02/30/2024 07:04", "03/05/2024 07:04:09", "2024-03-05 07:04", "bad", "", None, "3/5/2024 7:4",
                "003/05/2024 07:04", "3/005/2024 7:04", "3/5/2024 007:04", "3/5/+12024 7:04"]:
        assert one(spark, S.parse_visit_time, bad, T.StringType()) is None, bad
    # a wall-clock time inside the daylight-saving gap keeps its reading
    assert one(spark, S.parse_visit_time, "3/10/2024 2:30", T.StringType()) == dt.datetime(2024, 3, 10, 2, 30)


def test_calendar_parts(spark, zone):
    ts = T.TimestampNTZType()
    assert one(spark, S.date_key, dt.datetime(2024, 12, 30, 23, 59), ts) == 20241230
    assert one(spark, S.day_of_week, dt.datetime(2024, 3, 3), ts) == 0
    assert one(spark, S.day_of_week, dt.datetime(2024, 3, 9), ts) == 6
    assert one(spark, S.month_start, dt.datetime(2024, 3, 17, 5, 6), ts) == dt.datetime(2024, 3, 1)
    back = one(spark, lambda c: S.instant_wall_clock(S.wall_clock_instant(c)), dt.datetime(2024, 3, 10, 2, 30), ts)
    assert back == dt.datetime(2024, 3, 10, 2, 30)


def test_flags_and_labels(spark):
    assert [one(spark, S.flag_true, v, T.LongType()) for v in (1, 0, 2, None)] == [True, False, False, False]
    assert [one(spark, S.yes_no, v, T.BooleanType()) for v in (True, False, None)] == ["Y", "N", "N"]
    brands = [one(spark, S.device_brand, v, T.StringType()) for v in ("IDFA", "GAID", "idfa", "WEB", None)]
    assert brands == ["Apple", "Android", "Other", "Other", "Other"]


def test_length_check_fails(spark):
    with pytest.raises(Exception, match="longer than 2"):
        one(spark, lambda c: checked_length(c, 2, "t.state"), "abc", T.StringType())
    assert one(spark, lambda c: checked_length(c, 2, "t.state"), "ab", T.StringType()) == "ab"


_PATTERN = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})")


def plain_visit_time(text):
    """Plain-Python reading of the visit-time rule."""
    if text is None:
        return None
    m = _PATTERN.fullmatch(text.strip(" \t\r\n"))
    if not m:
        return None
    mo, d, y, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


_pieces = st.one_of(
    st.integers(0, 13).map(str), st.integers(0, 13).map(lambda v: f"{v:02d}"),
    st.integers(0, 32).map(str), st.integers(0, 32).map(lambda v: f"{v:02d}"), st.just("003"), st.just("+3"),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(_pieces, _pieces, st.sampled_from(["2024", "2025", "999", "20245"]),
                          st.integers(0, 25).map(str), st.sampled_from(["00", "07", "59", "60", "5", "004"]),
                          st.sampled_from(["", " ", ":09", "x"])), min_size=200, max_size=200))
def test_visit_time_matches_plain_python(spark, parts):
    texts = [f"{m}/{d}/{y} {h}:{mi}{tail}" if tail != " " else f" {m}/{d}/{y} {h}:{mi} " for m, d, y, h, mi, tail in parts]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r["r"] for r in df.select(S.parse_visit_time(F.col("c")).alias("r")).collect()]
    assert got == [plain_visit_time(t) for t in texts]


def test_minutes_between_ignores_session_zone(spark, zone):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 12, 0), dt.datetime(2024, 3, 10, 12, 0))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(S.minutes_between(F.col("a"), F.col("b"))).first()[0] == 24 * 60
