"""Exact cases for season codes, completeness, game keys, kick-offs, casts and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchframe.functions import casts as C
from pitchframe.functions import seasons as S
from pitchframe.functions import times as T
from pitchframe.functions.keys import game_key


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("text,split,single", [
    ("9495", "9495", "9495"), ("1998", "9899", "1998"), ("1999", "9900", "1999"), ("2021", "2021", "2021"),
    ("2011-2012", "1112", "2011"), ("1999-2000", "9900", "1999"), ("2011-12", "1112", "2011"),
    ("1999-00", "9900", "1999"), ("13-14", "1314", "2013"), ("15/16", "1516", "2015"), ("9900", "9900", "9900"),
    ("2015/2016", "1516", "2015"), ("nonsense", None, None), ("20-21-22", None, None),
])
def test_normalize_season(spark, text, split, single):
    for style, want in (("split-year", split), ("single-year", single)):
        got = one(spark, S.normalize_season(F.col("x"), F.lit(style), F.lit("scores"), this_year=2026), value=text)
        assert got == want, (text, style)


def test_short_pair_after_current_year_is_last_century(spark):
    got = one(spark, S.normalize_season(F.col("x"), F.lit("single-year"), F.lit("scores"), this_year=2026), value="99/00")
    assert got == "1999"


@pytest.mark.parametrize("text,style,want", [("2020", "split-year", "2021"), ("2020", "single-year", "2020"),
                                             ("1999", "split-year", "9900"), ("20/21", "split-year", None)])
def test_expected_goals_provider_sends_start_year(spark, text, style, want):
    assert one(spark, S.normalize_season(F.col("x"), F.lit(style), F.lit("xg")), value=text) == want


@pytest.mark.parametrize("start,end,code,want", [
    ("Aug", "May", None, "split-year"), ("Mar", "Nov", None, "single-year"), (None, None, None, "split-year"),
    ("Jun", None, "single-year", "single-year"), ("Jul", "Jun", "multi-year", "split-year"),
    ("Jan", "Dec", None, "single-year"),
])
def test_season_style(spark, start, end, code, want):
    df = spark.createDataFrame([(start, end, code)], "s string, e string, c string")
    assert df.select(S.season_style(F.col("c"), F.col("s"), F.col("e"))).collect()[0][0] == want


@pytest.mark.parametrize("season,style,end,as_of,finished", [
    ("1920", "split-year", "May", dt.date(2020, 12, 25), True),
    ("2021", "split-year", "May", dt.date(2021, 2, 25), False),
    ("2021", "split-year", "May", dt.date(2021, 7, 1), True),
    ("2122", "split-year", "May", dt.date(2021, 7, 1), False),
    ("2018", "single-year", None, dt.date(2018, 7, 1), True),
    ("9900", "split-year", "May", dt.date(2000, 6, 1), True),
    ("2024", "single-year", "Nov", dt.date(2024, 11, 30), False),
])
def test_finished_from(spark, season, style, end, as_of, finished):
    df = spark.createDataFrame([(season, style, end)], "s string, t string, e string")
    start = df.select(S.finished_from(F.col("s"), F.col("t"), F.col("e"))).collect()[0][0]
    assert (as_of >= start) == finished


def test_game_key(spark):
    df = spark.createDataFrame([(dt.date(1993, 7, 30), "Barcelona", "Real Madrid"), (None, "Fer-Tor", "A")],
                               "d date, h string, a string")
    got = [r[0] for r in df.select(game_key(F.col("d"), F.col("h"), F.col("a"))).collect()]
    assert got == ["1993-07-30 Barcelona-Real Madrid", "Fer-Tor-A"]


@pytest.mark.parametrize("text,utc,zoned", [
    ("2021-07-24 15:30:00", dt.datetime(2021, 7, 24, 15, 30), False),
    ("2015-08-22T14:00Z", dt.datetime(2015, 8, 22, 14, 0), True),
    ("2020-10-23T20:30:00Z", dt.datetime(2020, 10, 23, 20, 30), True),
    ("1657983600", dt.datetime(2022, 7, 16, 15, 0), True),
    ("2023-02-30 10:00:00", None, None),
    ("24/07/2021", None, None),
    (None, None, None),
])
def test_kickoff(spark, text, utc, zoned):
    df = spark.createDataFrame([(text,)], "k string").select(
        T.kickoff_utc(F.col("k")).alias("u"), T.kickoff_zoned(F.col("k")).alias("z"))
    row = df.collect()[0]
    got = row["u"].replace(tzinfo=None) if row["u"] is not None else None
    assert (got, row["z"]) == (utc, zoned)


@pytest.mark.parametrize("date_text,time_text,first,want", [
    ("15/05/00", None, 1999, dt.datetime(2000, 5, 15, 12, 0)),
    ("20/08/99", "15:00", 1999, dt.datetime(1999, 8, 20, 15, 0)),
    ("01/02/17", " ", 2016, dt.datetime(2017, 2, 1, 12, 0)),
    ("10/08/2022", "14:30", 2022, dt.datetime(2022, 8, 10, 14, 30)),
    ("31/02/2022", "14:30", 2021, None),
])
def test_day_first_date(spark, date_text, time_text, first, want):
    df = spark.createDataFrame([(date_text, time_text, first)], "d string, t string, y int")
    assert df.select(T.day_first_date(F.col("d"), F.col("t"), F.col("y"))).collect()[0][0] == want


def test_lenient_casts(spark):
    df = spark.createDataFrame([(" 3 ", "x", "78+2", "0.25")], "a string, b string, c string, d string")
    row = df.select(C.as_int(F.col("a")), C.as_int(F.col("b")), C.leading_int(F.col("c")), C.as_double(F.col("d"))).collect()[0]
    assert tuple(row) == (3, None, 78, 0.25)


@pytest.mark.parametrize("clock,want", [("90'+4'", 94), ("45+2’", 47), ("9", 9), ("", None), (None, None), ("HT", None)])
def test_match_minute(spark, clock, want):
    assert one(spark, T.match_minute(F.col("x")), value=clock) == want
