"""Season codes, season styles and season calendars as Column expressions.

A season code is four characters: ``1920`` for a split-year league (August to
May) and ``2019`` for a single-year league.  Providers spell seasons in many
ways; these expressions turn every spelling into the code of its league's
style, entirely inside the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_YEAR = "split-year"
SINGLE_YEAR = "single-year"

# Month abbreviations as they appear in the league catalog, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Months assumed when a league does not name its first or last month.
DEFAULT_START_MONTH = "Aug"
DEFAULT_END_MONTH = "May"


def month_number(month: Column) -> Column:
    """1-12 for a month abbreviation, null for anything else."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, month)


def season_style(season_code: Column, season_start: Column, season_end: Column) -> Column:
    """``single-year`` or ``split-year`` for a league.

    An explicit code wins (``multi-year`` means split-year).  Otherwise a league
    whose last month comes before its first month in the calendar is split-year.
    """
    start = F.coalesce(month_number(season_start), F.lit(MONTHS.index(DEFAULT_START_MONTH) + 1))
    end = F.coalesce(month_number(season_end), F.lit(MONTHS.index(DEFAULT_END_MONTH) + 1))
    return (
        F.when(season_code == SINGLE_YEAR, F.lit(SINGLE_YEAR))
        .when(season_code == "multi-year", F.lit(SPLIT_YEAR))
        .when(end < start, F.lit(SPLIT_YEAR))
        .otherwise(F.lit(SINGLE_YEAR))
    )


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _yy(year_text: Column) -> Column:
    """Last two digits of a four-digit year text."""
    return F.substring(year_text, 3, 2)


def _next_yy(yy_text: Column) -> Column:
    return _two((yy_text.cast("int") + 1) % 100)


def current_year() -> int:
    return _dt.date.today().year


def normalize_season(
    text: Column, style: Column, provider: Column | None = None, this_year: int | None = None
) -> Column:
    """Season code for a provider's season spelling, or null when it is not understood.

    Split-year: ``aabb`` with ``bb = aa + 1`` stays; any other ``yyyy`` is the
    start year; ``yyyy-yyyy``, ``yyyy/yyyy``, ``yyyy-yy``, ``aa-bb`` and
    ``aa/bb`` give ``aabb``.  Single-year: the start year in four digits, with
    ``aa/bb`` read as 20aa unless that lies after ``this_year``.  The
    expected-goals provider (``provider == 'xg'``) always sends the start year.
    """
    this_year = this_year or current_year()
    style = F.coalesce(style, F.lit(SPLIT_YEAR))
    four = text.rlike(r"^[0-9]{4}$")
    long_pair = F.regexp_extract(text, r"^([0-9]{4})[-/]([0-9]{4})$", 1)
    long_pair_end = F.regexp_extract(text, r"^([0-9]{4})[-/]([0-9]{4})$", 2)
    long_short = F.regexp_extract(text, r"^([0-9]{4})-([0-9]{2})$", 1)
    long_short_end = F.regexp_extract(text, r"^([0-9]{4})-([0-9]{2})$", 2)
    short_pair = F.regexp_extract(text, r"^([0-9]{2})[-/]([0-9]{2})$", 1)
    short_pair_end = F.regexp_extract(text, r"^([0-9]{2})[-/]([0-9]{2})$", 2)

    start_as_split = F.concat(_yy(text), _next_yy(_yy(text)))
    aa = F.substring(text, 1, 2)
    bb = F.substring(text, 3, 2)
    split = (
        F.when(four & (bb.cast("int") == (aa.cast("int") + 1) % 100), text)
        .when(four, start_as_split)
        .when(long_pair != "", F.concat(_yy(long_pair), _yy(long_pair_end)))
        .when(long_short != "", F.concat(_yy(long_short), long_short_end))
        .when(short_pair != "", F.concat(short_pair, short_pair_end))
    )
    short_start = F.lit(2000) + short_pair.cast("int")
    single = (
        F.when(four, text)
        .when(long_pair != "", long_pair)
        .when(long_short != "", long_short)
        .when(
            short_pair != "",
            F.when(short_start > F.lit(this_year), short_start - 100).otherwise(short_start).cast("string"),
        )
    )
    general = F.when(text.isNull(), F.lit(None).cast("string")).when(style == SINGLE_YEAR, single).otherwise(split)
    if provider is None:
        return general
    start_year_only = F.when(four & (style == SINGLE_YEAR), text).when(four, start_as_split)
    return F.when(provider == "xg", start_year_only).otherwise(general)


def season_start_year(date: Column) -> Column:
    """Start year of the season holding a date: that year from 1 July on, else the year before."""
    return F.when(F.month(date) >= 7, F.year(date)).otherwise(F.year(date) - 1)


def season_code_of_year(start_year: Column, style: Column) -> Column:
    """Season code of a start year in a league's style."""
    style = F.coalesce(style, F.lit(SPLIT_YEAR))
    split = F.concat(_two(start_year % 100), _two((start_year + 1) % 100))
    return F.when(start_year.isNull(), F.lit(None).cast("string")).when(
        style == SINGLE_YEAR, start_year.cast("string")
    ).otherwise(split)


def century_year(yy: Column) -> Column:
    """Four-digit year of a two-digit year: 69-99 are 19yy, the rest 20yy."""
    yy = yy.cast("int")
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)


def season_end_year(season: Column, style: Column) -> Column:
    """Calendar year in which a season ends."""
    return F.when(style == SINGLE_YEAR, season.cast("int")).otherwise(century_year(F.substring(season, 3, 2)))


def season_first_year(season: Column, style: Column) -> Column:
    """Calendar year in which a season starts."""
    return F.when(style == SINGLE_YEAR, season.cast("int")).otherwise(century_year(F.substring(season, 1, 2)))


def finished_from(season: Column, style: Column, season_end: Column) -> Column:
    """First day on which a season counts as finished.

    The first day of the month after ``season_end`` in the season's end year,
    or 1 July of the end year when the league names no end month.
    """
    end_year = season_end_year(season, style)
    end_month = month_number(season_end)
    return F.when(
        end_month.isNull(), F.make_date(end_year, F.lit(7), F.lit(1))
    ).otherwise(F.add_months(F.make_date(end_year, end_month, F.lit(1)), 1))
