"""Season codes, kick-off instants and season completeness for landed fixtures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions import seasons as S
from pitchframe.functions import times as T
from pitchframe.operators import dimensions as dims
from pitchframe.sources.tables import Landing


def with_league_and_season(
    df: DataFrame, league_catalog: DataFrame, provider_col: str = "provider", source_col: str = "league_source",
    text_col: str = "season_text",
) -> DataFrame:
    """Add ``league``, ``style`` and ``season`` from the provider's league id and season text.

    The league comes from a broadcast lookup of (provider, source id); an
    unknown league is null and its season is read as split-year.
    """
    lookup = dims.league_lookup(league_catalog).select(
        F.col("provider").alias("_lp"), F.col("source_id").alias("_ls"),
        F.col("league"), F.col("style").alias("_style"),
    )
    joined = df.join(
        lookup, (df[provider_col] == F.col("_lp")) & (df[source_col] == F.col("_ls")), "left"
    ).drop("_lp", "_ls")
    return joined.withColumn(
        "season", S.normalize_season(F.col(text_col), F.col("_style"), F.col(provider_col))
    ).withColumnRenamed("_style", "style")


def season_code_normalize(fixtures: DataFrame, league_catalog: DataFrame) -> DataFrame:
    """Each distinct (provider, league id, season text) with its league and season code."""
    triples = fixtures.select("provider", "league_source", "season_text").distinct()
    out = with_league_and_season(triples, league_catalog)
    return out.select(
        "provider", "league_source", "season_text", "league", "season",
        F.col("season").isNotNull().alias("ok"),
    )


def season_code_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return season_code_normalize(t.fixtures, t.league_catalog)


def kickoff_normalize(fixtures: DataFrame) -> DataFrame:
    """Every fixture row with its kick-off as a UTC instant, whether it was zoned, and its date."""
    ts = T.kickoff_utc(F.col("kickoff"))
    return fixtures.select(
        "provider", "game_id", "kickoff",
        ts.alias("kickoff_utc"),
        T.kickoff_zoned(F.col("kickoff")).alias("zoned"),
        T.utc_date(ts).alias("date"),
    )


def kickoff_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return kickoff_normalize(Landing(spark, root).fixtures)


def season_completeness(fixtures: DataFrame, league_catalog: DataFrame, as_of: dt.date) -> DataFrame:
    """Whether each league season present in the fixtures is finished on ``as_of``."""
    seasons = (
        season_code_normalize(fixtures, league_catalog)
        .filter(F.col("league").isNotNull() & F.col("season").isNotNull())
        .select("league", "season")
        .distinct()
    )
    cal = dims.league_calendar(league_catalog)
    joined = seasons.join(cal, "league", "left")
    start = S.finished_from(F.col("season"), F.col("style"), F.col("season_end"))
    return joined.select(
        "league", "season",
        start.alias("finished_from"),
        (F.lit(as_of) >= start).alias("is_finished"),
    )


DEFAULT_AS_OF = dt.date(2024, 6, 15)


def season_completeness_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = Landing(spark, root)
    return season_completeness(t.fixtures, t.league_catalog, as_of)


# Reference SQL (DuckDB) stating what the jobs above return.
def season_code_sql(text: str, style: str, provider: str, this_year: int | None = None) -> str:
    """SQL expression of :func:`pitchframe.functions.seasons.normalize_season`."""
    this_year = this_year or S.current_year()
    yy = f"substr({text}, 3, 2)"
    nxt = f"lpad(CAST((CAST({yy} AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0')"
    four = f"regexp_full_match({text}, '[0-9]{{4}}')"
    lp = f"regexp_full_match({text}, '[0-9]{{4}}[-/][0-9]{{4}}')"
    ls = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}')"
    sp = f"regexp_full_match({text}, '[0-9]{{2}}[-/][0-9]{{2}}')"
    split = (
        f"CASE WHEN {four} AND CAST(substr({text},3,2) AS INTEGER) = (CAST(substr({text},1,2) AS INTEGER) + 1) % 100 "
        f"THEN {text} WHEN {four} THEN {yy} || {nxt} "
        f"WHEN {lp} THEN substr({text},3,2) || substr({text},8,2) "
        f"WHEN {ls} THEN substr({text},3,2) || substr({text},6,2) "
        f"WHEN {sp} THEN substr({text},1,2) || substr({text},4,2) END"
    )
    short_start = f"(2000 + CAST(substr({text},1,2) AS INTEGER))"
    single = (
        f"CASE WHEN {four} THEN {text} WHEN {lp} OR {ls} THEN substr({text},1,4) "
        f"WHEN {sp} THEN CAST(CASE WHEN {short_start} > {this_year} THEN {short_start} - 100 "
        f"ELSE {short_start} END AS VARCHAR) END"
    )
    sty = f"coalesce({style}, 'split-year')"
    xg = f"CASE WHEN {four} AND {sty} = 'single-year' THEN {text} WHEN {four} THEN {yy} || {nxt} END"
    return (
        f"(CASE WHEN {text} IS NULL THEN NULL WHEN {provider} = 'xg' THEN {xg} "
        f"WHEN {sty} = 'single-year' THEN {single} ELSE {split} END)"
    )


def _league_lookup_sql() -> str:
    from pitchframe.plans.catalog import LEAGUE_DIMENSION_SQL

    return (
        f"(SELECT provider, source_id, arg_max(league, (league, style)) AS league, "
        f"arg_max(style, (league, style)) AS style, arg_max(season_end, (league, style)) AS season_end "
        f"FROM ({LEAGUE_DIMENSION_SQL}) GROUP BY provider, source_id)"
    )


SEASON_CODE_NORMALIZE_SQL = f"""
WITH t AS (SELECT DISTINCT provider, league_source, season_text FROM fixtures),
lk AS {_league_lookup_sql()}
SELECT t.provider, t.league_source, t.season_text, lk.league,
  {season_code_sql('t.season_text', 'lk.style', 't.provider')} AS season,
  {season_code_sql('t.season_text', 'lk.style', 't.provider')} IS NOT NULL AS ok
FROM t LEFT JOIN lk ON lk.provider = t.provider AND lk.source_id = t.league_source
"""

KICKOFF_UTC_SQL = """(CASE
  WHEN regexp_full_match(kickoff, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(kickoff, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(kickoff, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
    THEN try_strptime(kickoff, '%Y-%m-%dT%H:%MZ')
  WHEN regexp_full_match(kickoff, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    THEN try_strptime(kickoff, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match(kickoff, '[0-9]{1,12}') THEN make_timestamp(CAST(kickoff AS BIGINT) * 1000000)
END)"""

KICKOFF_NORMALIZE_SQL = f"""
SELECT provider, game_id, kickoff, {KICKOFF_UTC_SQL} AS kickoff_utc,
  CASE WHEN {KICKOFF_UTC_SQL} IS NULL THEN NULL
       ELSE NOT regexp_full_match(kickoff, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') END AS zoned,
  CAST({KICKOFF_UTC_SQL} AS DATE) AS date
FROM fixtures
"""


def season_completeness_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    from pitchframe.plans.catalog import LEAGUE_DIMENSION_SQL, MONTH_NUMBERS_SQL

    end_year = (
        "CASE WHEN c.style = 'single-year' THEN CAST(s.season AS INTEGER) "
        "WHEN CAST(substr(s.season,3,2) AS INTEGER) >= 69 THEN 1900 + CAST(substr(s.season,3,2) AS INTEGER) "
        "ELSE 2000 + CAST(substr(s.season,3,2) AS INTEGER) END"
    )
    start = (
        f"CASE WHEN m.n IS NULL THEN make_date({end_year}, 7, 1) "
        f"ELSE CAST(make_date({end_year}, m.n, 1) + INTERVAL 1 MONTH AS DATE) END"
    )
    return f"""
WITH s AS (SELECT DISTINCT league, season FROM ({SEASON_CODE_NORMALIZE_SQL})
           WHERE league IS NOT NULL AND season IS NOT NULL),
c AS (SELECT league, max(style) AS style, max(season_end) AS season_end FROM ({LEAGUE_DIMENSION_SQL}) GROUP BY league),
months(mm, n) AS {MONTH_NUMBERS_SQL}
SELECT s.league, s.season, {start} AS finished_from, DATE '{as_of.isoformat()}' >= ({start}) AS is_finished
FROM s LEFT JOIN c ON c.league = s.league LEFT JOIN months m ON m.mm = c.season_end
"""


SEASON_COMPLETENESS_SQL = season_completeness_sql()
