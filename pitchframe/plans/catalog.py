"""League and team dimensions, and reports on how landed ids resolve against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators import dimensions as dims
from pitchframe.sources.sinks import write_table
from pitchframe.sources.tables import Landing


def league_dimension(league_catalog: DataFrame) -> DataFrame:
    """One row per canonical league, provider and source id with season calendar and style."""
    return dims.league_dimension(league_catalog).select(
        "league", "provider", "source_id", "season_start", "season_end", "season_code", "style"
    )


def league_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return league_dimension(Landing(spark, root).league_catalog)


def publish_league_dimension(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the league dimension as a table (one small file)."""
    write_table(league_dimension_job(spark, root).coalesce(1), out_path)


def provider_league_list(league_catalog: DataFrame) -> DataFrame:
    """Per provider, each canonical league it offers with its smallest source id and id count."""
    return (
        league_catalog.groupBy("provider", "league")
        .agg(
            F.min("source_id").alias("source_id"),
            F.count_distinct("source_id").alias("n_source_ids"),
        )
        .select(
            "provider",
            "league",
            F.substring_index("league", "-", 1).alias("region"),
            "source_id",
            "n_source_ids",
        )
    )


def provider_league_list_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_league_list(Landing(spark, root).league_catalog)


def team_alias_map(team_aliases: DataFrame) -> DataFrame:
    """Every alias spelling with exactly one canonical team."""
    return dims.alias_map(team_aliases)


def team_alias_map_job(spark: SparkSession, root: str) -> DataFrame:
    return team_alias_map(Landing(spark, root).team_aliases)


def team_name_resolution(fixtures: DataFrame, match_results: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Each team spelling seen in fixtures and result files, its canonical name and row count.

    Spellings are counted first (combined map-side), so only one row per
    distinct spelling meets the alias map.
    """
    names = (
        fixtures.select(F.explode(F.array("home_team", "away_team")).alias("spelling"))
        .unionAll(match_results.select(F.explode(F.array("home_team", "away_team")).alias("spelling")))
        .filter(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    lookup = dims.bounded_broadcast(dims.alias_map(team_aliases), source=team_aliases)
    return names.join(lookup, names["spelling"] == lookup["alias"], "left").select(
        "spelling",
        F.coalesce("team", "spelling").alias("canonical"),
        F.col("team").isNotNull().alias("was_alias"),
        "n_rows",
    )


def team_name_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return team_name_resolution(t.fixtures, t.match_results, t.team_aliases)


def unknown_league_report(
    fixtures: DataFrame, match_results: DataFrame, elo_intervals: DataFrame, league_catalog: DataFrame
) -> DataFrame:
    """Rows whose provider league id has no canonical league, counted per table, provider and id."""
    ids = (
        fixtures.select(F.lit("fixtures").alias("source_table"), "provider", F.col("league_source").alias("source_id"))
        .unionAll(
            match_results.select(
                F.lit("match_results").alias("source_table"),
                F.lit("results_csv").alias("provider"),
                F.col("div").alias("source_id"),
            )
        )
        .unionAll(
            elo_intervals.select(
                F.lit("elo_intervals").alias("source_table"),
                F.lit("elo").alias("provider"),
                F.concat("country", F.lit("_"), F.col("level").cast("string")).alias("source_id"),
            )
        )
    )
    counted = ids.groupBy("source_table", "provider", "source_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = dims.bounded_broadcast(league_catalog.select("provider", "source_id").distinct(), source=league_catalog)
    return counted.join(
        known,
        (counted.provider == known.provider) & (counted.source_id == known.source_id),
        "left_anti",
    )


def unknown_league_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return unknown_league_report(t.fixtures, t.match_results, t.elo_intervals, t.league_catalog)


# Reference SQL (DuckDB, tables as views of their own names) stating what the
# jobs above return; the tests compare each job with it.
MONTH_NUMBERS_SQL = (
    "(VALUES ('Jan',1),('Feb',2),('Mar',3),('Apr',4),('May',5),('Jun',6),"
    "('Jul',7),('Aug',8),('Sep',9),('Oct',10),('Nov',11),('Dec',12))"
)

LEAGUE_DIMENSION_SQL = f"""
WITH merged AS (
  SELECT league, provider, source_id,
         max(season_start) AS season_start, max(season_end) AS season_end, max(season_code) AS season_code
  FROM league_catalog WHERE league IS NOT NULL GROUP BY league, provider, source_id
), months(m, n) AS {MONTH_NUMBERS_SQL}
SELECT g.league, g.provider, g.source_id, g.season_start, g.season_end, g.season_code,
  CASE WHEN g.season_code = 'single-year' THEN 'single-year'
       WHEN g.season_code = 'multi-year' THEN 'split-year'
       WHEN coalesce(e.n, 5) < coalesce(s.n, 8) THEN 'split-year'
       ELSE 'single-year' END AS style
FROM merged g LEFT JOIN months s ON s.m = g.season_start LEFT JOIN months e ON e.m = g.season_end
"""

PROVIDER_LEAGUE_LIST_SQL = """
SELECT provider, league,
  CASE WHEN strpos(league, '-') > 0 THEN substr(league, 1, strpos(league, '-') - 1) ELSE league END AS region,
  min(source_id) AS source_id, count(DISTINCT source_id) AS n_source_ids
FROM league_catalog GROUP BY provider, league
"""

TEAM_ALIAS_MAP_SQL = """
SELECT alias, arg_max(team, (list_pos, team)) AS team
FROM team_aliases WHERE alias IS NOT NULL AND team IS NOT NULL GROUP BY alias
"""

TEAM_NAME_RESOLUTION_SQL = f"""
WITH amap AS ({TEAM_ALIAS_MAP_SQL}),
names AS (
  SELECT home_team AS spelling FROM fixtures UNION ALL SELECT away_team FROM fixtures
  UNION ALL SELECT home_team FROM match_results UNION ALL SELECT away_team FROM match_results
)
SELECT n.spelling, coalesce(a.team, n.spelling) AS canonical, a.team IS NOT NULL AS was_alias, count(*) AS n_rows
FROM names n LEFT JOIN amap a ON a.alias = n.spelling
WHERE n.spelling IS NOT NULL GROUP BY n.spelling, a.team
"""

UNKNOWN_LEAGUE_REPORT_SQL = """
WITH ids AS (
  SELECT 'fixtures' AS source_table, provider, league_source AS source_id FROM fixtures
  UNION ALL SELECT 'match_results', 'results_csv', div FROM match_results
  UNION ALL SELECT 'elo_intervals', 'elo', country || '_' || CAST(level AS VARCHAR) FROM elo_intervals
)
SELECT source_table, provider, source_id, count(*) AS n_rows FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM league_catalog c WHERE c.provider = i.provider AND c.source_id = i.source_id)
GROUP BY source_table, provider, source_id
"""
