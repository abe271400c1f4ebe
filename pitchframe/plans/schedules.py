"""Fixture lists of the five schedule providers, their season lists, and cross-provider views.

Each provider lands fixture rows in one shared ``fixtures`` table with its own
spelling of kick-off, season and league.  The jobs here pick one landing per
game, attach canonical league, season and team names and the shared game key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions import casts as C
from pitchframe.functions import seasons as S
from pitchframe.functions import times as T
from pitchframe.functions.keys import game_key
from pitchframe.operators import dimensions as dims
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.plans.seasons import season_code_normalize, with_league_and_season
from pitchframe.sources.tables import Landing


def filled_count(df: DataFrame) -> F.Column:
    """Number of non-null fields of a row."""
    return sum(F.col(c).isNotNull().cast("int") for c in df.columns)


def provider_games(fixtures: DataFrame, provider: str, earliest: bool = False) -> DataFrame:
    """One landed row per game of one provider: the latest landing (or the earliest).

    Two different rows landed at the same time for one game are resolved in
    favour of the more complete one (more fields filled).
    """
    rows = fixtures.filter(F.col("provider") == provider)
    when = -F.unix_micros("fetched_at") if earliest else F.unix_micros("fetched_at")
    rows = rows.withColumn("_filled", filled_count(rows))
    return latest_per_key(rows, ["game_id"], [when, "_filled"]).drop("_filled")


def _keyed(games: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame, date: str) -> DataFrame:
    out = with_league_and_season(games, league_catalog)
    out = dims.canonical_teams(out, team_aliases, "home_team", "away_team")
    return out.withColumn("game", game_key(F.col(date), F.col("home_team"), F.col("away_team")))


def xg_schedule(
    fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame, include_without_data: bool = True
) -> DataFrame:
    """Expected-goals provider fixtures with goals, expected goals and whether detail exists."""
    games = provider_games(fixtures, "xg").withColumn("date", T.kickoff_wallclock(F.col("kickoff")))
    out = _keyed(games, league_catalog, team_aliases, "date")

    def has(c: str):
        return F.col(c).isNotNull() & (F.col(c) != "0")

    out = out.select(
        "league", "season", "game", "game_id", "date",
        "home_team_id", "home_team", "away_team_id", "away_team",
        F.col("home_score").alias("home_goals"),
        F.col("away_score").alias("away_goals"),
        C.as_double(F.col("home_xg")).alias("home_xg"),
        C.as_double(F.col("away_xg")).alias("away_xg"),
        (F.col("status_code") == 100).alias("is_result"),
        (has("home_xg") | has("away_xg")).alias("has_data"),
    )
    if not include_without_data:
        out = out.filter("has_data")
    return out


def xg_schedule_job(spark: SparkSession, root: str, include_without_data: bool = True) -> DataFrame:
    t = Landing(spark, root)
    return xg_schedule(t.fixtures, t.league_catalog, t.team_aliases, include_without_data)


def scores_schedule(fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Scores provider fixtures that are finished (scores kept) or not started (scores null)."""
    games = provider_games(fixtures, "scores").filter(F.col("status_code").isin(100, 0))
    games = games.withColumn("date", T.kickoff_utc(F.col("kickoff")))
    out = _keyed(games, league_catalog, team_aliases, "date")
    finished = F.col("status_code") == 100
    return out.select(
        "league", "season", "game", "game_id", "round",
        F.col("round").alias("week"),
        "date", "home_team", "away_team",
        F.when(finished, F.col("home_score")).alias("home_score"),
        F.when(finished, F.col("away_score")).alias("away_score"),
    )


def scores_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return scores_schedule(t.fixtures, t.league_catalog, t.team_aliases)


def sports_schedule(fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Sports-data provider fixtures with a usable date and both teams.

    The season is derived from the date (the season starting on the latest
    1 July) in the league's style, not from the provider's season text.
    """
    return _sports_games(fixtures, league_catalog, team_aliases).drop("home_score", "away_score")


def _sports_games(fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """The sports-data schedule with the landed scores kept."""
    games = provider_games(fixtures, "sports").withColumn("date", T.kickoff_utc(F.col("kickoff")))
    games = games.filter(
        F.col("date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    )
    lookup = dims.league_lookup(league_catalog).select(
        F.col("provider").alias("_lp"), F.col("source_id").alias("_ls"), "league", F.col("style").alias("_style")
    )
    out = games.join(
        lookup, (games["provider"] == F.col("_lp")) & (games["league_source"] == F.col("_ls")), "left"
    )
    out = out.withColumn(
        "season", S.season_code_of_year(S.season_start_year(F.to_date("date")), F.col("_style"))
    )
    out = dims.canonical_teams(out, team_aliases, "home_team", "away_team")
    return out.select(
        "league", "season",
        game_key(F.col("date"), F.col("home_team"), F.col("away_team")).alias("game"),
        "game_id",
        F.col("league_source").alias("league_id"),
        "date", "home_team", "away_team", "home_score", "away_score",
    )


def sports_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return sports_schedule(t.fixtures, t.league_catalog, t.team_aliases)


def events_schedule(fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Event provider fixtures, one row per game even when it landed in two monthly files.

    The earliest landing of a game wins.
    """
    games = provider_games(fixtures, "event_feed", earliest=True)
    games = games.withColumn("date", T.kickoff_utc(F.col("kickoff")))
    out = _keyed(games, league_catalog, team_aliases, "date")
    return out.select(
        "league", "season", "game", "game_id", "date",
        "home_team_id", "home_team", "away_team_id", "away_team",
        "home_score", "away_score", "status_code",
    )


def events_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return events_schedule(t.fixtures, t.league_catalog, t.team_aliases)


def reference_schedule(fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Statistics-site fixtures with both expected-goals figures and canonical keys."""
    games = provider_games(fixtures, "ref_stats").withColumn(
        "date", T.utc_date(T.kickoff_utc(F.col("kickoff")))
    )
    out = _keyed(games, league_catalog, team_aliases, "date")
    return out.select(
        "league", "season", "game", "game_id", "date", "home_team", "away_team",
        "home_score", "away_score",
        C.as_double(F.col("home_xg")).alias("home_xg"),
        C.as_double(F.col("away_xg")).alias("away_xg"),
    )


def reference_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return reference_schedule(t.fixtures, t.league_catalog, t.team_aliases)


def _provider_seasons(fixtures: DataFrame, league_catalog: DataFrame, provider: str, by_text: bool) -> DataFrame:
    rows = fixtures.filter(F.col("provider") == provider).select(
        "provider", "league_source", "season_text", "game_id"
    )
    codes = season_code_normalize(rows, league_catalog).filter(
        F.col("league").isNotNull() & F.col("season").isNotNull()
    )
    joined = rows.join(codes, ["provider", "league_source", "season_text"])
    keys = ["league", "season", "season_text"] if by_text else ["league", "season"]
    return joined.groupBy(*keys).agg(F.count_distinct("game_id").alias("n_games"))


def xg_seasons(fixtures: DataFrame, league_catalog: DataFrame) -> DataFrame:
    """League seasons covered by the expected-goals provider, with their game counts."""
    return _provider_seasons(fixtures, league_catalog, "xg", by_text=False)


def xg_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return xg_seasons(t.fixtures, t.league_catalog)


def scores_seasons(fixtures: DataFrame, league_catalog: DataFrame) -> DataFrame:
    """Scores provider seasons per league and spelling, with normalised codes and game counts."""
    return _provider_seasons(fixtures, league_catalog, "scores", by_text=True)


def scores_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return scores_seasons(t.fixtures, t.league_catalog)


def team_xg_table(schedule: DataFrame) -> DataFrame:
    """Per league season and team: games, goals and expected goals for and against, and points."""
    played = schedule.filter("is_result")

    def side(team, gf, ga, xf, xa):
        return F.struct(
            F.col(team).alias("team"), F.col(gf).alias("gf"), F.col(ga).alias("ga"),
            F.col(xf).alias("xf"), F.col(xa).alias("xa"),
        )

    rows = played.select(
        "league", "season",
        F.explode(F.array(
            side("home_team", "home_goals", "away_goals", "home_xg", "away_xg"),
            side("away_team", "away_goals", "home_goals", "away_xg", "home_xg"),
        )).alias("s"),
    ).select("league", "season", "s.*")
    points = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    return rows.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
        F.sum(points).cast("bigint").alias("points"),
        F.sum("xf").alias("xg_for"),
        F.sum("xa").alias("xg_against"),
    ).withColumn("xg_diff", F.col("xg_for") - F.col("xg_against"))


def team_xg_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return team_xg_table(xg_schedule(t.fixtures, t.league_catalog, t.team_aliases))


def cross_provider_games(
    fixtures: DataFrame, match_results: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Each shared game key with the sources that have it and whether their scores agree."""
    from pitchframe.plans.results import match_results_table

    def keyed(df: DataFrame, source: str, hg: str | None, ag: str | None) -> DataFrame:
        return df.select(
            "game",
            F.lit(source).alias("source"),
            (F.col(hg) if hg else F.lit(None)).cast("bigint").alias("hg"),
            (F.col(ag) if ag else F.lit(None)).cast("bigint").alias("ag"),
        )

    sports = _sports_games(fixtures, league_catalog, team_aliases)
    keys = (
        keyed(match_results_table(match_results, league_catalog, team_aliases), "results_csv", "home_goals", "away_goals")
        .unionByName(keyed(xg_schedule(fixtures, league_catalog, team_aliases), "xg", "home_goals", "away_goals"))
        .unionByName(keyed(scores_schedule(fixtures, league_catalog, team_aliases), "scores", "home_score", "away_score"))
        .unionByName(keyed(sports, "sports", "home_score", "away_score"))
        .unionByName(keyed(events_schedule(fixtures, league_catalog, team_aliases), "event_feed", "home_score", "away_score"))
        .unionByName(keyed(reference_schedule(fixtures, league_catalog, team_aliases), "ref_stats", "home_score", "away_score"))
        .filter(F.col("game").isNotNull())
    )
    pair = F.when(F.col("hg").isNotNull() & F.col("ag").isNotNull(), F.struct("hg", "ag"))
    n_pairs = F.count_distinct(pair)
    return keys.groupBy("game").agg(
        F.count_distinct("source").cast("int").alias("n_providers"),
        F.array_sort(F.collect_set("source")).alias("providers"),
        F.count(F.lit(1)).alias("n_rows"),
        F.when(n_pairs == 0, F.lit(None).cast("boolean")).otherwise(n_pairs == 1).alias("scores_agree"),
    )


def cross_provider_games_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return cross_provider_games(t.fixtures, t.match_results, t.league_catalog, t.team_aliases)


def requested_team_names(spark: SparkSession, team: str, team_aliases: DataFrame) -> list[str]:
    """The name, its canonical name and every alias of either: a handful of spellings."""
    amap = dims.alias_map(team_aliases)
    canon = amap.filter(F.col("alias") == team).select("team").collect()
    names = {team} | {r["team"] for r in canon}
    aliases = amap.filter(F.col("team").isin(list(names))).select("alias").collect()
    return sorted(names | {r["alias"] for r in aliases})


def alias_team_selection(fixtures: DataFrame, names: list[str]) -> DataFrame:
    """Fixture rows where either side is one of ``names`` exactly, with the side matched."""
    home = F.col("home_team").isin(names)
    away = F.col("away_team").isin(names)
    return fixtures.filter(home | away).select(
        "provider", "game_id", "home_team", "away_team", "kickoff",
        F.when(home & away, "both").when(home, "home").otherwise("away").alias("matched_side"),
    )


def default_selected_team(spark: SparkSession, root: str) -> str:
    """A canonical team that has other spellings, for default runs: the first in byte order."""
    amap = dims.alias_map(Landing(spark, root).team_aliases)
    row = amap.filter(F.col("alias") != F.col("team")).agg(F.min("team").alias("t")).collect()
    return row[0]["t"]


def alias_team_selection_job(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    t = Landing(spark, root)
    team = team or default_selected_team(spark, root)
    return alias_team_selection(t.fixtures, requested_team_names(spark, team, t.team_aliases))


# Reference SQL (DuckDB) stating what the jobs above return.
def _provider_rows_sql(provider: str, earliest: bool = False, date_expr: str = "NULL") -> str:
    from pitchframe.plans.catalog import TEAM_ALIAS_MAP_SQL
    from pitchframe.plans.seasons import KICKOFF_UTC_SQL, _league_lookup_sql, season_code_sql

    order = "fetched_at ASC" if earliest else "fetched_at DESC"
    cols = ("provider", "game_id", "league_source", "season_text", "kickoff", "round", "home_team_id", "home_team",
            "away_team_id", "away_team", "status_code", "home_score", "away_score", "home_xg", "away_xg", "fetched_at")
    filled = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols)
    return f"""
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY {order}, {filled} DESC) AS rn
                 FROM fixtures WHERE provider = '{provider}') WHERE rn = 1
), amap AS ({TEAM_ALIAS_MAP_SQL}), lk AS {_league_lookup_sql()},
keyed AS (
  SELECT o.*, lk.league, lk.style AS _style,
    {season_code_sql('o.season_text', 'lk.style', 'o.provider')} AS season,
    {KICKOFF_UTC_SQL.replace('kickoff', 'o.kickoff')} AS _utc,
    coalesce(h.team, o.home_team) AS home_c, coalesce(a.team, o.away_team) AS away_c
  FROM one o LEFT JOIN lk ON lk.provider = o.provider AND lk.source_id = o.league_source
  LEFT JOIN amap h ON h.alias = o.home_team LEFT JOIN amap a ON a.alias = o.away_team
), dated AS (SELECT *, {date_expr} AS date FROM keyed)
SELECT *, CASE WHEN date IS NULL THEN home_c || '-' || away_c
               ELSE strftime(date, '%Y-%m-%d') || ' ' || home_c || '-' || away_c END AS game
FROM dated
"""


ZONELESS_SQL = (
    "CASE WHEN regexp_full_match(kickoff, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(kickoff, '%Y-%m-%d %H:%M:%S') END"
)

XG_SCHEDULE_SQL = f"""
SELECT league, season, game, game_id, date, home_team_id, home_c AS home_team, away_team_id, away_c AS away_team,
  home_score AS home_goals, away_score AS away_goals,
  TRY_CAST(trim(home_xg) AS DOUBLE) AS home_xg, TRY_CAST(trim(away_xg) AS DOUBLE) AS away_xg,
  status_code = 100 AS is_result,
  coalesce(home_xg IS NOT NULL AND home_xg <> '0', FALSE) OR coalesce(away_xg IS NOT NULL AND away_xg <> '0', FALSE) AS has_data
FROM ({_provider_rows_sql('xg', date_expr=ZONELESS_SQL.replace('kickoff', 'kickoff'))})
"""

SCORES_SCHEDULE_SQL = f"""
SELECT league, season, game, game_id, round, round AS week, date, home_c AS home_team, away_c AS away_team,
  CASE WHEN status_code = 100 THEN home_score END AS home_score,
  CASE WHEN status_code = 100 THEN away_score END AS away_score
FROM ({_provider_rows_sql('scores', date_expr='_utc')}) WHERE status_code IN (100, 0)
"""

EVENTS_SCHEDULE_SQL = f"""
SELECT league, season, game, game_id, date, home_team_id, home_c AS home_team, away_team_id, away_c AS away_team,
  home_score, away_score, status_code
FROM ({_provider_rows_sql('event_feed', earliest=True, date_expr='_utc')})
"""

REFERENCE_SCHEDULE_SQL = f"""
SELECT league, season, game, game_id, date, home_c AS home_team, away_c AS away_team, home_score, away_score,
  TRY_CAST(trim(home_xg) AS DOUBLE) AS home_xg, TRY_CAST(trim(away_xg) AS DOUBLE) AS away_xg
FROM ({_provider_rows_sql('ref_stats', date_expr='CAST(_utc AS DATE)')})
"""

SPORTS_SCHEDULE_SQL = f"""
WITH r AS ({_provider_rows_sql('sports', date_expr='_utc')}),
s AS (
  SELECT *, CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS sy FROM r
  WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
)
SELECT league,
  CASE WHEN coalesce(_style, 'split-year') = 'single-year' THEN CAST(sy AS VARCHAR)
       ELSE lpad(CAST(sy % 100 AS VARCHAR), 2, '0') || lpad(CAST((sy + 1) % 100 AS VARCHAR), 2, '0') END AS season,
  game, game_id, league_source AS league_id, date, home_c AS home_team, away_c AS away_team
FROM s
"""


def _provider_seasons_sql(provider: str, by_text: bool) -> str:
    from pitchframe.plans.seasons import SEASON_CODE_NORMALIZE_SQL

    keys = "n.league, n.season, n.season_text" if by_text else "n.league, n.season"
    return f"""
SELECT {keys}, count(DISTINCT f.game_id) AS n_games
FROM fixtures f JOIN ({SEASON_CODE_NORMALIZE_SQL}) n
  ON n.provider = f.provider AND n.league_source = f.league_source AND n.season_text = f.season_text
WHERE f.provider = '{provider}' AND n.league IS NOT NULL AND n.season IS NOT NULL
GROUP BY {keys}
"""


XG_SEASONS_SQL = _provider_seasons_sql("xg", by_text=False)
SCORES_SEASONS_SQL = _provider_seasons_sql("scores", by_text=True)

TEAM_XG_TABLE_SQL = f"""
WITH s AS (SELECT * FROM ({XG_SCHEDULE_SQL}) WHERE is_result),
t AS (
  SELECT league, season, home_team AS team, home_goals AS gf, away_goals AS ga, home_xg AS xf, away_xg AS xa FROM s
  UNION ALL SELECT league, season, away_team, away_goals, home_goals, away_xg, home_xg FROM s
)
SELECT league, season, team, count(*) AS played, sum(gf) AS goals_for, sum(ga) AS goals_against,
  sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points,
  sum(xf) AS xg_for, sum(xa) AS xg_against, sum(xf) - sum(xa) AS xg_diff
FROM t GROUP BY league, season, team
"""


def _cross_provider_sql() -> str:
    from pitchframe.plans.results import MATCH_RESULTS_TABLE_SQL

    sports_scores = (
        "(SELECT game_id, home_score, away_score FROM (SELECT *, row_number() OVER "
        "(PARTITION BY game_id ORDER BY fetched_at DESC) AS rn FROM fixtures WHERE provider = 'sports') WHERE rn = 1)"
    )
    return f"""
WITH k AS (
  SELECT game, 'results_csv' AS source, home_goals AS hg, away_goals AS ag FROM ({MATCH_RESULTS_TABLE_SQL})
  UNION ALL SELECT game, 'xg', home_goals, away_goals FROM ({XG_SCHEDULE_SQL})
  UNION ALL SELECT game, 'scores', home_score, away_score FROM ({SCORES_SCHEDULE_SQL})
  UNION ALL SELECT s.game, 'sports', x.home_score, x.away_score FROM ({SPORTS_SCHEDULE_SQL}) s
    LEFT JOIN {sports_scores} x ON x.game_id = s.game_id
  UNION ALL SELECT game, 'event_feed', home_score, away_score FROM ({EVENTS_SCHEDULE_SQL})
  UNION ALL SELECT game, 'ref_stats', home_score, away_score FROM ({REFERENCE_SCHEDULE_SQL})
)
SELECT game, CAST(count(DISTINCT source) AS INTEGER) AS n_providers, list_sort(list(DISTINCT source)) AS providers,
  count(*) AS n_rows,
  CASE WHEN count(DISTINCT CASE WHEN hg IS NOT NULL AND ag IS NOT NULL THEN (hg, ag) END) = 0 THEN NULL
       ELSE count(DISTINCT CASE WHEN hg IS NOT NULL AND ag IS NOT NULL THEN (hg, ag) END) = 1 END AS scores_agree
FROM k WHERE game IS NOT NULL GROUP BY game
"""


CROSS_PROVIDER_GAMES_SQL = _cross_provider_sql()
