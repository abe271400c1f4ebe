"""League tables, team match logs and season totals computed from landed fixtures.

Every job here turns one game row into two team rows (``explode`` of a
two-element array, no shuffle) and then aggregates per league, season and
team.  Spark combines the sums map-side, so a league or a team holding a large
share of the games never lands whole in one task; the only window runs over
the finished table, whose size the number of teams in a season bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions import seasons as S
from pitchframe.operators import dimensions as dims
from pitchframe.plans.schedules import (
    _provider_seasons,
    reference_schedule,
    requested_team_names,
    scores_schedule,
)
from pitchframe.plans.seasons import with_league_and_season
from pitchframe.sources.tables import Landing

# The statistics site's own id of its page that lists several leagues together.
COMBINED_LEAGUE_SOURCE = "Big 5 European Leagues Combined"
REFERENCE_PROVIDER = "ref_stats"


def team_rows(games: DataFrame, keys: list[str], sides: dict[str, tuple[str, str]]) -> DataFrame:
    """Two rows per game, one per team, with home-side columns swapped for the away row.

    ``sides`` maps an output column to its (home-row source, away-row source).
    Each row also gets ``venue`` (``Home``/``Away``).
    """

    def side(venue: str, pick: int) -> Column:
        return F.struct(
            F.lit(venue).alias("venue"),
            *[F.col(src[pick]).alias(name) for name, src in sides.items()],
        )

    return games.select(*keys, F.explode(F.array(side("Home", 0), side("Away", 1))).alias("_s")).select(
        *keys, "_s.*"
    )


def _result(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, "W").when(gf == ga, "D").when(gf < ga, "L")


def league_table(schedule: DataFrame) -> DataFrame:
    """Standings per league and season from finished games.

    Played, won, drawn, lost, goals for and against, goal difference and points
    (three for a win, one for a draw), with the position ordered by points,
    goal difference, goals scored and then team name.  Games of leagues that are
    not in the catalog belong to no table.
    """
    played = schedule.filter(
        F.col("league").isNotNull() & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    )
    rows = team_rows(
        played, ["league", "season"],
        {"team": ("home_team", "away_team"), "gf": ("home_score", "away_score"), "ga": ("away_score", "home_score")},
    )
    res = _result(F.col("gf"), F.col("ga"))
    table = rows.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).cast("int").alias("mp"),
        F.sum((res == "W").cast("int")).cast("int").alias("w"),
        F.sum((res == "D").cast("int")).cast("int").alias("d"),
        F.sum((res == "L").cast("int")).cast("int").alias("l"),
        F.sum("gf").cast("int").alias("gf"),
        F.sum("ga").cast("int").alias("ga"),
    )
    table = table.withColumns({
        "gd": F.col("gf") - F.col("ga"),
        "pts": F.col("w") * 3 + F.col("d"),
    })
    w = Window.partitionBy("league", "season").orderBy(
        F.col("pts").desc(), F.col("gd").desc(), F.col("gf").desc(), F.col("team").asc_nulls_last()
    )
    return table.withColumn("position", F.row_number().over(w).cast("int")).select(
        "league", "season", "position", "team", "mp", "w", "d", "l", "gf", "ga", "gd", "pts"
    )


def scores_league_table(fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """League standings per season from the scores provider's finished games.

    The provider groups a season's standings; a league season here is one
    group, the whole league, so the table is its first and only group.
    """
    return league_table(scores_schedule(fixtures, league_catalog, team_aliases))


def scores_league_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return scores_league_table(t.fixtures, t.league_catalog, t.team_aliases)


def results_league_table(match_results: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """League standings per season from the full-time scores of the landed result files."""
    from pitchframe.plans.results import match_results_table

    games = match_results_table(match_results, league_catalog, team_aliases).select(
        "league", "season", "home_team", "away_team",
        F.col("home_goals").alias("home_score"), F.col("away_goals").alias("away_score"),
    )
    return league_table(games)


def results_league_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return results_league_table(t.match_results, t.league_catalog, t.team_aliases)


# Statistics-site match-log types this job offers, and whether they have an
# opponent ("against") form.
TEAM_MATCH_LOG_TYPES = {"schedule": False, "standard": True}


def reference_team_match_logs(
    fixtures: DataFrame,
    league_catalog: DataFrame,
    team_aliases: DataFrame,
    stat_type: str = "schedule",
    opponent_stats: bool = False,
    teams: list[str] | None = None,
) -> DataFrame:
    """Per team and game of the statistics site, its match-log row, for or against.

    ``schedule`` gives the fixture view: venue, opponent, result, goals and
    expected goals for and against.  ``standard`` gives the team's own totals
    (goals, expected goals) or, with ``opponent_stats``, what the opponent
    produced against it.  A team's log holds only games of the competition
    the row belongs to, so other competitions never mix into a league log.
    ``teams`` restricts the output to those exact (canonical) names.
    """
    if stat_type not in TEAM_MATCH_LOG_TYPES:
        raise ValueError(f"stat_type must be one of {sorted(TEAM_MATCH_LOG_TYPES)}, not {stat_type!r}")
    if opponent_stats and not TEAM_MATCH_LOG_TYPES[stat_type]:
        raise ValueError(f"stat_type {stat_type!r} has no opponent form")
    sched = reference_schedule(fixtures, league_catalog, team_aliases).filter(F.col("league").isNotNull())
    rows = team_rows(
        sched, ["league", "season", "game", "game_id", "date"],
        {
            "team": ("home_team", "away_team"), "opponent": ("away_team", "home_team"),
            "gf": ("home_score", "away_score"), "ga": ("away_score", "home_score"),
            "xg": ("home_xg", "away_xg"), "xga": ("away_xg", "home_xg"),
        },
    )
    if teams is not None:
        rows = rows.filter(F.col("team").isin(teams))
    keys = ["league", "season", "team", "game", "game_id", "date"]
    if stat_type == "schedule":
        return rows.select(
            *keys, "venue", "opponent", _result(F.col("gf"), F.col("ga")).alias("result"),
            "gf", "ga", "xg", "xga",
        )
    mine, theirs = ("ga", "xga") if opponent_stats else ("gf", "xg")
    return rows.select(
        *keys, "venue", "opponent",
        F.lit("against" if opponent_stats else "for").alias("side"),
        F.col(mine).alias("goals"), F.col(theirs).alias("xg"),
    )


def reference_team_match_logs_job(
    spark: SparkSession, root: str, stat_type: str = "schedule", opponent_stats: bool = False,
    team: str | None = None,
) -> DataFrame:
    t = Landing(spark, root)
    names = requested_team_names(spark, team, t.team_aliases) if team else None
    return reference_team_match_logs(t.fixtures, t.league_catalog, t.team_aliases, stat_type, opponent_stats, names)


def reference_team_season_stats(
    fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame, opponent_stats: bool = False
) -> DataFrame:
    """Team season totals of the statistics site, for the team or against it.

    Games played and, from finished games, wins, draws, losses, goals and
    expected goals; with ``opponent_stats`` the goals and expected goals are
    those conceded.  Rows carry the league of each game, so a team listed on a
    page covering several leagues is credited to its own league.
    """
    logs = reference_team_match_logs(fixtures, league_catalog, team_aliases, "schedule")
    done = F.col("gf").isNotNull() & F.col("ga").isNotNull()
    goals, xg = ("ga", "xga") if opponent_stats else ("gf", "xg")
    return logs.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).cast("int").alias("games"),
        F.sum(done.cast("int")).cast("int").alias("played"),
        F.sum((F.col("result") == "W").cast("int")).cast("int").alias("wins"),
        F.sum((F.col("result") == "D").cast("int")).cast("int").alias("draws"),
        F.sum((F.col("result") == "L").cast("int")).cast("int").alias("losses"),
        F.sum(goals).cast("int").alias("goals"),
        F.sum(xg).alias("xg"),
    ).withColumn("side", F.lit("against" if opponent_stats else "for"))


def reference_team_season_stats_job(spark: SparkSession, root: str, opponent_stats: bool = False) -> DataFrame:
    t = Landing(spark, root)
    return reference_team_season_stats(t.fixtures, t.league_catalog, t.team_aliases, opponent_stats)


def reference_seasons(fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Seasons of each statistics-site competition with their spelling, game count and date span.

    A season spelt two ways by the site gives one row per spelling.
    """
    counts = _provider_seasons(fixtures, league_catalog, REFERENCE_PROVIDER, by_text=True)
    sched = reference_schedule(fixtures, league_catalog, team_aliases)
    span = sched.filter(F.col("league").isNotNull()).groupBy("league", "season").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    return counts.join(span, ["league", "season"], "left").select(
        "league", "season", "season_text", "n_games", "first_date", "last_date"
    )


def reference_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return reference_seasons(t.fixtures, t.league_catalog, t.team_aliases)


def reference_leagues(fixtures: DataFrame, league_catalog: DataFrame, split_combined: bool = False) -> DataFrame:
    """Competitions of the statistics site with their first and last season present.

    One row per canonical league the site offers.  The site's combined page
    is a league of its own unless ``split_combined`` is set; then it is
    dropped, because each member league is already listed on its own.
    """
    dim = dims.league_dimension(league_catalog).filter(F.col("provider") == REFERENCE_PROVIDER)
    leagues = dim.groupBy("league").agg(F.min("source_id").alias("source_id"))
    if split_combined:
        leagues = leagues.filter(F.col("source_id") != COMBINED_LEAGUE_SOURCE)
    rows = fixtures.filter(F.col("provider") == REFERENCE_PROVIDER).select(
        "provider", "league_source", "season_text", "game_id"
    )
    # Order each season by the style its code was written in (the style of the
    # provider's league id), so codes of both styles in one league still sort.
    keyed = with_league_and_season(rows, league_catalog).filter(
        F.col("league").isNotNull() & F.col("season").isNotNull()
    )
    seasons = keyed.groupBy("league", "season").agg(
        F.max("style").alias("style"), F.count_distinct("game_id").alias("n_games")
    )
    order = F.struct(S.season_first_year(F.col("season"), F.col("style")).alias("y"), F.col("season").alias("s"))
    first_last = seasons.groupBy("league").agg(
        F.min_by("season", order).alias("first_season"),
        F.max_by("season", order).alias("last_season"),
        F.count(F.lit(1)).cast("int").alias("n_seasons"),
        F.sum("n_games").alias("n_games"),
    )
    return leagues.join(first_last, "league", "left").select(
        "league", "source_id", "first_season", "last_season",
        F.coalesce(F.col("n_seasons"), F.lit(0)).alias("n_seasons"),
        F.coalesce(F.col("n_games"), F.lit(0)).alias("n_games"),
    )


def reference_leagues_job(spark: SparkSession, root: str, split_combined: bool = False) -> DataFrame:
    t = Landing(spark, root)
    return reference_leagues(t.fixtures, t.league_catalog, split_combined)


# Reference SQL (DuckDB) stating what the jobs above return.
def _league_table_sql(schedule_sql: str) -> str:
    return f"""
WITH s AS (
  SELECT * FROM ({schedule_sql}) WHERE league IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
),
t AS (
  SELECT league, season, home_team AS team, home_score AS gf, away_score AS ga FROM s
  UNION ALL SELECT league, season, away_team, away_score, home_score FROM s
), g AS (
  SELECT league, season, team, CAST(count(*) AS INTEGER) AS mp,
    CAST(sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS INTEGER) AS w,
    CAST(sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS INTEGER) AS d,
    CAST(sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS INTEGER) AS l,
    CAST(sum(gf) AS INTEGER) AS gf, CAST(sum(ga) AS INTEGER) AS ga
  FROM t GROUP BY league, season, team
)
SELECT league, season,
  CAST(row_number() OVER (PARTITION BY league, season
       ORDER BY w * 3 + d DESC, gf - ga DESC, gf DESC, team ASC NULLS LAST) AS INTEGER) AS position,
  team, mp, w, d, l, gf, ga, gf - ga AS gd, w * 3 + d AS pts
FROM g
"""


def _scores_league_table_sql() -> str:
    from pitchframe.plans.schedules import SCORES_SCHEDULE_SQL

    return _league_table_sql(SCORES_SCHEDULE_SQL)


SCORES_LEAGUE_TABLE_SQL = _scores_league_table_sql()


def _results_league_table_sql() -> str:
    from pitchframe.plans.results import MATCH_RESULTS_TABLE_SQL

    return _league_table_sql(
        "SELECT league, season, home_team, away_team, home_goals AS home_score, away_goals AS away_score "
        f"FROM ({MATCH_RESULTS_TABLE_SQL})"
    )


RESULTS_LEAGUE_TABLE_SQL = _results_league_table_sql()


def _team_season_stats_sql(opponent_stats: bool = False) -> str:
    from pitchframe.plans.schedules import REFERENCE_SCHEDULE_SQL

    goals, xg = ("ga", "xga") if opponent_stats else ("gf", "xg")
    side = "against" if opponent_stats else "for"
    return f"""
WITH s AS (SELECT * FROM ({REFERENCE_SCHEDULE_SQL}) WHERE league IS NOT NULL),
t AS (
  SELECT league, season, home_team AS team, home_score AS gf, away_score AS ga, home_xg AS xg, away_xg AS xga FROM s
  UNION ALL SELECT league, season, away_team, away_score, home_score, away_xg, home_xg FROM s
)
SELECT league, season, team, CAST(count(*) AS INTEGER) AS games,
  CAST(sum(CASE WHEN gf IS NOT NULL AND ga IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS played,
  CAST(sum(CASE WHEN gf > ga THEN 1 WHEN gf <= ga THEN 0 END) AS INTEGER) AS wins,
  CAST(sum(CASE WHEN gf = ga THEN 1 WHEN gf <> ga THEN 0 END) AS INTEGER) AS draws,
  CAST(sum(CASE WHEN gf < ga THEN 1 WHEN gf >= ga THEN 0 END) AS INTEGER) AS losses,
  CAST(sum({goals}) AS INTEGER) AS goals, sum({xg}) AS xg, '{side}' AS side
FROM t GROUP BY league, season, team
"""


REFERENCE_TEAM_SEASON_STATS_SQL = _team_season_stats_sql()


def _team_match_logs_sql() -> str:
    from pitchframe.plans.schedules import REFERENCE_SCHEDULE_SQL

    cols = "league, season, {team} AS team, game, game_id, date, '{venue}' AS venue, {opp} AS opponent, " \
           "{gf} AS gf, {ga} AS ga, {xg} AS xg, {xga} AS xga"
    home = cols.format(team="home_team", venue="Home", opp="away_team", gf="home_score", ga="away_score",
                       xg="home_xg", xga="away_xg")
    away = cols.format(team="away_team", venue="Away", opp="home_team", gf="away_score", ga="home_score",
                       xg="away_xg", xga="home_xg")
    return f"""
WITH s AS (SELECT * FROM ({REFERENCE_SCHEDULE_SQL}) WHERE league IS NOT NULL),
t AS (SELECT {home} FROM s UNION ALL SELECT {away} FROM s)
SELECT league, season, team, game, game_id, date, venue, opponent,
  CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' WHEN gf < ga THEN 'L' END AS result, gf, ga, xg, xga
FROM t
"""


REFERENCE_TEAM_MATCH_LOGS_SQL = _team_match_logs_sql()


def _reference_seasons_sql() -> str:
    from pitchframe.plans.schedules import REFERENCE_SCHEDULE_SQL, _provider_seasons_sql

    return f"""
WITH c AS ({_provider_seasons_sql(REFERENCE_PROVIDER, by_text=True)}),
s AS (SELECT league, season, min(date) AS first_date, max(date) AS last_date
      FROM ({REFERENCE_SCHEDULE_SQL}) WHERE league IS NOT NULL GROUP BY league, season)
SELECT c.league, c.season, c.season_text, c.n_games, s.first_date, s.last_date
FROM c LEFT JOIN s ON s.league = c.league AND s.season = c.season
"""


REFERENCE_SEASONS_SQL = _reference_seasons_sql()


def _reference_leagues_sql(split_combined: bool = False) -> str:
    from pitchframe.plans.catalog import LEAGUE_DIMENSION_SQL
    from pitchframe.plans.seasons import _league_lookup_sql, season_code_sql

    drop = f"AND source_id <> '{COMBINED_LEAGUE_SOURCE}'" if split_combined else ""
    first_year = (
        "CASE WHEN style = 'single-year' THEN CAST(season AS INTEGER) "
        "WHEN CAST(substr(season, 1, 2) AS INTEGER) >= 69 THEN 1900 + CAST(substr(season, 1, 2) AS INTEGER) "
        "ELSE 2000 + CAST(substr(season, 1, 2) AS INTEGER) END"
    )
    return f"""
WITH d AS ({LEAGUE_DIMENSION_SQL}),
l AS (SELECT league, min(source_id) AS source_id FROM d WHERE provider = '{REFERENCE_PROVIDER}' GROUP BY league),
lk AS {_league_lookup_sql()},
r AS (
  SELECT f.game_id, lk.league, lk.style, {season_code_sql('f.season_text', 'lk.style', 'f.provider')} AS season
  FROM fixtures f LEFT JOIN lk ON lk.provider = f.provider AND lk.source_id = f.league_source
  WHERE f.provider = '{REFERENCE_PROVIDER}'
),
s AS (
  SELECT league, season, max(style) AS style, count(DISTINCT game_id) AS n_games
  FROM r WHERE league IS NOT NULL AND season IS NOT NULL GROUP BY league, season
),
fl AS (
  SELECT league, arg_min(season, ({first_year}, season)) AS first_season,
    arg_max(season, ({first_year}, season)) AS last_season,
    CAST(count(*) AS INTEGER) AS n_seasons, sum(n_games) AS n_games
  FROM s GROUP BY league
)
SELECT l.league, l.source_id, fl.first_season, fl.last_season,
  coalesce(fl.n_seasons, 0) AS n_seasons, coalesce(fl.n_games, 0) AS n_games
FROM l LEFT JOIN fl ON fl.league = l.league
WHERE TRUE {drop}
"""


REFERENCE_LEAGUES_SQL = _reference_leagues_sql()
