"""How hard teams pressed and how often they passed close to goal, from the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators import dimensions as dims
from pitchframe.plans.events import MATCH_EVENT_TABLE_SQL, newest_polls, newest_snapshots
from pitchframe.plans.schedules import events_schedule
from pitchframe.sources.tables import Landing

# Coordinates run from 0 to 100 towards the opponent's goal.
PITCH_LENGTH, PITCH_WIDTH = 105, 68
DEEP_METRES = 18.288
# Passes count up to this x, defensive actions from DEFENDS_FROM on: the same part of the pitch seen by each side.
BUILDS_UP_TO, DEFENDS_FROM = 60, 40


def event_pressing_stats(
    match_events: DataFrame, match_heads: DataFrame, fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Two rows for each scheduled game, also for a team without events.

    ``ppda`` is the opponent's passes before its attacking third for each tackle,
    interception, challenge or foul against them; null without any.
    """
    kind = F.col("type")
    defends = kind.isin("Tackle", "Interception", "Challenge") | ((kind == "Foul") & (F.col("outcome_type") == "Unsuccessful"))
    to_goal = F.hypot((100 - F.col("end_x")) * PITCH_LENGTH / 100, (50 - F.col("end_y")) * PITCH_WIDTH / 100)
    deep = (kind == "Pass") & (F.col("outcome_type") == "Successful") & (to_goal <= DEEP_METRES)
    crossed = F.exists(F.coalesce("qualifiers", F.array().cast("array<struct<type:string,value:string>>")), lambda q: q["type"] == "Cross")
    counts = newest_snapshots(match_events).groupBy("game_id", "team_id").agg(
        F.count_if((kind == "Pass") & (F.col("x") <= BUILDS_UP_TO)).alias("passes"),
        F.count_if(defends & (F.col("x") >= DEFENDS_FROM)).alias("defensive_actions"),
        F.count_if(deep & ~F.coalesce(crossed, F.lit(False))).alias("deep_completions"),
    )
    heads = match_heads.select("game_id", "fetched_at", "home_team_id", "home_team", "away_team_id", "away_team")
    heads = heads.join(dims.bounded_broadcast(newest_polls(match_events)), ["game_id", "fetched_at"], "left_semi").dropDuplicates(["game_id"])
    sides = dims.canonical_teams(heads, team_aliases, "home_team", "away_team").select("game_id", F.explode(F.array(*[
        F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_team").alias("team"), F.col(f"{other}_team_id").alias("other_id"))
        for own, other in (("home", "away"), ("away", "home"))
    ])).alias("s")).select("game_id", "s.*")
    games = events_schedule(fixtures, league_catalog, team_aliases).select("game_id", "league", "season", "game")
    allowed = counts.select("game_id", F.col("team_id").alias("other_id"), F.col("passes").alias("passes_allowed"))
    return (
        sides.join(games, "game_id")
        .join(counts.drop("passes"), ["game_id", "team_id"], "left")
        .join(allowed, ["game_id", "other_id"], "left")
        .na.fill(0, ["passes_allowed", "defensive_actions", "deep_completions"])
        .select(
            "league", "season", "game", "game_id", "team_id", "team", "passes_allowed", "defensive_actions",
            F.when(F.col("defensive_actions") > 0, F.col("passes_allowed") / F.col("defensive_actions")).alias("ppda"),
            "deep_completions",
        )
    )


def event_pressing_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return event_pressing_stats(t.match_events, t.match_heads, t.fixtures, t.league_catalog, t.team_aliases)


# Reference SQL (DuckDB) stating what the job returns.
EVENT_PRESSING_STATS_SQL = f"""
WITH e AS MATERIALIZED ({MATCH_EVENT_TABLE_SQL}), a AS (
  SELECT DISTINCT alias, last_value(team) OVER (PARTITION BY alias ORDER BY list_pos, team
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS team
  FROM team_aliases WHERE alias IS NOT NULL AND team IS NOT NULL
), h AS (
  SELECT DISTINCT game_id, home_team_id, home_team, away_team_id, away_team FROM match_heads
  WHERE (game_id, fetched_at) IN (SELECT (game_id, max(fetched_at)) FROM match_events GROUP BY game_id)
), s AS (
  SELECT game_id, home_team_id AS team_id, home_team AS name, away_team_id AS other_id FROM h
  UNION ALL SELECT game_id, away_team_id, away_team, home_team_id FROM h
), c AS (
  SELECT any_value(e.league) AS league, any_value(e.season) AS season, any_value(e.game) AS game, s.game_id, s.team_id,
    any_value(coalesce(a.team, s.name)) AS team,
    count(*) FILTER (e.team_id = s.other_id AND type = 'Pass' AND x <= 60) AS passes_allowed,
    count(*) FILTER (e.team_id = s.team_id AND x >= 40 AND (type IN ('Tackle', 'Interception', 'Challenge')
      OR (type = 'Foul' AND outcome_type = 'Unsuccessful'))) AS defensive_actions,
    count(*) FILTER (e.team_id = s.team_id AND type = 'Pass' AND outcome_type = 'Successful'
      AND sqrt(power((100 - end_x) * 1.05, 2) + power((50 - end_y) * 0.68, 2)) <= 18.288
      AND NOT list_contains([q.type FOR q IN qualifiers], 'Cross')) AS deep_completions
  FROM s JOIN e ON e.game_id = s.game_id LEFT JOIN a ON a.alias = s.name GROUP BY s.game_id, s.team_id
)
SELECT *, CASE WHEN defensive_actions > 0 THEN passes_allowed / defensive_actions END AS ppda FROM c
"""
