"""Expected-goals provider: roster statistics, shots and the season totals built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions import casts as C
from pitchframe.functions.text import unescape_html
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.plans.schedules import xg_schedule
from pitchframe.sources.tables import Landing

# Shot codes of the expected-goals provider and their labels.  Any other code,
# including "Penalty", decodes to null.
BODY_PARTS = {"RightFoot": "Right Foot", "LeftFoot": "Left Foot", "Head": "Head", "OtherBodyPart": "Other"}
SITUATIONS = {
    "OpenPlay": "Open Play", "FromCorner": "From Corner", "SetPiece": "Set Piece",
    "DirectFreekick": "Direct Freekick",
}
RESULTS = {
    "MissedShots": "Missed Shot", "SavedShot": "Saved Shot", "BlockedShot": "Blocked Shot",
    "Goal": "Goal", "OwnGoal": "Own Goal", "ShotOnPost": "Shot On Post",
}


def decode_labels(code, labels: dict[str, str]):
    """Label of a code from a fixed map, null for unlisted codes."""
    lookup = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, code)


def _schedule_sides(schedule: DataFrame) -> DataFrame:
    return schedule.select("game_id", "league", "season", "game", "date", "home_team", "away_team")


def _side_team(side: str = "side"):
    return F.when(F.col(side) == "h", F.col("home_team")).when(F.col(side) == "a", F.col("away_team"))


def xg_player_match_stats(
    player_match_rows: DataFrame, fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Roster statistics per game, team and player for scheduled games, with keys and typed numbers."""
    return roster_stats(player_match_rows, fixtures, league_catalog, team_aliases).drop("_date")


def roster_stats(
    player_match_rows: DataFrame, fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Typed roster statistics of scheduled games, with the schedule date as ``_date``."""
    sched = _schedule_sides(xg_schedule(fixtures, league_catalog, team_aliases))
    rows = player_match_rows.join(sched, "game_id")
    return rows.select(
        "league", "season", "game",
        _side_team().alias("team"),
        unescape_html(F.col("player")).alias("player"),
        "game_id", "team_id", "player_id", "roster_id", "position",
        F.col("position_order").alias("position_id"),
        C.as_int(F.col("minutes")).alias("minutes"),
        C.as_int(F.col("goals")).alias("goals"),
        C.as_int(F.col("own_goals")).alias("own_goals"),
        C.as_int(F.col("shots")).alias("shots"),
        C.as_double(F.col("xg")).alias("xg"),
        C.as_double(F.col("xg_chain")).alias("xg_chain"),
        C.as_double(F.col("xg_buildup")).alias("xg_buildup"),
        C.as_int(F.col("assists")).alias("assists"),
        C.as_double(F.col("xa")).alias("xa"),
        C.as_int(F.col("key_passes")).alias("key_passes"),
        C.as_int(F.col("yellow_card")).alias("yellow_cards"),
        C.as_int(F.col("red_card")).alias("red_cards"),
        F.col("date").alias("_date"),
    )


def xg_player_match_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return xg_player_match_stats(t.player_match_rows, t.fixtures, t.league_catalog, t.team_aliases)


def xg_shot_events(
    shot_records: DataFrame, player_match_rows: DataFrame, fixtures: DataFrame,
    league_catalog: DataFrame, team_aliases: DataFrame,
) -> DataFrame:
    """One row per shot of a scheduled game, with decoded labels and the assister's player id.

    The assister is known only by name; it resolves within the shot's game to
    the roster entry of exactly that name, the greatest roster id winning.
    """
    shots = latest_per_key(shot_records, ["shot_id"], ["fetched_at"])
    sched = _schedule_sides(xg_schedule(fixtures, league_catalog, team_aliases))
    assisters = player_match_rows.groupBy("game_id", F.col("player").alias("assist_player")).agg(
        F.max(F.struct("roster_id", "player_id")).getField("player_id").alias("assist_player_id")
    )
    joined = (
        shots.join(sched, "game_id")
        .withColumnRenamed("player_assisted", "assist_player")
        .join(assisters, ["game_id", "assist_player"], "left")
    )
    return joined.select(
        "league", "season", "game",
        _side_team().alias("team"),
        "player", "game_id", "shot_id",
        C.as_long(F.col("player_id")).alias("player_id"),
        "assist_player", "assist_player_id",
        C.as_double(F.col("xg")).alias("xg"),
        C.as_double(F.col("x")).alias("location_x"),
        C.as_double(F.col("y")).alias("location_y"),
        C.as_int(F.col("minute")).alias("minute"),
        decode_labels(F.col("shot_type"), BODY_PARTS).alias("body_part"),
        decode_labels(F.col("situation"), SITUATIONS).alias("situation"),
        decode_labels(F.col("result"), RESULTS).alias("result"),
    )


def xg_shot_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return xg_shot_events(t.shot_records, t.player_match_rows, t.fixtures, t.league_catalog, t.team_aliases)


def player_season_minutes(stats: DataFrame) -> DataFrame:
    """Per league season and player: games, minutes, goals, shots, assists, xG, xA and xG per 90.

    The player's team is that of the latest game by schedule date (then
    greatest game id).
    """
    return stats.groupBy("league", "season", "player_id").agg(
        F.max(F.struct("_date", "game_id", "team")).getField("team").alias("team"),
        F.count_distinct("game_id").alias("games"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("shots").cast("bigint").alias("shots"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.sum("xg").alias("xg"),
        F.sum("xa").alias("xa"),
    ).withColumn(
        "xg_per90",
        F.when(F.col("minutes") > 0, F.col("xg") * 90 / F.col("minutes")),
    ).select(
        "league", "season", "player_id", "team", "games", "minutes", "goals", "shots", "assists",
        "xg", "xa", "xg_per90",
    )


def player_season_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return player_season_minutes(roster_stats(t.player_match_rows, t.fixtures, t.league_catalog, t.team_aliases))


def xg_player_season_stats(stats: DataFrame) -> DataFrame:
    """Season totals per player as one provider row would carry them.

    ``team_title`` lists every team the player appeared for, in order of first
    appearance, comma-separated; ``team`` is the first listed team, which the
    totals are credited to.
    """
    first_seen = stats.groupBy("league", "season", "player_id", "team").agg(
        F.min(F.struct("_date", "game_id")).alias("_first")
    )
    teams = first_seen.groupBy("league", "season", "player_id").agg(
        F.array_sort(F.collect_list(F.struct("_first", "team"))).alias("_teams")
    ).select(
        "league", "season", "player_id",
        F.concat_ws(",", F.transform("_teams", lambda t: t["team"])).alias("team_title"),
        F.col("_teams")[0]["team"].alias("team"),
    )
    totals = stats.groupBy("league", "season", "player_id").agg(
        F.max("player").alias("player"),
        F.mode("position", True).alias("position"),
        F.count_distinct("game_id").alias("matches"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("xg").alias("xg"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.sum("xa").alias("xa"),
        F.sum("shots").cast("bigint").alias("shots"),
        F.sum("key_passes").cast("bigint").alias("key_passes"),
        F.sum("yellow_cards").cast("bigint").alias("yellow_cards"),
        F.sum("red_cards").cast("bigint").alias("red_cards"),
        F.sum("xg_chain").alias("xg_chain"),
        F.sum("xg_buildup").alias("xg_buildup"),
    )
    return teams.join(totals, ["league", "season", "player_id"])


def xg_player_season_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return xg_player_season_stats(roster_stats(t.player_match_rows, t.fixtures, t.league_catalog, t.team_aliases))


def xg_team_match_stats(shots: DataFrame, stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per game with eight metrics for each side.

    Per side: goals (schedule), xg and shots (shot rows), np_xg and
    np_xg_difference (shots other than penalties, own and the opponent's),
    key_passes, xa and xg_chain (roster rows).  Sides are paired into
    ``home_*`` and ``away_*`` columns with one conditional aggregate.
    """
    by_shots = shots.groupBy("game_id", "side").agg(
        F.sum("xg").alias("xg"),
        F.sum(F.when(~F.col("penalty"), F.col("xg")).otherwise(0.0)).alias("np_xg"),
        F.count(F.lit(1)).alias("shots"),
    )
    by_roster = stats.groupBy("game_id", "side").agg(
        F.sum("key_passes").alias("key_passes"), F.sum("xa").alias("xa"), F.sum("xg_chain").alias("xg_chain"),
    )
    metrics = ["xg", "np_xg", "shots", "key_passes", "xa", "xg_chain"]
    sides = by_shots.join(by_roster, ["game_id", "side"], "full_outer")
    paired = sides.groupBy("game_id").agg(*[
        F.max(F.when(F.col("side") == s, F.col(m))).alias(f"{p}_{m}")
        for s, p in (("h", "home"), ("a", "away")) for m in metrics
    ])
    out = schedule.select(
        "league", "season", "game", "game_id", "date", "home_team", "away_team", "home_goals", "away_goals"
    ).join(paired, "game_id", "left")
    return out.withColumns({
        "home_np_xg_difference": F.col("home_np_xg") - F.col("away_np_xg"),
        "away_np_xg_difference": F.col("away_np_xg") - F.col("home_np_xg"),
    })


def xg_team_match_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    sched = xg_schedule(t.fixtures, t.league_catalog, t.team_aliases).filter("has_data")
    shots = latest_per_key(t.shot_records, ["shot_id"], ["fetched_at"]).select(
        "game_id", "side",
        C.as_double(F.col("xg")).alias("xg"),
        (F.col("situation") == "Penalty").alias("penalty"),
    )
    stats = t.player_match_rows.select(
        "game_id", "side",
        C.as_int(F.col("key_passes")).alias("key_passes"),
        C.as_double(F.col("xa")).alias("xa"),
        C.as_double(F.col("xg_chain")).alias("xg_chain"),
    )
    return xg_team_match_stats(shots, stats, sched)


# Reference SQL (DuckDB) stating what the jobs above return.
def _labels_sql(col: str, labels: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
    return f"(CASE {col} {whens} END)"


SHOT_COLUMNS = (
    "game_id", "side", "minute", "player", "player_id", "player_assisted", "xg", "x", "y", "shot_type",
    "situation", "result", "fetched_at",
)


def _xg_shot_events_sql() -> str:
    from pitchframe.plans.schedules import XG_SCHEDULE_SQL

    # Ties on the landing time go to the greatest row, fields compared in table order.
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in SHOT_COLUMNS)

    return f"""
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shot_id ORDER BY fetched_at DESC, {rest}) AS rn
                 FROM shot_records)
  WHERE rn = 1
), a AS (
  SELECT game_id, player AS assist_player, arg_max(player_id, roster_id) AS assist_player_id
  FROM player_match_rows GROUP BY game_id, player
)
SELECT g.league, g.season, g.game,
  CASE s.side WHEN 'h' THEN g.home_team WHEN 'a' THEN g.away_team END AS team,
  s.player, s.game_id, s.shot_id, TRY_CAST(trim(s.player_id) AS BIGINT) AS player_id,
  s.player_assisted AS assist_player, a.assist_player_id,
  TRY_CAST(trim(s.xg) AS DOUBLE) AS xg, TRY_CAST(trim(s.x) AS DOUBLE) AS location_x,
  TRY_CAST(trim(s.y) AS DOUBLE) AS location_y, TRY_CAST(trim(s.minute) AS INTEGER) AS minute,
  {_labels_sql('s.shot_type', BODY_PARTS)} AS body_part,
  {_labels_sql('s.situation', SITUATIONS)} AS situation,
  {_labels_sql('s.result', RESULTS)} AS result
FROM s JOIN ({XG_SCHEDULE_SQL}) g ON g.game_id = s.game_id
LEFT JOIN a ON a.game_id = s.game_id AND a.assist_player = s.player_assisted
"""


XG_SHOT_EVENTS_SQL = _xg_shot_events_sql()


def _player_season_minutes_sql() -> str:
    from pitchframe.plans.schedules import XG_SCHEDULE_SQL

    return f"""
WITH r AS (
  SELECT g.league, g.season, g.date, r.game_id, r.player_id,
    CASE r.side WHEN 'h' THEN g.home_team WHEN 'a' THEN g.away_team END AS team,
    TRY_CAST(trim(r.minutes) AS INTEGER) AS minutes, TRY_CAST(trim(r.goals) AS INTEGER) AS goals,
    TRY_CAST(trim(r.shots) AS INTEGER) AS shots, TRY_CAST(trim(r.assists) AS INTEGER) AS assists,
    TRY_CAST(trim(r.xg) AS DOUBLE) AS xg, TRY_CAST(trim(r.xa) AS DOUBLE) AS xa
  FROM player_match_rows r JOIN ({XG_SCHEDULE_SQL}) g ON g.game_id = r.game_id
)
SELECT league, season, player_id, arg_max(team, (date, game_id)) AS team, count(DISTINCT game_id) AS games,
  sum(minutes) AS minutes, sum(goals) AS goals, sum(shots) AS shots, sum(assists) AS assists,
  sum(xg) AS xg, sum(xa) AS xa,
  CASE WHEN sum(minutes) > 0 THEN sum(xg) * 90 / sum(minutes) END AS xg_per90
FROM r GROUP BY league, season, player_id
"""


PLAYER_SEASON_MINUTES_SQL = _player_season_minutes_sql()


def _xg_team_match_stats_sql() -> str:
    from pitchframe.plans.schedules import XG_SCHEDULE_SQL

    rest = ", ".join(f"{c} DESC NULLS LAST" for c in SHOT_COLUMNS)
    metrics = ("xg", "np_xg", "shots", "key_passes", "xa", "xg_chain")
    paired = ",\n  ".join(
        f"max(CASE WHEN side = '{s}' THEN {m} END) AS {p}_{m}"
        for s, p in (("h", "home"), ("a", "away")) for m in metrics
    )
    return f"""
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shot_id ORDER BY fetched_at DESC, {rest}) AS rn
                 FROM shot_records)
  WHERE rn = 1
), bs AS (
  SELECT game_id, side, sum(TRY_CAST(trim(xg) AS DOUBLE)) AS xg,
    sum(CASE WHEN NOT (situation = 'Penalty') THEN TRY_CAST(trim(xg) AS DOUBLE) ELSE 0.0 END) AS np_xg,
    count(*) AS shots
  FROM s GROUP BY game_id, side
), br AS (
  SELECT game_id, side, sum(TRY_CAST(trim(key_passes) AS INTEGER)) AS key_passes,
    sum(TRY_CAST(trim(xa) AS DOUBLE)) AS xa, sum(TRY_CAST(trim(xg_chain) AS DOUBLE)) AS xg_chain
  FROM player_match_rows GROUP BY game_id, side
), sides AS (
  SELECT coalesce(bs.game_id, br.game_id) AS game_id, coalesce(bs.side, br.side) AS side,
    bs.xg, bs.np_xg, bs.shots, br.key_passes, br.xa, br.xg_chain
  FROM bs FULL OUTER JOIN br ON bs.game_id = br.game_id AND bs.side = br.side
), p AS (
  SELECT game_id,
  {paired}
  FROM sides GROUP BY game_id
)
SELECT g.league, g.season, g.game, g.game_id, g.date, g.home_team, g.away_team, g.home_goals, g.away_goals,
  p.* EXCLUDE (game_id),
  p.home_np_xg - p.away_np_xg AS home_np_xg_difference, p.away_np_xg - p.home_np_xg AS away_np_xg_difference
FROM ({XG_SCHEDULE_SQL}) g LEFT JOIN p ON p.game_id = g.game_id
WHERE g.has_data
"""


XG_TEAM_MATCH_STATS_SQL = _xg_team_match_stats_sql()
