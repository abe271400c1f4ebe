"""What the shots of a game deserved: expected points, and goals without penalties.

Each shot scores by its own chance, independently of the others.  The number of goals of
a side then has a distribution that is built up shot by shot in an array, and two such
arrays give the chances of a win and a draw.  A game has a few dozen shots, so this stays
one expression per game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions import casts as C
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.plans.pressing import event_pressing_stats
from pitchframe.plans.schedules import xg_schedule
from pitchframe.plans.xg import roster_stats, xg_player_season_stats, xg_team_match_stats_job
from pitchframe.sources.tables import Landing

WIN, DRAW = 3, 1


def goal_chances(shots: Column) -> Column:
    """Chance of scoring 0, 1, 2, ... goals from shots with the given chances."""
    none = F.array(F.lit(0.0))

    def one_more(chances: Column, p: Column) -> Column:
        return F.zip_with(F.concat(chances, none), F.concat(none, chances), lambda miss, hit: miss * (1 - p) + hit * p)

    return F.aggregate(F.coalesce(shots, F.array().cast("array<double>")), F.array(F.lit(1.0)), one_more)


def deserved_points(own: Column, other: Column) -> Column:
    """Expected points of the side whose goals are distributed as ``own``."""
    zero = F.lit(0.0)

    def one_more(state: Column, goals: Column) -> Column:
        mine, theirs = F.coalesce(goals["own"], zero), F.coalesce(goals["other"], zero)
        return F.struct(
            (state["points"] + mine * (WIN * state["fewer"] + DRAW * theirs)).alias("points"),
            (state["fewer"] + theirs).alias("fewer"),
        )

    start = F.struct(zero.alias("points"), zero.alias("fewer"))
    return F.aggregate(F.arrays_zip(own.alias("own"), other.alias("other")), start, one_more, lambda s: s["points"])


def counted_shots(shot_records: DataFrame) -> DataFrame:
    """One row for each shot by a known side with a proper chance; own goals don't count."""
    xg = C.as_double(F.col("xg"))
    situation, result = F.coalesce("situation", F.lit("")), F.coalesce("result", F.lit(""))
    shots = latest_per_key(shot_records, ["shot_id"], ["fetched_at"])
    return shots.filter((result != "OwnGoal") & F.col("side").isin("h", "a") & xg.between(0, 1)).select(
        "game_id", "side", C.as_long(F.col("player_id")).alias("player_id"), xg.alias("xg"),
        (situation == "Penalty").alias("penalty"), (result == "Goal").alias("goal"),
    )


def side_chances(shot_records: DataFrame, schedule: DataFrame) -> DataFrame:
    """Two rows for each finished game with shots: points won and deserved, and goals without penalties."""
    shots = counted_shots(shot_records)
    open_play = ~F.col("penalty")
    games = shots.groupBy("game_id").agg(*[
        value.alias(f"{side}_{name}") for side in ("h", "a") for name, value in (
            ("shots", F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("xg"))))),
            ("np_goals", F.count_if((F.col("side") == side) & open_play & F.col("goal"))),
            ("np_xg", F.coalesce(F.sum(F.when((F.col("side") == side) & open_play, F.col("xg"))), F.lit(0.0))),
        )
    ])
    known = schedule.filter("is_result").dropna(subset=["league", "season", "home_team", "away_team", "home_goals", "away_goals"])
    games = known.join(games, "game_id").withColumns({f"{s}_chances": goal_chances(F.col(f"{s}_shots")) for s in ("h", "a")})

    def side(own: str, other: str, team: str, goals: str, against: str) -> Column:
        won = F.when(F.col(goals) > F.col(against), WIN).when(F.col(goals) == F.col(against), DRAW).otherwise(0)
        return F.struct(
            F.col(team).alias("team"), F.lit(own).alias("side"), won.alias("points"),
            deserved_points(F.col(f"{own}_chances"), F.col(f"{other}_chances")).alias("expected_points"),
            F.col(f"{own}_np_goals").alias("np_goals"), F.col(f"{own}_np_xg").alias("np_xg"),
        )

    sides = F.array(side("h", "a", "home_team", "home_goals", "away_goals"), side("a", "h", "away_team", "away_goals", "home_goals"))
    return games.select("league", "season", "game", "game_id", F.explode(sides).alias("s")).select(
        "league", "season", "game", "game_id", "s.*"
    )


def expected_points_table(shot_records: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each team's points in a league season beside the points that its chances deserved."""
    return side_chances(shot_records, schedule).groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("points").alias("points"),
        F.sum("expected_points").alias("expected_points"),
        (F.sum("points") - F.sum("expected_points")).alias("points_diff"),
        F.sum("np_goals").alias("np_goals"),
        F.sum("np_xg").alias("np_xg"),
    )


def expected_points_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return expected_points_table(t.shot_records, xg_schedule(t.fixtures, t.league_catalog, t.team_aliases))


def team_match_metrics(sides: DataFrame, pressing: DataFrame, totals: DataFrame) -> DataFrame:
    """One row for each game with eight metrics for each side.

    Goals, expected goals (also without penalties, and their difference), points,
    expected points, passes allowed per defensive action, and completed passes close to
    goal.  The last two come from the event feed, which shares the game's key; they are
    null where it lacks the game.
    """
    press = pressing.select("game", "team", "ppda", "deep_completions").dropDuplicates(["game", "team"])
    rows = sides.join(press, ["game", "team"], "left")
    names = ("points", "expected_points", "ppda", "deep_completions")
    paired = rows.groupBy("game_id").agg(*[
        F.max(F.when(F.col("side") == s, F.col(n))).alias(f"{p}_{n}") for s, p in (("h", "home"), ("a", "away")) for n in names
    ])
    kept = ("goals", "xg", "np_xg", "np_xg_difference")
    return totals.select(
        "league", "season", "game", "game_id", "date", "home_team", "away_team", *[f"{p}_{k}" for p in ("home", "away") for k in kept]
    ).join(paired, "game_id", "left")


def team_match_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    sides = side_chances(t.shot_records, xg_schedule(t.fixtures, t.league_catalog, t.team_aliases))
    pressing = event_pressing_stats(t.match_events, t.match_heads, t.fixtures, t.league_catalog, t.team_aliases)
    return team_match_metrics(sides, pressing, xg_team_match_stats_job(spark, root))


def player_season_totals(stats: DataFrame, shot_records: DataFrame, schedule: DataFrame) -> DataFrame:
    """Season totals of each player, with goals and expected goals that were no penalties."""
    shots = counted_shots(shot_records).filter(~F.col("penalty")).join(schedule.select("game_id", "league", "season"), "game_id")
    keys = ["league", "season", "player_id"]
    without = shots.groupBy(*keys).agg(F.count_if("goal").alias("np_goals"), F.sum("xg").alias("np_xg"))
    return xg_player_season_stats(stats).join(without, keys, "left").na.fill(0, ["np_goals", "np_xg"])


def player_season_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    tables = (t.fixtures, t.league_catalog, t.team_aliases)
    return player_season_totals(roster_stats(t.player_match_rows, *tables), t.shot_records, xg_schedule(*tables))
