"""On-ball action tables built from match events, and a goals check against the xG provider.

Actions follow the idea of Decroos et al., "Actions Speak Louder than Goals"
(KDD 2019): every on-ball action gets a time, team, player, start and end
location on a 105 x 68 m pitch, a type, a body part and a result.  The event
mapping and thresholds below are this library's own and are not claimed to
match any other implementation.  All rules are column expressions; the only
windows run per game over one snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.operators.dedupe import latest_per_key
from pitchframe.plans.events import match_event_table, newest_snapshots, with_optional_fields
from pitchframe.plans.xg import xg_shot_events
from pitchframe.sources.tables import Landing

PITCH_LENGTH = 105.0
PITCH_WIDTH = 68.0

# First minute of each period; time within a period counts from here.
PERIOD_START = {"FirstHalf": (1, 0), "SecondHalf": (2, 45), "ExtraTimeFirstHalf": (3, 90),
                "ExtraTimeSecondHalf": (4, 105), "PenaltyShootout": (5, 120)}

# A carry between two actions of one team becomes a dribble when the ball
# moved at least MIN_DRIBBLE metres, at most MAX_DRIBBLE, within MAX_DRIBBLE_SECONDS.
MIN_DRIBBLE = 3.0
MAX_DRIBBLE = 60.0
MAX_DRIBBLE_SECONDS = 10.0

PASS_LIKE = ("pass", "cross", "throw_in", "freekick_short", "freekick_crossed", "corner_short",
             "corner_crossed", "goalkick")
SHOT_LIKE = ("shot", "shot_freekick", "shot_penalty")


def _has(q: str) -> Column:
    return F.exists(F.coalesce(F.col("qualifiers"), F.array()), lambda x: x["type"] == q)


def action_type(event_type: Column, outcome: Column) -> Column:
    """Action type of an event, null for events that are not on-ball actions."""
    ok = outcome == "Successful"
    pass_type = (
        F.when(_has("CornerTaken") & _has("Cross"), "corner_crossed")
        .when(_has("CornerTaken"), "corner_short")
        .when(_has("FreekickTaken") & _has("Cross"), "freekick_crossed")
        .when(_has("FreekickTaken"), "freekick_short")
        .when(_has("ThrowIn"), "throw_in")
        .when(_has("GoalKick"), "goalkick")
        .when(_has("Cross"), "cross")
        .otherwise("pass")
    )
    shot_type = (
        F.when(_has("Penalty"), "shot_penalty").when(_has("DirectFreekick"), "shot_freekick").otherwise("shot")
    )
    return (
        F.when(event_type.isin("Pass", "OffsidePass"), pass_type)
        .when(event_type.isin("MissedShots", "SavedShot", "ShotOnPost", "Goal"), shot_type)
        .when(event_type == "TakeOn", "take_on")
        .when(event_type == "Tackle", "tackle")
        .when(event_type == "Interception", "interception")
        .when(event_type == "Clearance", "clearance")
        .when((event_type == "BallTouch") & ~ok, "bad_touch")
        .when(event_type == "Dispossessed", "bad_touch")
        .when((event_type == "Foul") & ~ok, "foul")
        .when(event_type == "Save", "keeper_save")
        .when(event_type == "KeeperPickup", "keeper_pick_up")
        .when(event_type == "Claim", "keeper_claim")
        .when(event_type == "Punch", "keeper_punch")
    )


def action_result(event_type: Column, outcome: Column) -> Column:
    return (
        F.when(event_type == "OffsidePass", "offside")
        .when(event_type == "Goal", F.when(_has("OwnGoal"), "owngoal").otherwise("success"))
        .when(event_type.isin("MissedShots", "SavedShot", "ShotOnPost"), "fail")
        .when(event_type == "Foul", "fail")
        .when(outcome == "Successful", "success")
        .otherwise("fail")
    )


def body_part() -> Column:
    return (
        F.when(_has("Head"), "head")
        .when(_has("LeftFoot"), "foot_left")
        .when(_has("RightFoot"), "foot_right")
        .when(_has("OtherBodyPart"), "other")
        .otherwise("foot")
    )


def _period_lookup(index: int) -> Column:
    return F.create_map(*[x for k, v in PERIOD_START.items() for x in (F.lit(k), F.lit(v[index]))])


def spadl_actions(match_events: DataFrame, match_heads: DataFrame) -> DataFrame:
    """On-ball actions of each game's newest snapshot, with dribbles added between carries."""
    snap = with_optional_fields(newest_snapshots(match_events))
    heads = latest_per_key(match_heads.select("game_id", "fetched_at", "home_team_id"), ["game_id"], ["fetched_at"])
    ev = snap.join(heads.select("game_id", "home_team_id"), "game_id", "left")
    period_id = F.try_element_at(_period_lookup(0), F.col("period"))
    start_min = F.coalesce(F.try_element_at(_period_lookup(1), F.col("period")), F.lit(0))
    t = (F.col("minute") - start_min) * 60 + F.coalesce(F.greatest(F.col("second"), F.lit(0)), F.lit(0))
    sx = F.col("x") * PITCH_LENGTH / 100
    sy = F.col("y") * PITCH_WIDTH / 100
    is_shot = F.col("type").isin("MissedShots", "SavedShot", "ShotOnPost", "Goal")
    ex = F.when(F.col("end_x").isNotNull(), F.col("end_x") * PITCH_LENGTH / 100).when(is_shot, F.lit(PITCH_LENGTH)).otherwise(sx)
    ey = (
        F.when(F.col("end_y").isNotNull(), F.col("end_y") * PITCH_WIDTH / 100)
        .when(is_shot & F.col("goal_mouth_y").isNotNull(), F.col("goal_mouth_y") * PITCH_WIDTH / 100)
        .otherwise(sy)
    )
    acts = ev.select(
        "game_id", F.col("id").alias("original_event_id"),
        F.coalesce(period_id, F.lit(1)).alias("period_id"), t.cast("double").alias("time_seconds"),
        "team_id", "player_id",
        sx.alias("start_x"), sy.alias("start_y"), ex.alias("end_x"), ey.alias("end_y"),
        action_type(F.col("type"), F.col("outcome_type")).alias("type_name"),
        action_result(F.col("type"), F.col("outcome_type")).alias("result_name"),
        body_part().alias("bodypart_name"),
        (F.col("team_id") == F.col("home_team_id")).alias("is_home"),
    ).filter(F.col("type_name").isNotNull())

    order = Window.partitionBy("game_id").orderBy("period_id", "time_seconds", "original_event_id")
    nxt = acts.select(
        "*",
        F.lead("team_id").over(order).alias("_n_team"),
        F.lead("period_id").over(order).alias("_n_period"),
        F.lead("time_seconds").over(order).alias("_n_time"),
        F.lead("start_x").over(order).alias("_n_x"),
        F.lead("start_y").over(order).alias("_n_y"),
        F.lead("player_id").over(order).alias("_n_player"),
        F.lead("is_home").over(order).alias("_n_home"),
    )
    gap = F.sqrt((F.col("_n_x") - F.col("end_x")) ** 2 + (F.col("_n_y") - F.col("end_y")) ** 2)
    carry = (
        (F.col("_n_team") == F.col("team_id")) & (F.col("_n_period") == F.col("period_id"))
        & (gap >= MIN_DRIBBLE) & (gap <= MAX_DRIBBLE)
        & ((F.col("_n_time") - F.col("time_seconds")) <= MAX_DRIBBLE_SECONDS)
    )
    dribbles = nxt.filter(carry).select(
        "game_id", "original_event_id", "period_id",
        ((F.col("time_seconds") + F.col("_n_time")) / 2).alias("time_seconds"),
        "team_id", F.col("_n_player").alias("player_id"),
        F.col("end_x").alias("start_x"), F.col("end_y").alias("start_y"),
        F.col("_n_x").alias("end_x"), F.col("_n_y").alias("end_y"),
        F.lit("dribble").alias("type_name"), F.lit("success").alias("result_name"),
        F.lit("foot").alias("bodypart_name"), F.col("_n_home").alias("is_home"),
    )
    both = acts.withColumn("_seq", F.lit(0)).unionByName(dribbles.withColumn("_seq", F.lit(1)))
    renumber = Window.partitionBy("game_id").orderBy("period_id", "time_seconds", "original_event_id", "_seq")
    return both.withColumn("action_id", (F.row_number().over(renumber) - 1).cast("int")).drop("_seq").select(
        "game_id", "action_id", "original_event_id", "period_id", "time_seconds", "team_id", "player_id",
        "start_x", "start_y", "end_x", "end_y", "type_name", "result_name", "bodypart_name", "is_home",
    )


def spadl_actions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return spadl_actions(t.match_events, t.match_heads)


def atomic_actions(actions: DataFrame) -> DataFrame:
    """Each action as an attempt with a displacement, followed by its outcome where it has one.

    Outcomes: ``receival`` of a completed pass-like action, ``interception``
    of a failed one, ``offside``, ``goal`` and ``owngoal`` of shots, and card
    results.  Outcome rows sit at the action's end point with no displacement.
    A receival or an interception belongs to the player and team of the next action.
    """
    following = Window.partitionBy("game_id").orderBy("action_id")
    actions = actions.withColumns({
        f"_next_{c}": F.lead(c).over(following) for c in ("player_id", "team_id", "is_home")
    })
    rt = F.col("result_name")
    tp = F.col("type_name")
    outcome = (
        F.when(tp.isin(*PASS_LIKE) & (rt == "success"), "receival")
        .when(tp.isin(*PASS_LIKE) & (rt == "fail"), "interception")
        .when(rt == "offside", "offside")
        .when(tp.isin(*SHOT_LIKE) & (rt == "success"), "goal")
        .when(rt == "owngoal", "owngoal")
        .when(rt.isin("yellow_card", "red_card"), rt)
    )
    attempt = F.struct(
        F.lit(0).alias("seq"), tp.alias("type_name"), F.col("start_x").alias("x"), F.col("start_y").alias("y"),
        (F.col("end_x") - F.col("start_x")).alias("dx"), (F.col("end_y") - F.col("start_y")).alias("dy"),
        *[F.col(c).alias(c) for c in ("player_id", "team_id", "is_home")],
    )
    passed_on = outcome.isin("receival", "interception")
    result = F.struct(
        F.lit(1).alias("seq"), outcome.alias("type_name"), F.col("end_x").alias("x"), F.col("end_y").alias("y"),
        F.lit(0.0).alias("dx"), F.lit(0.0).alias("dy"),
        *[
            F.when(passed_on, F.col(f"_next_{c}")).otherwise(F.col(c)).alias(c)
            for c in ("player_id", "team_id", "is_home")
        ],
    )
    rows = actions.select(
        "game_id", "action_id", "original_event_id", "period_id", "time_seconds", "bodypart_name",
        F.explode(F.array(attempt, F.when(outcome.isNotNull(), result))).alias("a"),
    ).filter(F.col("a").isNotNull()).select("*", "a.*").drop("a")
    w = Window.partitionBy("game_id").orderBy("action_id", "seq")
    return rows.withColumn("atomic_action_id", (F.row_number().over(w) - 1).cast("int")).select(
        "game_id", "atomic_action_id", "action_id", "original_event_id", "period_id", "time_seconds",
        "team_id", "player_id", "x", "y", "dx", "dy", "type_name", "bodypart_name", "is_home",
    )


def atomic_actions_job(spark: SparkSession, root: str) -> DataFrame:
    return atomic_actions(spadl_actions_job(spark, root))


def match_event_shots_vs_xg(events: DataFrame, shots: DataFrame) -> DataFrame:
    """Per game key and team: goals in the event feed against goals and xG of the xG provider."""
    goal = F.coalesce(F.col("is_goal"), F.lit(False)).cast("int")
    feed = events.groupBy("game", "team").agg(F.sum(goal).cast("bigint").alias("feed_goals"))
    prov = shots.groupBy("game", "team").agg(
        F.sum((F.col("result") == "Goal").cast("int")).cast("bigint").alias("xg_goals"),
        F.sum("xg").alias("xg_total"),
    )
    return feed.join(prov, ["game", "team"]).select(
        "game", "team", "feed_goals", F.coalesce("xg_goals", F.lit(0)).cast("bigint").alias("xg_goals"), "xg_total"
    )


def match_event_shots_vs_xg_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    events = match_event_table(t.match_events, t.match_heads, t.fixtures, t.league_catalog, t.team_aliases)
    shots = xg_shot_events(t.shot_records, t.player_match_rows, t.fixtures, t.league_catalog, t.team_aliases)
    return match_event_shots_vs_xg(events, shots)
