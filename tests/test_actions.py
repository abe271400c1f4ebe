"""On-ball actions and their atomic form on one game built here, checked action by action."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchframe.plans import actions as A

UTC = dt.timezone.utc
T = dt.datetime(2021, 4, 1, 18, tzinfo=UTC)
EVENT_SCHEMA = (
    "game_id bigint, fetched_at timestamp, id bigint, minute int, second int, period string, type string, "
    "outcome_type string, team_id bigint, player_id bigint, x double, y double, end_x double, end_y double, "
    "goal_mouth_y double, qualifiers array<struct<type:string,value:string>>"
)


def ev(i, minute, second, etype, outcome, team, player, x, y, ex=None, ey=None, gmy=None, quals=(), at=T):
    return (1, at, i, minute, second, "FirstHalf", etype, outcome, team, player, x, y, ex, ey, gmy,
            [(q, None) for q in quals])


@pytest.fixture
def game(spark):
    rows = [
        ev(1, 0, 10, "Pass", "Successful", 10, 101, 50.0, 50.0, 60.0, 50.0),
        # The same team's next action starts 10.5 m further on: a carry, so a dribble.
        ev(2, 0, 15, "TakeOn", "Successful", 10, 102, 70.0, 50.0),
        ev(3, 0, 20, "BallRecovery", "Successful", 20, 201, 30.0, 30.0),  # not an on-ball action
        ev(4, 1, -1, "Goal", "Successful", 20, 202, 90.0, 50.0, None, None, 45.0, ("Head",)),
        ev(5, 2, 0, "OffsidePass", "Unsuccessful", 10, 101, 40.0, 20.0, 80.0, 20.0),
        # An older poll with another event; only the newest poll counts.
        ev(9, 0, 5, "Pass", "Successful", 10, 101, 10.0, 10.0, 20.0, 10.0, at=T - dt.timedelta(minutes=1)),
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    heads = spark.createDataFrame(
        [(1, T, 10)], "game_id bigint, fetched_at timestamp, home_team_id bigint"
    )
    return events, heads


def test_spadl_actions(spark, game):
    got = [
        (r["action_id"], r["original_event_id"], r["type_name"], r["result_name"], r["bodypart_name"], r["is_home"],
         r["team_id"], r["player_id"], r["time_seconds"],
         round(r["start_x"], 3), round(r["start_y"], 3), round(r["end_x"], 3), round(r["end_y"], 3))
        for r in sorted(A.spadl_actions(*game).collect(), key=lambda r: r["action_id"])
    ]
    assert got == [
        (0, 1, "pass", "success", "foot", True, 10, 101, 10.0, 52.5, 34.0, 63.0, 34.0),
        (1, 1, "dribble", "success", "foot", True, 10, 102, 12.5, 63.0, 34.0, 73.5, 34.0),
        (2, 2, "take_on", "success", "foot", True, 10, 102, 15.0, 73.5, 34.0, 73.5, 34.0),
        (3, 4, "shot", "success", "head", False, 20, 202, 60.0, 94.5, 34.0, 105.0, 30.6),
        (4, 5, "pass", "offside", "foot", True, 10, 101, 120.0, 42.0, 13.6, 84.0, 13.6),
    ]


def test_atomic_actions_add_outcomes(spark, game):
    got = [
        (r["atomic_action_id"], r["action_id"], r["type_name"], round(r["x"], 3), round(r["dx"], 3))
        for r in sorted(A.atomic_actions(A.spadl_actions(*game)).collect(), key=lambda r: r["atomic_action_id"])
    ]
    assert got == [
        (0, 0, "pass", 52.5, 10.5),
        (1, 0, "receival", 63.0, 0.0),
        (2, 1, "dribble", 63.0, 10.5),
        (3, 2, "take_on", 73.5, 0.0),
        (4, 3, "shot", 94.5, 10.5),
        (5, 3, "goal", 105.0, 0.0),
        (6, 4, "pass", 42.0, 42.0),
        (7, 4, "offside", 84.0, 0.0),
    ]


def test_shots_vs_xg_joins_on_game_and_team(spark):
    events = spark.createDataFrame(
        [("g1", "Reds", True), ("g1", "Reds", False), ("g1", "Blues", None), ("g2", "Reds", True)],
        "game string, team string, is_goal boolean",
    )
    shots = spark.createDataFrame(
        [("g1", "Reds", "Goal", 0.5), ("g1", "Reds", "Saved Shot", 0.25), ("g1", "Blues", "Goal", 0.1)],
        "game string, team string, result string, xg double",
    )
    got = sorted(tuple(r) for r in A.match_event_shots_vs_xg(events, shots).collect())
    assert got == [("g1", "Blues", 0, 1, 0.1), ("g1", "Reds", 1, 1, 0.75)]


def test_outcomes_of_passes_belong_to_whoever_acts_next(spark):
    actions = spark.createDataFrame(
        [
            (1, 0, 1, 1, 0.0, 7, 70, 0.0, 0.0, 9.0, 0.0, "pass", "success", "foot", True),
            (1, 1, 2, 1, 1.0, 7, 71, 9.0, 0.0, 20.0, 0.0, "pass", "fail", "foot", True),
            (1, 2, 3, 1, 2.0, 8, 80, 20.0, 0.0, 20.0, 0.0, "clearance", "success", "foot", False),
        ],
        "game_id long, action_id int, original_event_id long, period_id int, time_seconds double, team_id long, "
        "player_id long, start_x double, start_y double, end_x double, end_y double, type_name string, "
        "result_name string, bodypart_name string, is_home boolean",
    )
    got = {
        r["type_name"]: (r["player_id"], r["team_id"], r["is_home"])
        for r in A.atomic_actions(actions).collect() if r["type_name"] in ("receival", "interception")
    }
    assert got == {"receival": (71, 7, True), "interception": (80, 8, False)}
