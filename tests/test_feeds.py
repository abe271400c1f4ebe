"""Elo histories, team selection, expected-goals totals, the event table and team ratings.

Inputs are small rows built here, with repeated landings, alias spellings,
unscheduled games and missing values; each result is checked against a
plain-Python computation over the same rows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchframe.plans import elo, events, ratings, schedules, xg

UTC = dt.timezone.utc
T = dt.datetime(2021, 3, 1, 12, tzinfo=UTC)
D = dt.date
ALIAS_SCHEMA = "alias string, team string, list_pos int"
ELO_SCHEMA = (
    "club string, country string, level int, rank string, elo double, from_date date, to_date date, "
    "source_file string, fetched_at timestamp"
)


def aliases(spark):
    return spark.createDataFrame([("Reds FC", "Reds", 0), ("The Reds", "Reds", 1)], ALIAS_SCHEMA)


@pytest.fixture
def intervals(spark):
    rows = [
        ("Reds", "AAA", 1, "3", 1500.0, D(2020, 1, 1), D(2020, 1, 9), "f1", T),
        ("Reds", "AAA", 1, "None", 1510.0, D(2020, 1, 10), D(2020, 1, 19), "f1", T),
        # The same interval landed earlier with another rating: the newer landing wins.
        ("Reds", "AAA", 1, "4", 1400.0, D(2020, 1, 10), D(2020, 1, 19), "f0", T - dt.timedelta(days=30)),
        ("Reds", "AAA", 1, "2", 1520.0, D(2020, 1, 25), D(2020, 2, 5), "f1", T),  # after a gap
        ("Blues", "AAA", 1, "1", 1600.0, D(2020, 1, 5), D(2020, 1, 30), "f2", T),
    ]
    return spark.createDataFrame(rows, ELO_SCHEMA)


def test_team_history_by_alias(spark, intervals):
    got = sorted(tuple(r) for r in elo.elo_team_history(spark, intervals, aliases(spark), "The Reds").collect())
    assert got == [
        (D(2020, 1, 1), D(2020, 1, 9), 3, "The Reds", "AAA", 1, 1500.0),
        (D(2020, 1, 10), D(2020, 1, 19), None, "The Reds", "AAA", 1, 1510.0),
        (D(2020, 1, 25), D(2020, 2, 5), 2, "The Reds", "AAA", 1, 1520.0),
    ]
    with pytest.raises(elo.UnknownClubError):
        elo.elo_team_history(spark, intervals, aliases(spark), "Nobody")


def test_series_aligned_matches_brute_force(spark, intervals):
    got = {(r["date"], r["team"]): r["elo"] for r in elo.elo_series_aligned(intervals, ["Reds", "Blues", "Greens"]).collect()}
    hist = {
        "Reds": [(D(2020, 1, 1), D(2020, 1, 9), 1500.0), (D(2020, 1, 10), D(2020, 1, 19), 1510.0),
                 (D(2020, 1, 25), D(2020, 2, 5), 1520.0)],
        "Blues": [(D(2020, 1, 5), D(2020, 1, 30), 1600.0)],
    }
    dates = {f for rows in hist.values() for f, _, _ in rows}
    want = {}
    for team, rows in hist.items():
        for d in dates:
            before = [r for r in rows if r[0] <= d]
            last = max(before) if before else None
            want[(d, team)] = last[2] if last and d <= last[1] else None
    assert got == want


def test_series_aligned_returns_to_a_long_interval_after_a_short_one(spark):
    rows = [("Reds", "AAA", 1, "1", elo_, a, b, "f", T) for elo_, a, b in (
        (1500.0, D(2020, 1, 1), D(2020, 12, 31)), (1600.0, D(2020, 2, 1), D(2020, 2, 9)), (1700.0, D(2021, 3, 1), D(2021, 3, 2)),
    )] + [("Blues", "AAA", 1, "2", 1400.0, D(2020, 5, 1), D(2020, 5, 2), "f", T)]
    got = elo.elo_series_aligned(spark.createDataFrame(rows, ELO_SCHEMA), ["Reds", "Blues", "Reds"]).filter("team = 'Reds'").collect()
    assert {r["date"]: r["elo"] for r in got} == {D(2020, 1, 1): 1500.0, D(2020, 2, 1): 1600.0, D(2020, 5, 1): 1500.0, D(2021, 3, 1): 1700.0}


def test_alias_team_selection(spark):
    fixtures = spark.createDataFrame(
        [("xg", 1, "Reds FC", "Blues", "k1"), ("xg", 2, "Blues", "The Reds", "k2"), ("xg", 3, "Greens", "Blues", "k3"),
         ("xg", 4, "reds", "Blues", "k4")],  # case differs: not a spelling of the club
        "provider string, game_id bigint, home_team string, away_team string, kickoff string",
    )
    names = schedules.requested_team_names(spark, "Reds", aliases(spark))
    assert names == ["Reds", "Reds FC", "The Reds"]
    got = sorted((r["game_id"], r["matched_side"]) for r in schedules.alias_team_selection(fixtures, names).collect())
    assert got == [(1, "home"), (2, "away")]


STATS_SCHEMA = (
    "league string, season string, player_id bigint, team string, _date timestamp, game_id bigint, player string, "
    "position string, minutes int, goals int, xg double, assists int, xa double, shots int, key_passes int, "
    "yellow_cards int, red_cards int, xg_chain double, xg_buildup double"
)


def test_player_season_stats_credit_the_first_team(spark):
    def row(pid, team, day, game, minutes, goals, x):
        return ("L", "2021", pid, team, T + dt.timedelta(days=day), game, "Ann", "F", minutes, goals, x, 0, 0.1,
                1, 2, 0, 0, 0.5, 0.25)

    stats = spark.createDataFrame([
        row(7, "Blues", 3, 30, 90, 1, 0.5),
        row(7, "Reds", 1, 10, 80, 0, 0.25),
        row(7, "Reds", 2, 20, None, 2, None),  # missing numbers count as nothing
        row(8, "Greens", 1, 10, 90, 0, 0.0),
    ], STATS_SCHEMA)
    got = {r["player_id"]: r for r in xg.xg_player_season_stats(stats).collect()}
    assert got[7]["team_title"] == "Reds,Blues"
    assert got[7]["team"] == "Reds"
    assert (got[7]["matches"], got[7]["minutes"], got[7]["goals"], got[7]["xg"]) == (3, 170, 3, 0.75)
    assert got[7]["key_passes"] == 6
    assert got[8]["team_title"] == "Greens"


def test_team_match_stats_pair_sides(spark):
    shots = spark.createDataFrame(
        [(1, "h", 0.5, False), (1, "h", 0.75, True), (1, "a", 0.25, False), (2, "a", 0.1, False)],
        "game_id bigint, side string, xg double, penalty boolean",
    )
    stats = spark.createDataFrame(
        [(1, "h", 2, 0.25, 1.0), (1, "a", 1, 0.125, 0.5), (1, "a", None, None, None)],
        "game_id bigint, side string, key_passes int, xa double, xg_chain double",
    )
    sched = spark.createDataFrame(
        [("L", "2021", "g1", 1, T, "Reds", "Blues", 2, 0), ("L", "2021", "g2", 2, T, "Greens", "Blues", 0, 1),
         ("L", "2021", "g3", 3, T, "Greens", "Reds", None, None)],
        "league string, season string, game string, game_id bigint, date timestamp, home_team string, "
        "away_team string, home_goals int, away_goals int",
    )
    got = {r["game_id"]: r for r in xg.xg_team_match_stats(shots, stats, sched).collect()}
    g1 = got[1]
    assert (g1["home_xg"], g1["home_np_xg"], g1["home_shots"], g1["away_xg"], g1["away_shots"]) == (1.25, 0.5, 2, 0.25, 1)
    assert (g1["home_key_passes"], g1["away_key_passes"], g1["away_xa"]) == (2, 1, 0.125)
    assert g1["home_np_xg_difference"] == 0.25 and g1["away_np_xg_difference"] == -0.25
    assert got[2]["home_xg"] is None and got[2]["away_shots"] == 1
    assert got[3]["home_xg"] is None and got[3]["away_xg"] is None


EVENT_SCHEMA = (
    "game_id bigint, fetched_at timestamp, id bigint, event_id bigint, minute int, expanded_minute int, "
    "period string, type string, outcome_type string, team_id bigint, player_id bigint, x double, y double, "
    "is_goal boolean, qualifiers array<struct<type:string,value:string>>"
)
FIXTURE_SCHEMA = (
    "provider string, game_id bigint, league_source string, season_text string, kickoff string, round int, "
    "home_team_id bigint, home_team string, away_team_id bigint, away_team string, status_code int, "
    "home_score int, away_score int, home_xg string, away_xg string, fetched_at timestamp"
)


@pytest.fixture
def feed(spark):
    old = T - dt.timedelta(minutes=10)
    ev_rows = [
        (1, T, 1, None, 1, 1, "FirstHalf", "Pass", "Successful", 10, 100, 50.0, 50.0, None, None),
        (1, T, 2, 22, 5, 5, "FirstHalf", "Goal", "Successful", 20, 200, 90.0, 50.0, True, [("Head", None)]),
        (1, T, 2, 22, 5, 5, "FirstHalf", "Goal", "Successful", 20, 200, 90.0, 50.0, True, [("Head", None)]),  # copy
        (1, T, 3, 33, 7, 7, "FirstHalf", "Foul", "Unsuccessful", 10, 999, 40.0, 40.0, None, []),  # unlisted player
        (1, old, 1, None, 1, 1, "FirstHalf", "Pass", "Successful", 10, 100, 10.0, 50.0, None, None),  # older poll
        (2, T, 1, 11, 2, 2, "FirstHalf", "Pass", "Successful", 30, 300, 50.0, 50.0, None, None),  # unscheduled game
    ]
    heads = spark.createDataFrame(
        [(1, T, 10, "Reds FC", 20, "Blues", [(100, "Ann"), (200, "Bo")]),
         (1, old, 10, "Reds FC", 20, "Blues", [(100, "Ann")]),
         (2, T, 30, "Greens", 40, "Whites", [(300, "Cy")])],
        "game_id bigint, fetched_at timestamp, home_team_id bigint, home_team string, away_team_id bigint, "
        "away_team string, player_names array<struct<player_id:bigint,name:string>>",
    )
    fixtures = spark.createDataFrame(
        [("event_feed", 1, "AAA - One", "2020/2021", "2021-03-01T12:00:00Z", 1, 10, "Reds", 20, "Blues", 100, 0, 1,
          None, None, T)],
        FIXTURE_SCHEMA,
    )
    cat = spark.createDataFrame(
        [("AAA-One", "event_feed", "AAA - One", "Aug", "May", None)],
        "league string, provider string, source_id string, season_start string, season_end string, season_code string",
    )
    return spark.createDataFrame(ev_rows, EVENT_SCHEMA), heads, fixtures, cat, aliases(spark)


def test_match_event_table(spark, feed):
    got = sorted(events.match_event_table(*feed).collect(), key=lambda r: r["id"])
    assert len(got) == 3
    assert [r["game_id"] for r in got] == [1, 1, 1]
    assert [(r["league"], r["season"]) for r in got] == [("AAA-One", "2021")] * 3
    assert [(r["team"], r["player"]) for r in got] == [("Reds", "Ann"), ("Blues", "Bo"), ("Reds", None)]
    assert [r["event_id"] for r in got] == [1, 22, 33]
    assert [r["is_goal"] for r in got] == [False, True, False]
    assert got[0]["x"] == 50.0
    assert got[0]["qualifiers"] == []
    assert len(got[0]) == len(events.EVENT_TABLE_COLUMNS)


def test_events_of_unscheduled_games_never_move(spark, feed, monkeypatch):
    moved, by_game = [], events.by_game
    monkeypatch.setattr(events, "by_game", lambda rows, landed: moved.append(rows) or by_game(rows, landed))
    events.match_event_table(*feed)
    assert [{r["game_id"] for r in rows.collect()} for rows in moved] == [{1}]


def test_newest_snapshots_of_listed_games(spark, feed):
    ev = feed[0].unionByName(feed[0].limit(1).withColumn("game_id", F.lit(None).cast("bigint")))
    games = spark.createDataFrame([(1,), (1,), (None,), (77,)], "game_id bigint")
    listed = sorted((r["game_id"], r["id"], r["fetched_at"]) for r in events.newest_snapshots(ev, games).collect())
    every = sorted((r["game_id"], r["id"], r["fetched_at"]) for r in events.newest_snapshots(ev).collect())
    assert [key[:2] for key in listed] == [(1, 1), (1, 2), (1, 3)]
    assert [key[:2] for key in every] == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert listed == every[:3]


def test_match_selection_fails_only_when_nothing_is_scheduled(spark, feed):
    ev, _, fixtures, _, _ = feed
    got = events.match_selection(spark, ev, fixtures, [1, 2, 77])
    assert {r["game_id"] for r in got.collect()} == {1}
    with pytest.raises(events.NoScheduledGameError):
        events.match_selection(spark, ev, fixtures, [2, 77])


def test_loader_tables_link_up(spark, feed):
    tables = events.match_loader_tables(*feed)
    assert [r["game_id"] for r in tables["games"].collect()] == [1]
    assert sorted((r["team_id"], r["team"], r["is_home"]) for r in tables["teams"].collect()) == [
        (10, "Reds", True), (20, "Blues", False)]
    assert sorted((r["player_id"], r["name"], r["team_id"]) for r in tables["players"].collect()) == [
        (100, "Ann", 10), (200, "Bo", 20)]
    summary = events.match_loader_summary(tables).collect()
    assert [(r["game_id"], r["n_teams"], r["n_players"], r["n_events"]) for r in summary] == [(1, 2, 2, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("n", [3, 7])
def test_rolling_mean_matches_window_sql(spark, folder, n):
    import os

    from compare import assert_same
    from conftest import data_root
    from pitchframe.sources.tables import Landing

    root = os.path.join(data_root(), folder)
    df = elo.elo_rolling_mean(Landing(spark, root).elo_intervals, n)
    assert df.filter("rolling_elo IS NOT NULL").count() > 0
    assert_same(df, elo.elo_rolling_mean_sql(n), root)


def test_rolling_mean_across_years(spark):
    days = [D(2019, 12, 30), D(2019, 12, 31), D(2020, 1, 1), D(2022, 6, 1), D(2022, 6, 2), D(2023, 1, 1)]
    rows = [("Reds", "AAA", 1, "1", float(10 * (i + 1)), d, d, "f", T) for i, d in enumerate(days)]
    rows.append(("Blues", "AAA", 1, "1", 5.0, D(2020, 1, 1), D(2020, 1, 1), "f", T))
    got = {(r["team"], r["from"]): r["rolling_elo"]
           for r in elo.elo_rolling_mean(spark.createDataFrame(rows, ELO_SCHEMA), 3).collect()}
    values = [10 * (i + 1) for i in range(len(days))]
    for i, d in enumerate(days):
        if i >= 2:
            assert got[("Reds", d)] == pytest.approx(sum(values[i - 2:i + 1]) / 3)
        else:
            assert got[("Reds", d)] is None
    assert got[("Blues", D(2020, 1, 1))] is None


def test_series_aligned_across_years_and_gaps(spark):
    spans = {
        "Reds": [(D(2018, 12, 20), D(2019, 1, 10), 1500.0), (D(2019, 1, 11), D(2019, 3, 1), 1510.0),
                 (D(2021, 6, 1), D(2021, 6, 30), 1520.0)],  # 2020 has no interval at all
        "Blues": [(D(2018, 1, 1), D(2022, 1, 1), 1600.0), (D(2020, 5, 5), D(2020, 5, 6), None)],
    }
    rows = [(club, "AAA", 1, "1", elo_value, f, t, "f", T) for club, iv in spans.items() for f, t, elo_value in iv]
    got = {(r["date"], r["team"]): r["elo"]
           for r in elo.elo_series_aligned(spark.createDataFrame(rows, ELO_SCHEMA), ["Reds", "Blues"]).collect()}
    dates = {f for iv in spans.values() for f, _, _ in iv}
    want = {}
    for club, iv in spans.items():
        for d in dates:
            covering = sorted(r for r in iv if r[0] <= d <= r[1] and r[2] is not None)
            want[(d, club)] = covering[-1][2] if covering else None
    assert got == want


def test_poll_changes_compare_all_fields_and_move_none_of_them(spark):
    def at(minute):
        return T + dt.timedelta(minutes=minute)

    tag = [("Zone", None)]
    rows = [
        (1, at(0), 1, 5, None, 0.0, tag), (1, at(0), 2, 7, None, 1.0, tag), (1, at(0), 3, 8, None, 1.0, tag),
        # The value of one field moves to the next; another event is gone for one poll.
        (1, at(1), 1, None, 5, 0.0, tag), (1, at(1), 3, 8, None, 1.0, tag), (1, at(1), 3, 8, None, 1.0, tag),
        (1, at(2), 1, None, 5, -0.0, tag), (1, at(2), 2, 7, None, 1.0, tag), (1, at(2), 3, 8, None, 1.0, [(None, "Zone")]),
        (2, at(0), 1, 5, None, 0.0, tag),
    ]
    schema = (
        "game_id long, fetched_at timestamp, id long, player_id long, related_player_id long, x double, "
        "qualifiers array<struct<type:string,value:string>>"
    )
    changes = events.event_poll_changes(spark.createDataFrame(rows, schema))
    want = {(1, 1, 1, "changed"), (1, 1, 2, "deleted"), (1, 2, 2, "added"), (1, 2, 3, "changed")}
    got = [(r["game_id"], r["fetched_at"].minute, r["id"], r["change"]) for r in changes.collect()]
    assert len(got) == 4 and set(got) == want
    nodes, joined = [changes._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            joined += [node.output().apply(i).dataType().typeName() for i in range(node.output().size())]
    assert joined and not {"struct", "array"} & set(joined)


def test_tasks_of_whole_games_follow_the_number_of_events(spark, monkeypatch):
    rows = [(game, T, i) for game in range(40) for i in range(25)]
    landed = spark.createDataFrame(rows + rows[:100], "game_id long, fetched_at timestamp, id long").coalesce(1)
    monkeypatch.setattr(events, "TASK_EVENTS", 50)
    newest = events.newest_snapshots(landed)
    assert newest.count() == len(rows)
    assert newest.rdd.getNumPartitions() == 23
