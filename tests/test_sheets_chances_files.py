"""Result files, match sheets, expected points, selections and the players' ids, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from pitchframe.plans import chances, pages, players, selection, sheets

UTC = dt.timezone.utc
CATALOG = "league string, provider string, source_id string, season_start string, season_end string, season_code string"
FIXTURES = (
    "provider string, game_id long, league_source string, season_text string, kickoff string, round int, home_team_id long, "
    "home_team string, away_team_id long, away_team string, status_code int, home_score int, away_score int, home_xg string, "
    "away_xg string, fetched_at timestamp"
)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("AAA-One", p, "1", "Aug", "May", "multi-year") for p in selection.SCHEDULES]
    rows += [("BBB-Two", p, "2", "Mar", "Nov", "single-year") for p in selection.SCHEDULES]
    return spark.createDataFrame(rows, CATALOG)


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("Reds", "Red & Co", 1)], "alias string, team string, list_pos int")


def fixture(provider: str, game_id: int, league: str, season: str, day: str, score: tuple[int, int] | None = (2, 1)) -> tuple:
    kickoff = {"xg": f"{day} 15:00:00", "scores": str(int(dt.datetime.fromisoformat(f"{day}T15:00:00+00:00").timestamp()))}
    return (provider, game_id, league, season, kickoff.get(provider, f"{day}T15:00:00Z"), 1, 5, "Reds", 6, "Blues",
            100 if score else 0, *(score or (None, None)), "1.0", "1.0", dt.datetime(2020, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize("starter,minutes,spells", [
    (True, [], [(0, None)]), (True, [60], [(0, 60)]), (False, [60], [(60, None)]), (False, [60, 94], [(60, 94)]),
    (True, [30, 70], [(0, 30), (70, None)]), (False, [], []), (None, None, []), (True, [None, 50], [(0, 50)]),
])
def test_playing_spells_follow_the_substitutions(spark, starter, minutes, spells):
    row = spark.createDataFrame([(starter, minutes)], "starter boolean, minutes array<int>")
    got = row.select(sheets.playing_spells(F.col("starter"), F.col("minutes")).alias("s")).first()["s"]
    assert [tuple(s) for s in got] == spells


def test_match_sheets_and_lineups(spark, catalog, aliases):
    player = "struct<player_id:long,player:string,position:string,formation_place:int,starter:boolean,subbed_in:boolean," \
             "subbed_out:boolean,sub_clocks:array<string>,statistics:array<struct<name:string,value:string>>>"
    schema = f"game_id long, fetched_at timestamp, side_no int, team string, venue string, attendance int, capacity int, " \
             f"statistics array<struct<name:string,value:string>>, roster array<{player}>"
    old, new = dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2020, 1, 2, tzinfo=UTC)
    squad = [(1, "Ann", "Back", 2, True, False, True, ["45'+2'"], [("shots", "3")]), (2, "Bo", "Substitute", None, False, True, False, ["47'"], [])]
    sheet = spark.createDataFrame([
        (11, old, 0, "Reds", "Old Park", 1, 2, [("corners", "9")], []),
        (11, new, 0, "Reds", "Park", 10, 20, [("corners", "4"), ("possession", "55.5")], squad),
        (11, new, 1, "Blues", "Park", 10, 20, None, None), (99, new, 0, "Unknown", None, None, None, None, squad),
    ], schema)
    fixtures = spark.createDataFrame([fixture("sports", 11, "1", "2020", "2020-09-01")], FIXTURES)
    table = sheets.match_sheet_table(sheet, fixtures, catalog, aliases).orderBy("is_home").collect()
    assert [(r["team"], r["is_home"], r["venue"], r["corners"], r["possession"]) for r in table] == [
        ("Blues", False, "Park", None, None), ("Red & Co", True, "Park", 4, 55.5)
    ]
    rows = sheets.lineups(sheet, fixtures, catalog, aliases).orderBy("player").collect()
    assert [(r["player"], r["game"], r["minute_on"], r["minute_off"], r["shots"]) for r in rows] == [
        ("Ann", "2020-09-01 Red & Co-Blues", 0, 47, 3), ("Bo", "2020-09-01 Red & Co-Blues", 47, None, None)
    ]


def brute_points(own: list[float], other: list[float]) -> float:
    """Expected points by listing every outcome of every shot."""
    total = 0.0
    for hits in product((0, 1), repeat=len(own) + len(other)):
        chance = 1.0
        for p, hit in zip([*own, *other], hits):
            chance *= p if hit else 1 - p
        goals = sum(hits[: len(own)]) - sum(hits[len(own) :])
        total += chance * (3 if goals > 0 else goals == 0)
    return total


def test_expected_points_match_listing_every_outcome(spark, catalog, aliases):
    home, away = [0.1, 0.76, 0.3, 0.05], [0.4, 0.2, 1.0]
    now = dt.datetime(2020, 9, 2, tzinfo=UTC)
    shots = [(i, 21, "h" if i < 4 else "a", str(p), "Goal" if i in (1, 4) else "SavedShot", "Penalty" if i == 1 else "OpenPlay") for i, p in enumerate([*home, *away])]
    shots += [(50, 21, "h", "0.9", "OwnGoal", "OpenPlay"), (51, 21, "h", "high", "Goal", "OpenPlay"), (52, 21, "x", "0.5", "Goal", "OpenPlay"), (53, 22, "a", "0.5", None, None)]
    rows = spark.createDataFrame([(*s, "7", now) for s in [*shots, shots[0]]],
                                 "shot_id long, game_id long, side string, xg string, result string, situation string, player_id string, fetched_at timestamp")
    games = [fixture("xg", 21, "1", "2020", "2020-09-01"), fixture("xg", 22, "1", "2020", "2020-09-08", (0, 0)), fixture("xg", 23, "1", "2020", "2020-09-15")]
    schedule = chances.xg_schedule(spark.createDataFrame(games, FIXTURES), catalog, aliases)
    got = {r["team"]: r for r in chances.expected_points_table(rows, schedule).collect()}
    want = {"Red & Co": (4, brute_points(home, away) + brute_points([], [0.5]), 0, 0.45), "Blues": (1, brute_points(away, home) + brute_points([0.5], []), 1, 2.1)}
    for team, (points, expected, np_goals, np_xg) in want.items():
        r = got[team]
        assert (r["played"], r["points"], r["np_goals"]) == (2, points, np_goals)
        assert (r["expected_points"], r["points_diff"], r["np_xg"]) == pytest.approx((expected, points - expected, np_xg))


def test_seasons_are_selected_however_they_are_spelled(spark, catalog, aliases):
    rows = [fixture(p, i, "1", t, "2020-09-01") for i, (p, t) in enumerate([("xg", "2020"), ("scores", "20/21"), ("event_feed", "2020/2021"), ("ref_stats", "2020-2021"), ("sports", "x")])]
    rows += [fixture("scores", 10, "2", "2020", "2020-09-01"), fixture("scores", 11, "1", "21/22", "2021-09-01"), fixture("scores", 12, "9", "20/21", "2020-09-01")]
    fixtures = spark.createDataFrame(rows, FIXTURES)

    def ids(**wanted) -> set[int]:
        return {r["game_id"] for r in selection.league_season_schedule(fixtures, catalog, aliases, **wanted).collect()}

    for text in ("2020-2021", "2020/2021", "20/21"):
        assert ids(leagues=["AAA-One"], seasons=[text, text]) == {0, 1, 2, 3, 4}
    assert ids(seasons=["2020/2021"]) == {0, 1, 2, 3, 4, 10}
    assert ids(as_of=dt.date(2022, 5, 1)) == {0, 1, 2, 3, 4, 10, 11}
    assert ids(leagues=["BBB-Two"], seasons=["1999"]) == set()
    for wrong in ({"leagues": []}, {"leagues": ["AAA-One", "ZZZ"]}, {"seasons": ["soon"]}):
        with pytest.raises(selection.UnknownSelectionError):
            ids(**wrong)


def test_players_are_matched_by_plain_names(spark):
    def rows(kind: str, *values):
        return spark.createDataFrame(list(values), f"team string, name string, player_id {kind}")

    xg = rows("long", ("Reds", "Th&agrave;nh O&#039;Lorar", 10), ("Reds", "Thành O'Lorar", 9), ("Blues", "Ann", 1), (None, "Bo", 2), ("Reds", "--", 3))
    event = rows("long", ("Reds", "THANH  O'LORAR", 7), ("Reds", "Thanh O Lorar", 7))
    site = rows("string", ("Reds", "Thành O’Lorar", "a1"), ("Blues", "Cy", None))
    got = {(r["team"], r["name_key"]): tuple(r)[2:] for r in players.player_id_crosswalk(xg, event, site).collect()}
    assert got == {("Reds", "thanh o lorar"): ([9, 10], [7], ["a1"], 3, True), ("Blues", "ann"): ([1], [], [], 1, False), ("Blues", "cy"): ([], [], [], 0, False)}


def test_reports_find_their_scheduled_game(spark, catalog, aliases):
    def report(home: str) -> str:
        teams = "".join(f'<strong><a href="/en/squads/x/">{t}</a></strong>' for t in (home, "Blues"))
        return f'<div class="scorebox">{teams}</div>'

    day = dt.datetime(2020, 1, 1, tzinfo=UTC)
    html = [("a1", report("Reds")), ("b2", report("Greens")), ("c3", '<div class="scorebox"></div>'), ("d4", report("Reds")), ("e5", "")]
    pages_in = spark.createDataFrame([(i, f"ref_stats/match_{k}.html", day, h) for i, (k, h) in enumerate(html)],
                                     "page_id long, path string, fetched_at timestamp, html string")
    links = spark.createDataFrame([
        (1, "/en/matches/a1/x", day), (7, "/en/matches/a1/x", day - dt.timedelta(days=1)), (2, "/en/matches/b2/x", day), (1, "/en/matches/c3/x", day),
        (77, "/en/matches/d4/x", day), (3, None, day),
    ], "game_id long, report_link string, fetched_at timestamp")
    fixtures = spark.createDataFrame([fixture("ref_stats", i, "1", "2020-2021", f"2020-09-0{i}") for i in (1, 2, 3)], FIXTURES)
    got = {r["game_id"]: r for r in pages.report_games(pages_in, links, fixtures, catalog, aliases).collect()}
    assert {k: (r["fixture_id"], r["status"], r["teams_agree"]) for k, r in got.items()} == {
        "a1": (1, "matched", True), "b2": (2, "matched", False), "c3": (1, "matched", None), "d4": (77, "no_fixture", None),
    }
    assert (got["a1"]["league"], got["a1"]["season"], got["a1"]["game"]) == ("AAA-One", "2021", "2020-09-01 Red & Co-Blues")
