"""League tables, team match logs, site leagues and match headers on small rows built here.

Each case is checked against a plain-Python count over the same rows.  The
rows include unfinished games, a repeated landing of one game, an alias
spelling, an unknown league and an own goal.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from pitchframe.plans import events as ev
from pitchframe.plans import standings as st

UTC = dt.timezone.utc
FIXTURE_SCHEMA = (
    "provider string, game_id bigint, league_source string, season_text string, kickoff string, round int, "
    "home_team_id bigint, home_team string, away_team_id bigint, away_team string, status_code int, "
    "home_score int, away_score int, home_xg string, away_xg string, fetched_at timestamp"
)
CATALOG_SCHEMA = "league string, provider string, source_id string, season_start string, season_end string, season_code string"
ALIAS_SCHEMA = "alias string, team string, list_pos int"

T0 = dt.datetime(2021, 1, 1, tzinfo=UTC)


def catalog(spark):
    return spark.createDataFrame([
        ("AAA-One", "scores", "One", "Aug", "May", None),
        ("AAA-One", "ref_stats", "One", "Aug", "May", None),
        ("AAA-Two", "ref_stats", "Two", "Aug", "May", None),
        ("INT-Combined", "ref_stats", st.COMBINED_LEAGUE_SOURCE, None, None, None),
    ], CATALOG_SCHEMA)


def aliases(spark):
    return spark.createDataFrame([("Reds FC", "Reds", 0), ("Reds", "Reds", 1)], ALIAS_SCHEMA)


def fixture_rows(provider: str, base: int):
    """Games of one provider: (id, season text, kickoff, home, away, status, hs, as, hxg, axg)."""
    games = [
        (1, "2020/2021", "2020-09-01T18:00:00Z", "Reds", "Blues", 100, 2, 1, "1.5", "0.7"),
        (2, "2020/2021", "2020-09-08T18:00:00Z", "Blues", "Reds FC", 100, 1, 1, "0.9", "1.1"),
        (3, "2020/2021", "2020-09-15T18:00:00Z", "Greens", "Blues", 100, 0, 3, "0.2", "2.0"),
        (4, "2020/2021", "2021-05-01T18:00:00Z", "Greens", "Reds", 0, None, None, None, None),
        (5, "2021/2022", "2021-09-01T18:00:00Z", "Greens", "Reds", 100, 4, 0, "3.0", "0.1"),
        (6, "2020/2021", "2020-10-01T18:00:00Z", "Whites", "Greens", 100, 1, 0, "0.4", "0.3"),
    ]
    source = {6: "Unknown"}
    rows = []
    for gid, season, ko, h, a, status, hs, as_, hx, ax in games:
        rows.append((provider, base + gid, source.get(gid, "One"), season, ko, 1, 10, h, 20, a, status, hs, as_,
                     hx, ax, T0))
    # Game 1 landed again earlier, with a wrong score: the newer landing wins.
    rows.append((provider, base + 1, "One", "2020/2021", "2020-09-01T18:00:00Z", 1, 10, "Reds", 20, "Blues", 100,
                 0, 0, "1.5", "0.7", T0 - dt.timedelta(days=3)))
    return rows


@pytest.fixture
def tables(spark):
    rows = fixture_rows("scores", 1000) + fixture_rows("ref_stats", 5000)
    for i, r in enumerate(rows):
        if r[0] == "scores":
            # The scores provider sends kick-off as epoch seconds.
            ko = dt.datetime.strptime(r[4], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
            rows[i] = r[:4] + (str(int(ko.timestamp())),) + r[5:]
    return spark.createDataFrame(rows, FIXTURE_SCHEMA), catalog(spark), aliases(spark)


def brute_table(games):
    """Standings by plain counting: {(season, team): [mp, w, d, l, gf, ga]}."""
    out = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for season, h, a, hs, as_ in games:
        for team, gf, ga in ((h, hs, as_), (a, as_, hs)):
            r = out[(season, team)]
            r[0] += 1
            r[1 + (0 if gf > ga else 1 if gf == ga else 2)] += 1
            r[4] += gf
            r[5] += ga
    return out


FINISHED_ONE = [  # (season, home, away, hs, as) of finished games of league AAA-One, aliases resolved
    ("2021", "Reds", "Blues", 2, 1), ("2021", "Blues", "Reds", 1, 1), ("2021", "Greens", "Blues", 0, 3),
    ("2122", "Greens", "Reds", 4, 0),
]


def test_scores_league_table_counts_every_finished_game(spark, tables):
    fixtures, cat, al = tables
    got = st.scores_league_table(fixtures, cat, al).collect()
    want = brute_table([(s, h, a, hs, as_) for s, h, a, hs, as_ in FINISHED_ONE])
    known = {(r["season"], r["team"]): [r["mp"], r["w"], r["d"], r["l"], r["gf"], r["ga"]]
             for r in got if r["league"] == "AAA-One"}
    assert known == dict(want)
    for r in got:
        assert r["gd"] == r["gf"] - r["ga"]
        assert r["pts"] == 3 * r["w"] + r["d"]
    top = [r for r in got if r["league"] == "AAA-One" and r["season"] == "2021" and r["position"] == 1]
    assert [r["team"] for r in top] == ["Blues"]
    # Teams of leagues outside the catalog don't share a table.
    assert all(r["league"] is not None for r in got)


def test_team_match_logs_for_and_against_mirror_each_other(spark, tables):
    fixtures, cat, al = tables
    own = st.reference_team_match_logs(fixtures, cat, al, "standard").collect()
    opp = st.reference_team_match_logs(fixtures, cat, al, "standard", opponent_stats=True).collect()
    own_by = {(r["game_id"], r["team"]): r["goals"] for r in own}
    opp_by = {(r["game_id"], r["opponent"]): r["goals"] for r in opp}
    assert own_by == opp_by
    assert len(own) == 2 * 5  # five games of known leagues, two teams each; the unknown league is left out
    sched = st.reference_team_match_logs(fixtures, cat, al, "schedule").collect()
    assert {r["result"] for r in sched if r["game_id"] == 5001} == {"W", "L"}
    assert all(r["result"] is None for r in sched if r["game_id"] == 5004)


def test_team_match_logs_reject_unknown_type_and_schedule_against(spark, tables):
    fixtures, cat, al = tables
    with pytest.raises(ValueError):
        st.reference_team_match_logs(fixtures, cat, al, "passing")
    with pytest.raises(ValueError):
        st.reference_team_match_logs(fixtures, cat, al, "schedule", opponent_stats=True)


def test_team_season_stats_sum_the_logs(spark, tables):
    fixtures, cat, al = tables
    got = {(r["season"], r["team"]): r for r in st.reference_team_season_stats(fixtures, cat, al).collect()}
    want = brute_table(FINISHED_ONE)
    for (season, team), (mp, w, d, lose, gf, ga) in want.items():
        r = got[(season, team)]
        assert (r["played"], r["wins"], r["draws"], r["losses"], r["goals"]) == (mp, w, d, lose, gf)
    assert got[("2021", "Reds")]["games"] == 3  # two finished and one not started


def test_reference_leagues_and_seasons(spark, tables):
    fixtures, cat, al = tables
    leagues = {r["league"]: r for r in st.reference_leagues(fixtures, cat).collect()}
    assert set(leagues) == {"AAA-One", "AAA-Two", "INT-Combined"}
    assert (leagues["AAA-One"]["first_season"], leagues["AAA-One"]["last_season"]) == ("2021", "2122")
    assert leagues["AAA-Two"]["n_seasons"] == 0
    split = {r["league"] for r in st.reference_leagues(fixtures, cat, split_combined=True).collect()}
    assert split == {"AAA-One", "AAA-Two"}
    seasons = {(r["season"], r["n_games"]) for r in st.reference_seasons(fixtures, cat, al).collect()}
    assert seasons == {("2021", 4), ("2122", 1)}


def test_match_headers_scores_from_goal_events(spark):
    t = dt.datetime(2021, 3, 1, 12, tzinfo=UTC)
    heads = spark.createDataFrame(
        [(7, t, 10, "Reds FC", 20, "Blues", [(1, "Ann"), (2, "Bo")]),
         (7, t - dt.timedelta(minutes=5), 10, "Reds FC", 20, "Blues", [(1, "Ann")])],
        "game_id bigint, fetched_at timestamp, home_team_id bigint, home_team string, away_team_id bigint, "
        "away_team string, player_names array<struct<player_id:bigint,name:string>>",
    )
    own_goal = [("OwnGoal", None)]
    events = spark.createDataFrame(
        [
            (7, t, 1, "Goal", 10, "FirstHalf", []),
            (7, t, 2, "Goal", 20, "FirstHalf", own_goal),  # an away player's own goal: a home goal
            (7, t, 3, "Goal", 20, "SecondHalf", []),
            (7, t, 4, "Pass", 10, "SecondHalf", []),
            (7, t, 3, "Goal", 20, "SecondHalf", []),  # a copy of event 3
            # An older poll with one more goal, replaced by the newest poll above.
            (7, t - dt.timedelta(minutes=5), 9, "Goal", 20, "FirstHalf", []),
        ],
        "game_id bigint, fetched_at timestamp, id bigint, type string, team_id bigint, period string, "
        "qualifiers array<struct<type:string,value:string>>",
    )
    fixtures = spark.createDataFrame(
        [("event_feed", 7, "AAA - One", "2020/2021", "2021-03-01T12:00:00Z", 1, 10, "Reds", 20, "Blues", 100, 2, 1,
          None, None, t)],
        FIXTURE_SCHEMA,
    )
    cat = spark.createDataFrame([("AAA-One", "event_feed", "AAA - One", "Aug", "May", None)], CATALOG_SCHEMA)
    r = ev.match_headers(heads, events, fixtures, cat, aliases(spark)).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["league"], r["season"], r["home_team"], r["away_team"], r["result"]) == (
        "AAA-One", "2021", "Reds", "Blues", "2 : 1")
    assert r["details"]["Half time"] == "2 : 0"
    assert r["details"]["Full time"] == "2 : 1"
    assert r["details"]["Players"] == "2"
    assert r["details"]["Kick off"] == "12:00"
