"""League, season, team, player, stage and preview pages, on pages made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pitchframe.operators.columns import names_in
from pitchframe.plans import reference, site

PAGE = "page_id long, path string, fetched_at timestamp, html string"
CATALOG = "league string, provider string, source_id string, season_start string, season_end string, season_code string"


def landed(spark, *pages: tuple[str, str]):
    day = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, p, day + dt.timedelta(days=i), h) for i, (p, h) in enumerate(pages)], PAGE)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("AAA-One", "ref_stats", "One", None, None, "multi-year"), ("INT-Cup", "ref_stats", "Cup", None, None, "single-year"),
            ("AAA-One", "event_feed", "7", None, None, "multi-year")]
    return spark.createDataFrame(rows, CATALOG)


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("Reds", "Red & Co", 1)], "alias string, team string, list_pos int")


def table(table_id: str, groups: list[tuple[str, int]], names: list[str], *rows: list[str]) -> str:
    head = "".join(f'<th colspan="{n}">{g}</th>' for g, n in groups)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f'<table id="{table_id}"><thead><tr>{head}</tr><tr>{"".join(f"<th>{n}</th>" for n in names)}</tr></thead><tbody>{body}</tbody><tfoot><tr><th>Total</th></tr></tfoot></table>'


def hidden(text: str) -> str:
    return f'<html><body><div id="all"><!-- <div id="div_stats_standard">{text}</div> --></div></body></html>'


def test_player_tables_in_comments_become_one_table(spark, aliases):
    link = '<a href="/en/players/{}/">{}</a>'.format
    names = ["Rk", "Player", "Nation", "Squad", "Min", "Gls", "Ast", "Gls", "Ast", "Matches"]
    full = table(
        "stats_standard", [("", 4), ("Playing Time", 1), ("Performance", 2), ("Per 90 Minutes", 2), ("", 1)], names,
        ["1", link("a1", "Ann"), "aa", "Reds", "1,200", "3", "1", "0.2", "0.1", "x"], names,
        ["2", link("b2", "B&eacute;a"), "bb", "Blues", "", "4", "0", "0.4", "0", "x"],
    )
    blank = table("stats_standard", [("", 4), ("Playing Time", 1), ("", 2), ("Per 90 Minutes", 2), ("", 1)], names,
                  ["1", link("c3", "Cy"), "cc", "Blues", "90", "5", "6", "0.7", "0.8", "x"])
    older = table("stats_standard", [("", 3), ("Playing Time", 1), ("", 2), ("Per 90 Minutes", 1), ("", 1)],
                  ["Rk", "Player", "Squad", "Min", "Gls", "Ast", "Gls", "Matches"],
                  ["1", link("d4", "Di"), "Greens", "10", "7", "8", "0.9", "x"])
    pages = landed(
        spark, ("ref_stats/players_AAA-One_2021_standard_p0.html", hidden(full)),
        ("ref_stats/players_AAA-One_2122_standard_p0.html", hidden(blank)),
        ("ref_stats/players_INT-Cup_2015_standard_p0.html", hidden(older)),
        ("ref_stats/players_AAA-One_2122_standard_p0.html", "Just a moment..."),
        ("ref_stats/players_AAA-One_2021_shooting_p0.html", hidden(full.replace("stats_standard", "stats_shooting"))),
    )
    stats = site.player_season_stats(pages, aliases)
    values = ["playing_time_min", "performance_gls", "performance_ast", "per_90_minutes_gls", "per_90_minutes_ast"]
    assert stats.columns == ["league", "season", "team", "player", "player_id", "nation", *values]
    assert dict(stats.dtypes)["playing_time_min"] == "bigint" and dict(stats.dtypes)["per_90_minutes_gls"] == "double"
    assert {r["player"]: tuple(r)[:3] + tuple(r)[4:] for r in stats.collect()} == {
        "Ann": ("AAA-One", "2021", "Red & Co", "a1", "aa", 1200, 3, 1, 0.2, 0.1),
        "Béa": ("AAA-One", "2021", "Blues", "b2", "bb", None, 4, 0, 0.4, 0.0),
        "Cy": ("AAA-One", "2122", "Blues", "c3", "cc", 90, 5, 6, 0.7, 0.8),
        "Di": ("INT-Cup", "2015", "Greens", "d4", "Greens", 10, 7, 8, 0.9, None),
    }
    with pytest.raises(ValueError, match="stat_type"):
        site.player_season_stats(pages, aliases, "luck")


def test_team_statistics_for_and_against(spark, aliases):
    def one(side: str, squad: str, goals: str) -> str:
        return table(f"stats_squads_shooting_{side}", [("", 2), ("Standard", 2)], ["Squad", "# Pl", "Gls", "SoT%"],
                     [f'<a href="/en/squads/r1/">{squad}</a>', "20", goals, "33.3"])

    pages = landed(spark, ("ref_stats/teams_AAA-One_2021_p0.html", one("for", "Reds", "5") + one("against", "vs Reds", "2")))
    for against, goals in ((False, 5), (True, 2)):
        got = site.team_season_stats(pages, aliases, "shooting", against).collect()
        assert [tuple(r) for r in got] == [("AAA-One", "2021", "Red & Co", "r1", 20, goals, 33.3)]


def test_match_logs_orient_games_and_fill_dates(spark, catalog, aliases):
    names = ["Date", "Comp", "Venue", "Result", "Opponent", "Sh", "Gls", "SoT%", "Match Report"]

    def report(key: str, text: str = "Match Report") -> str:
        return f'<a href="/en/matches/{key}/x">{text}</a>'

    log = table(
        "matchlogs_for", [("", 5), ("Standard", 3), ("", 1)], names,
        ["2020-09-01", "Other Cup", "Home", "W", "Blues", "1", "1", "100", report("m0")],
        ["", "One", "Away", "L", "Blues", "9", "2", "22.2", report("m1")],
        names,
        ["2020-09-08", "One", "Home", "D", "Blues", "n/a", "", "", report("m2", "Head-to-Head")],
        ["2020-09-15", "One", "Neutral", "W", "Blues", "3", "1", "50", ""],
    )
    pages = landed(spark, ("ref_stats/matchlogs_Reds_2021_shooting_p0.html", log),
                   ("ref_stats/matchlogs_Reds_2021_keeper_p0.html", log.replace("Standard", "Saves")))
    rows = site.team_shooting_logs(pages, catalog, aliases).orderBy("date").collect()
    got = [(str(r["date"]), r["game"], r["game_id"], r["standard_gls"], r["standard_sh"], r["standard_sot_pct"]) for r in rows]
    assert got == [
        ("2020-09-01", "2020-09-01 Blues-Red & Co", "m1", 2, 9, 22.2),
        ("2020-09-08", "2020-09-08 Red & Co-Blues", None, None, None, None),
        ("2020-09-15", "2020-09-15 Blues-Red & Co", None, 1, 3, 50.0),
    ]
    assert all((r["league"], r["season"], r["team"], r["standard_pk"]) == ("AAA-One", "2021", "Red & Co", None) for r in rows)
    assert site.team_shooting_logs(pages, catalog, aliases, opponent_stats=True).isEmpty()
    keeper = site.team_match_logs(pages, catalog, aliases, "keeper")
    assert keeper.columns[-3:] == ["saves_sh", "saves_gls", "saves_sot_pct"] and keeper.count() == 3


def test_leagues_and_seasons_of_the_site(spark, catalog):
    def flat(table_id: str, names: list[str], *rows: list[str]) -> str:
        return table(table_id, [], names, *rows).replace("<tr></tr>", "")

    pages = landed(
        spark,
        ("ref_stats/leagues.html", flat("comps_club", ["Competition Name", "Country", "First Season", "Last Season"],
                                        ['<a href="/en/comps/1/">One</a>', "AAA", "2015-2016", "2020-2021"]) * 2),
        ("ref_stats/seasons_AAA-One.html", flat("seasons", ["Season", "Champion"], ['<a href="/s/1">2019-2020</a>', "Reds"])),
        ("ref_stats/seasons_INT-Cup.html", flat("seasons", ["Year", "Final"], ['<a href="/s/2">2019</a>', "Blues"])),
    )
    assert [tuple(r) for r in site.site_leagues(pages, catalog).collect()] == [
        ("AAA-One", "One", "AAA", "/en/comps/1/", "2015-2016", "2020-2021")
    ]
    assert sorted(map(tuple, site.site_seasons(pages, catalog).collect())) == [
        ("AAA-One", "1920", "2019-2020", "/s/1", "Reds", "round-robin"), ("INT-Cup", "2019", "2019", "/s/2", "Blues", "elimination"),
    ]


def test_a_named_stage_replaces_the_default(spark):
    def stage(n: int, last: str = "Show") -> str:
        return f"/Regions/5/Tournaments/6/Seasons/7/Stages/{n}/{last}/"

    menu = f'<div id="sub-navigation"><a href="{stage(1)}">Summary</a><a href="{stage(1, "Fixtures")}">Fixtures</a></div>'
    listed = f'<select id="stages"><option value="{stage(1)}">Regular</option><option value="{stage(2)}">Play-offs</option></select>'
    pages = landed(spark, ("event_feed/seasons/AAA-One_2021.html", menu + listed), ("event_feed/seasons/INT-Cup_2019.html", menu))
    got = site.season_stages(pages)
    assert got.columns == ["league", "season", "stage_id", "region_id", "tournament_id", "season_id", "stage"]
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("AAA-One", "2021", 1, 5, 6, 7, "Regular"), ("AAA-One", "2021", 2, 5, 6, 7, "Play-offs"), ("INT-Cup", "2019", 1, 5, 6, 7, None),
    ]


def test_missing_players_of_both_sides(spark, catalog, aliases):
    def side(*players: tuple[int, str, str, str]) -> str:
        rows = "".join(
            f'<tr><td class="pn"><a href="/Players/{i}/Show/">{n}</a></td><td class="reason"><span title="{r}"></span></td>'
            f'<td class="x">{s}</td></tr>' for i, n, r, s in players
        )
        return f"<div><table><thead><tr><th>Player</th><th>Reason</th><th>Status</th></tr></thead><tbody>{rows}</tbody></table></div>"

    page = '<div id="missing-players"><div>Missing Players</div>{}{}</div>'.format
    pages = landed(
        spark, ("event_feed/previews/AAA-One_2021/11.html", page(side((1, "Ann", "knee", "Out")), side((2, "Bo", "banned", "Out"), (3, "Cy", "ill", "Doubtful")))),
        ("event_feed/previews/AAA-One_2021/12.html", page("<div>No players reported</div>", side((4, "Di", "ill", "Out")))),
    )
    fixture = [("event_feed", 11, "7", "2020/2021", "2020-09-01T15:00:00Z", 5, "Reds", 6, "Blues", 0, None, None, dt.datetime(2020, 8, 1))]
    fixtures = spark.createDataFrame(
        fixture, "provider string, game_id long, league_source string, season_text string, kickoff string, home_team_id long, "
        "home_team string, away_team_id long, away_team string, status_code int, home_score int, away_score int, fetched_at timestamp",
    )
    got = site.missing_players(pages, fixtures, catalog, aliases).orderBy("player").collect()
    assert [(r["team"], r["player"], r["player_id"], r["reason"], r["status"]) for r in got] == [
        ("Red & Co", "Ann", 1, "knee", "Out"), ("Blues", "Bo", 2, "banned", "Out"), ("Blues", "Cy", 3, "ill", "Doubtful"),
        (None, "Di", 4, "ill", "Out"),
    ]
    assert got[0]["game"] == "2020-09-01 Red & Co-Blues"


def test_too_many_names_are_no_columns(spark):
    many = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(11)), lambda i: i.cast("string")).alias("names"))
    with pytest.raises(ValueError, match="more than 10"):
        names_in(many, F.col("names"), 10)


def test_script_values_of_any_length_come_back_whole(spark):
    # Content made up for the test.
    value = '[{"a":"' + "x" * 1_000_000 + '"}]'
    page = f"<script>var teams = JSON.parse('{value}');</script>"
    got = reference.script_json_extract(landed(spark, ("p", page))).filter("form = 'json_parse'").collect()
    assert [(r["name"], r["value"], r["is_json"]) for r in got] == [("teams", value, True)]
