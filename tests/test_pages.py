"""Match-report extraction on pages built here, with the expected rows written out by hand.

The pages are made up for the test: two teams, one alias spelling, a lineup
with and one without a bench marker, a repeated header row and a footer in
the summary table, events whose minutes sort differently as text, an older
copy of the same report, and a newer block page at the same path.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from pitchframe.plans import pages
from pitchframe.plans import reference as ref
from pitchframe.sources import html

UTC = dt.timezone.utc
PAGE_SCHEMA = "page_id bigint, path string, fetched_at timestamp, html string"


def lineup(block: str, team: str, players: list[tuple[int, str]], bench: list[tuple[int, str]] | None) -> str:
    rows = [f'<tr><th colspan="2">{team} (4-4-2)</th></tr>']
    rows += [f'<tr><td>{n}</td><td><a href="/en/players/{name}/">{name}</a></td></tr>' for n, name in players]
    if bench is not None:
        rows.append('<tr><th colspan="2">Bench</th></tr>')
        rows += [f'<tr><td>{n}</td><td><a href="/en/players/{name}/">{name}</a></td></tr>' for n, name in bench]
    return f'<div class="lineup" id="{block}"><table>{"".join(rows)}</table></div>'


HEADER = "<tr><th>Player</th><th>#</th><th>Pos</th><th>Min</th><th>Gls</th><th>Sh</th></tr>"


def summary(team_id: str, rows: list[tuple], repeat_header_after: int | None = None) -> str:
    body = []
    for i, (name, num, pos, minutes, gls, sh) in enumerate(rows):
        body.append(f'<tr><th><a href="/en/players/{name}/">{name}</a></th><td>{num}</td><td>{pos}</td>'
                    f"<td>{minutes}</td><td>{gls}</td><td>{sh}</td></tr>")
        if repeat_header_after == i:
            body.append(HEADER.replace("<tr>", '<tr class="thead">'))
    return (
        f'<table id="stats_{team_id}_summary"><thead><tr><th colspan="4"></th><th colspan="2">Performance</th></tr>'
        f"{HEADER}</thead><tbody>{''.join(body)}</tbody>"
        f"<tfoot><tr><th>{len(rows)} Players</th><td></td><td></td><td>999</td><td>9</td><td></td></tr></tfoot></table>"
    )


def event(side: str, clock: str, score: str, icon: str, who: str, other: str | None = None) -> str:
    second = f"<small>for <a>{other}</a></small>" if other else ""
    return (
        f'<div class="event {side}"><div>{clock}&rsquo;<br/><small><span>{score}</span></small></div>'
        f'<div><div class="event_icon {icon}"></div><div><div><a>{who}</a></div>{second}</div></div></div>'
    )


def report(home: str = "Reds FC", goals: str = "1:0") -> str:
    return (
        "<html><head><title>Report</title><script>var x = 1;</script></head><body>"
        '<div class="scorebox"><div><strong><a href="/en/squads/aaaaaaaa/Reds">' + home + "</a></strong></div>"
        '<div><strong><a href="/en/squads/bbbbbbbb/Blues">Blues</a></strong></div></div>'
        + lineup("a", home, [(1, "Ann"), (9, "Bo")], [(12, "Cy")])
        + summary("aaaaaaaa", [("Ann", 1, "GK", 90, 0, 0), ("Bo", 9, "FW", 80, 1, 5), ("Cy", 12, "FW", 10, 0, 1)],
                  repeat_header_after=0)
        + lineup("b", "Blues", [(1, "Di")], None)
        + summary("bbbbbbbb", [("Di", 1, "GK", 90, 0, 0)])
        + '<div id="events_wrap">'
        + event("a", "45+2", goals, "goal", "Bo")
        + event("b", "9", "0:0", "yellow_card", "Di")
        + event("a", "10", "0:0", "substitute_in", "Cy", "Bo")
        + "</div><!-- <table id=\"hidden\"><tr><td>1</td></tr></table> --></body></html>"
    )


T = dt.datetime(2022, 5, 1, tzinfo=UTC)


@pytest.fixture
def landed(spark):
    rows = [
        (1, "ref_stats/match_0000abcd.html", T, report()),
        # An older fetch of the same report with another score: the newer good page wins.
        (2, "ref_stats/match_0000abcd.html", T - dt.timedelta(days=9), report(goals="5:5")),
        # A newer block page at the same path must not replace the good page.
        (3, "ref_stats/match_0000abcd.html", T + dt.timedelta(days=1), "<html>Just a moment...</html>"),
        (4, "ref_stats/match_0000ffff.html", T, ""),
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    aliases = spark.createDataFrame([("Reds FC", "Reds", 0)], "alias string, team string, list_pos int")
    return pages_df, aliases


def test_triage_labels_each_page(spark, landed):
    pages_df, _ = landed
    got = {r["page_id"]: r["status"] for r in pages.page_triage(pages_df).collect()}
    assert got == {1: "ok", 2: "ok", 3: "blocked", 4: "empty"}


def test_match_teams(spark, landed):
    got = sorted(tuple(r) for r in pages.reference_match_teams(*landed).collect())
    assert got == [("0000abcd", False, "Blues", "bbbbbbbb"), ("0000abcd", True, "Reds", "aaaaaaaa")]


def test_lineups(spark, landed):
    got = sorted(
        (r["team"], r["player"], r["jersey_number"], r["is_starter"], r["row_no"], r["minutes_played"])
        for r in pages.reference_lineups(*landed).collect()
    )
    assert got == [
        ("Blues", "Di", 1, None, 1, 90),
        ("Reds", "Ann", 1, True, 1, 90),
        ("Reds", "Bo", 9, True, 2, 80),
        ("Reds", "Cy", 12, False, 3, 10),
    ]


def shuffles_by(frame, *keys: str) -> int:
    """How often the plan deals rows out by exactly these columns."""
    plan = re.sub(r"#\d+L?", "", frame._jdf.queryExecution().executedPlan().toString())
    return plan.count(f"Exchange hashpartitioning({', '.join(keys)}, ")


def test_page_text_and_lineups_move_once(spark, landed):
    # Any table counts as large here, so that Spark alone would join by a shuffle.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        usable = pages.newest_usable_pages(landed[0])
        assert shuffles_by(usable, "page_id") == 1
        assert [r["page_id"] for r in usable.collect()] == [1]
        lineups = pages.reference_lineups(*landed)
        assert shuffles_by(lineups, "game_id", "block") == 0
        assert shuffles_by(lineups, "game_id", "table_id", "col") == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lineups_of_odd_reports(spark, landed):
    # Made up for the test: one game's report at two paths, a cell without a header, a number that
    # the summary table lacks, a table without a header, and another table with the same players.
    odd = (
        report().replace("<td>90</td><td>0</td><td>0</td></tr>", "<td>90</td><td>0</td><td>0</td><td>7</td></tr>", 1)
        .replace("<td>9</td><td>FW</td>", "<td></td><td>FW</td>")
        .replace("stats_bbbbbbbb_summary", "stats_bbbbbbbb_passing")
    )
    bare = re.sub(r"<thead>.*?</thead>", "", report())
    rows = [(1, "a/match_1.html", T, odd), (2, "b/match_1.html", T, odd), (3, "match_2.html", T, bare)]
    got = sorted(
        (r["game_id"], r["team"], r["player"], r["jersey_number"], r["row_no"], r["minutes_played"])
        for r in pages.reference_lineups(spark.createDataFrame(rows, PAGE_SCHEMA), landed[1]).collect()
    )
    # Each lineup of the doubled report meets both reports' teams.
    twice = [("Blues", "Di", 1, 1, 0), ("Blues", "Di", 1, 2, 0), ("Reds", "Ann", 1, 1, 90), ("Reds", "Ann", 1, 2, 90),
             ("Reds", "Bo", 9, 3, 0), ("Reds", "Bo", 9, 4, 0), ("Reds", "Cy", 12, 5, 10), ("Reds", "Cy", 12, 6, 10)]
    once = [("Blues", "Di", 1, 1, 0), ("Reds", "Ann", 1, 1, 0), ("Reds", "Bo", 9, 2, 0), ("Reds", "Cy", 12, 3, 0)]
    assert got == sorted([("1", *r) for r in twice + twice] + [("2", *r) for r in once])


def test_match_events_in_match_time_order(spark, landed):
    got = [
        (r["seq"], r["team"], r["minute"], r["base_minute"], r["added"], r["match_minute"], r["score"],
         r["event_type"], r["player1"], r["player2"])
        for r in sorted(pages.reference_match_events(*landed).collect(), key=lambda r: r["seq"])
    ]
    assert got == [
        (1, "Blues", "9", 9, 0, 9, "0:0", "yellow_card", "Di", None),
        (2, "Reds", "10", 10, 0, 10, "0:0", "substitute_in", "Cy", "Bo"),
        (3, "Reds", "45+2", 45, 2, 47, "1:0", "goal", "Bo", None),
    ]


def test_player_match_stats_skip_repeated_header_and_footer(spark, landed):
    got = sorted(
        (r["team"], r["row_no"], r["player"], r["jersey_number"], r["position"], r["minutes"],
         r["performance_gls"], r["performance_sh"])
        for r in pages.reference_player_match_stats(*landed).collect()
    )
    assert got == [
        ("Blues", 1, "Di", 1, "GK", 90, 0, 0),
        ("Reds", 1, "Ann", 1, "GK", 90, 0, 0),
        ("Reds", 2, "Bo", 9, "FW", 80, 1, 5),
        ("Reds", 3, "Cy", 12, "FW", 10, 0, 1),
    ]


def test_header_reconcile_and_types(spark, landed):
    pages_df, _ = landed
    report_rows = ref.header_reconcile_report(pages_df).collect()
    names = {(r["kind"], r["col"]): r["column_name"] for r in report_rows}
    assert names[("stats_summary", 4)] == "Performance_Gls"
    assert names[("stats_summary", 0)] == "Player"
    assert not any(r["differs"] for r in report_rows)
    types = {r["column"]: r["inferred_type"] for r in ref.column_type_inference(pages_df).collect()}
    assert types["stats_summary.min"] == "int"
    assert types["stats_summary.pos"] == "string"
    assert types["stats_summary.performance_gls"] == "int"


def test_headers_are_not_sent_to_every_task(spark, landed):
    pages_df, aliases = landed
    for found in (ref.column_type_inference(pages_df), ref.with_headers(ref.table_cells(pages_df))):
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_workers_parse_a_batch_of_pages_in_slices():
    # Pages made up for the test.
    batch = pd.DataFrame({"page_id": range(5), "game_id": list("abcde"), "html": ["<table id='t'><tr><td>1" + " " * 600_000] * 4 + [None]})
    found = list(html._parts_batches([batch]))
    assert len(found) > 1
    whole = pd.concat(found)
    assert whole["page_id"].tolist() == list(range(5)) and whole["game_id"].tolist() == list("abcde")
    assert [len(c) for c in whole["cells"]] == [1, 1, 1, 1, 0]


def test_script_json_extract(spark):
    # Made-up script text for the test.
    html = "<script>var a = JSON.parse('{\\x22k\\x22: \\x22\\u00e9\\x22}'); var b = [1, 2];</script>"
    df = spark.createDataFrame([(1, "p.html", T, html)], PAGE_SCHEMA)
    got = {r["name"]: (r["form"], r["value"], r["is_json"]) for r in ref.script_json_extract(df).collect()}
    assert got == {"a": ("json_parse", '{"k": "é"}', True), "b": ("literal", "[1, 2]", True)}


def test_deeply_nested_pages_and_several_links_in_one_element():
    from pitchframe.sources.html import parse

    root = parse("<div class='scorebox'><strong><a href='/a'>A</a><a href='/b'>B</a></strong></div>" + "<i>" * 3000 + "x")
    assert root.text() == "ABx"
    assert len(root.find_all("i")) == 3000


def test_script_values_may_hold_semicolons_tags_and_wide_characters(spark):
    from pitchframe.plans.reference import script_json_extract

    # Page made up for the test.
    html = r"""<script>var a = {"k": "x;y", "t": "<b>"}; var b = JSON.parse('{"e": "\\ud83d\\ude00"}');</script>"""
    pages = spark.createDataFrame([(1, "p", html.replace("\\\\", "\\"))], "page_id long, path string, html string")
    got = {r["name"]: r["value"] for r in script_json_extract(pages).collect()}
    assert got == {"a": '{"k": "x;y", "t": "<b>"}', "b": '{"e": "\U0001f600"}'}


def test_number_of_parse_tasks_follows_the_text(spark, monkeypatch):
    monkeypatch.setattr(pages, "TASK_TEXT", 1_000)
    at = dt.datetime(2021, 1, 1, tzinfo=UTC)
    rows = [(i, f"site/page_{i}.html", at, "<p>" + "x" * 500) for i in range(100)]
    found = pages.newest_usable_pages(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1))
    assert found.count() == 100
    assert found.rdd.getNumPartitions() == 51


@pytest.mark.parametrize(("html", "status"), [
    (None, "empty"), ("", "empty"), (" \n\t ", "empty"), ("null", "empty"), ("\n null\r\n", "empty"),
    ("null and more", "ok"), ("nullnull", "ok"), ("\u00a0", "ok"), ("null\u2028", "ok"), (" \n Just a moment", "blocked"),
])
def test_pages_without_text_are_empty(spark, html, status):
    page = spark.createDataFrame([(1, "site/page.html", dt.datetime(2021, 1, 1, tzinfo=UTC), html)], PAGE_SCHEMA)
    assert [r["status"] for r in pages.page_triage(page).collect()] == [status]


def test_triage_does_not_rewrite_the_text_of_pages(spark):
    page = spark.createDataFrame([(1, "site/page.html", dt.datetime(2021, 1, 1, tzinfo=UTC), "<p>")], PAGE_SCHEMA)
    assert "regexp_replace" not in pages.page_triage(page)._jdf.queryExecution().toString()
