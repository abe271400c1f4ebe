"""Landed statistics-site pages: triage, freshness, and match-report tables.

Triage is pure JVM work (``rlike`` on the page text).  Only pages that pass
it, and only the newest page per path, go through the Python parse step of
:mod:`pitchframe.sources.html`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions import times as T
from pitchframe.functions.text import link_part
from pitchframe.operators import dimensions as dims
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.plans.schedules import reference_schedule
from pitchframe.session import checkpoint_dir
from pitchframe.sources.html import extract_report_parts
from pitchframe.sources.sinks import write_table
from pitchframe.sources.tables import Landing

# Texts that mark a challenge or rate-limit page instead of content.
BLOCK_MARKERS = ("Just a moment", "Checking your browser", "Rate limited")
# Only white space, or the word null.  Other pages fail it within a few characters.
NO_TEXT = r"\A\s*+(?:null\s*+)?\z"
SCOREBOX = r"""class\s*=\s*["']([^"']*\s)?scorebox(\s[^"']*)?["']"""


class BadPagesError(RuntimeError):
    """Some landed pages are empty, blocked or lack their content."""


def page_status(html: F.Column, path: F.Column) -> F.Column:
    """``empty``, ``blocked``, ``no_content`` or ``ok`` for one page."""
    lower = F.lower(html)
    blocked = None
    for marker in BLOCK_MARKERS:
        hit = lower.contains(marker.lower())
        blocked = hit if blocked is None else (blocked | hit)
    return (
        F.when(html.isNull() | html.rlike(NO_TEXT), "empty")
        .when(blocked, "blocked")
        .when(path.contains("/match_") & ~html.rlike(SCOREBOX), "no_content")
        .otherwise("ok")
    )


def page_triage(html_pages: DataFrame, on_error: str = "skip") -> DataFrame:
    """Every page labelled usable (``ok``) or empty, blocked or lacking content.

    With ``on_error='raise'`` the job fails when any page is not ``ok``.
    """
    out = html_pages.select(
        "page_id", "path", "fetched_at", page_status(F.col("html"), F.col("path")).alias("status")
    )
    if on_error == "raise":
        bad = out.filter(F.col("status") != "ok").limit(5).collect()
        if bad:
            raise BadPagesError(f"unusable pages, e.g. {[(r['path'], r['status']) for r in bad]}")
    elif on_error != "skip":
        raise ValueError(f"on_error must be 'skip' or 'raise', not {on_error!r}")
    return out


def page_triage_job(spark: SparkSession, root: str, on_error: str = "skip") -> DataFrame:
    return page_triage(Landing(spark, root).html_pages, on_error)


def quarantine_pages(html_pages: DataFrame, out_path: str) -> None:
    """Write pages that are not usable, with their status, to a quarantine table."""
    bad = html_pages.withColumn("status", page_status(F.col("html"), F.col("path"))).filter(
        F.col("status") != "ok"
    )
    write_table(bad, out_path, partition_by=["status"])


def stale_payloads(html_pages: DataFrame, as_of: dt.datetime, max_age_days: int) -> DataFrame:
    """Paths whose newest page is empty, blocked or older than ``max_age_days`` before ``as_of``."""
    newest = latest_per_key(
        html_pages.select("path", "fetched_at", "page_id", "html"), ["path"], ["fetched_at", "page_id"]
    )
    status = page_status(F.col("html"), F.col("path"))
    limit = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(max_age_days))
    reason = (
        F.when(status.isin("empty", "blocked"), status)
        .when(F.col("fetched_at") < limit, "stale")
    )
    return newest.select("path", "page_id", "fetched_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


DEFAULT_AS_OF = dt.datetime(1980, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_MAX_AGE_DAYS = 365


def stale_payloads_job(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, max_age_days: int = DEFAULT_MAX_AGE_DAYS
) -> DataFrame:
    return stale_payloads(Landing(spark, root).html_pages, as_of, max_age_days)


#: Characters of page text that one task parses, about.
TASK_TEXT = 16_000_000


def spread_for_python(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """``pages`` dealt by id over tasks of about ``TASK_TEXT`` characters, at least one for each core.

    Parsing takes far more time and memory than reading.  Pages compress well, and a file
    may hold them in one row group, so the scan's own partitions can be few and huge.  The
    number of tasks comes from the text of all ``landed`` pages, so neither the longest task
    nor a worker's memory grows with the table.
    """
    text = landed.agg(F.sum(F.length("html").cast("long"))).first()[0] or 0
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return pages.repartition(max(cores, text // TASK_TEXT + 1), "page_id")


def newest_usable_pages(html_pages: DataFrame) -> DataFrame:
    """The newest usable page per path.

    The newest page per path is chosen on slim columns (path, time, id) with
    an aggregate that Spark combines map-side, so a path fetched very many
    times never lands whole in one task and no page text is shuffled for
    it.  The usable pages are then semi-joined to the chosen page ids.  Up to
    a fixed number of pages the ids are broadcast, so that page text moves only
    once, to the tasks that parse it.  Beyond that the join shuffles on the
    page id, which is unique per page and so spreads evenly.
    """
    ok = html_pages.filter(page_status(F.col("html"), F.col("path")) == "ok").select(
        "path", "fetched_at", "page_id", "html"
    )
    newest = latest_per_key(ok.select("path", "fetched_at", "page_id"), ["path"], ["fetched_at", "page_id"])
    chosen = dims.bounded_broadcast(newest.select("page_id"), source=html_pages)
    return spread_for_python(ok.join(chosen, "page_id", "left_semi"), html_pages)


def usable_reports(html_pages: DataFrame) -> DataFrame:
    """The newest usable page per match-report path, with its game id."""
    return newest_usable_pages(html_pages).withColumn("game_id", F.regexp_extract("path", r"match_(.*)\.html", 1))


def report_parts(html_pages: DataFrame) -> DataFrame:
    """Parsed parts of every usable report, keyed by game id, parsed once.

    The parts are checkpointed to the session's checkpoint folder: the jobs
    read them in several branches (teams, lineups, table cells), and without
    the checkpoint each branch would parse every page again.  The checkpoint
    also cuts the lineage, so a lost executor does not force a re-parse.
    """
    checkpoint_dir(html_pages.sparkSession)
    return extract_report_parts(usable_reports(html_pages)).checkpoint(eager=True)


def _teams(parts: DataFrame, team_aliases: DataFrame) -> DataFrame:
    teams = parts.select("game_id", F.explode("teams").alias("t")).filter(F.col("t.pos") < 2).select(
        "game_id",
        (F.col("t.pos") == 0).alias("is_home"),
        F.col("t.name").alias("team"),
        F.get(F.split(F.col("t.href"), "/"), 3).alias("team_id"),
    )
    return dims.canonical_teams(teams, team_aliases, "team")


def reference_match_teams(html_pages: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """The two teams of each match report with their site ids; home first in the scorebox."""
    return _teams(report_parts(html_pages), team_aliases).select("game_id", "is_home", "team", "team_id")


def reference_match_teams_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return reference_match_teams(t.html_pages, t.team_aliases)


def report_games(
    html_pages: DataFrame, report_links: DataFrame, fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """The scheduled game of each match report, so that its tables can be joined to the schedule.

    The site's schedule links to its reports; of several links to one report the newest
    counts.  ``status`` says whether a link and its game were found, ``teams_agree``
    whether report and schedule name the same home and away team.
    """
    parts = report_parts(html_pages)
    teams = _teams(parts, team_aliases).groupBy("game_id").agg(
        F.max(F.when(F.col("is_home"), F.col("team"))).alias("_home"), F.max(F.when(~F.col("is_home"), F.col("team"))).alias("_away")
    )
    links = report_links.select(link_part(F.col("report_link"), 3).alias("report"), "fetched_at", F.col("game_id").alias("fixture_id"))
    links = latest_per_key(links.filter("report is not null"), ["report"], ["fetched_at", "fixture_id"]).select("report", "fixture_id")
    games = reference_schedule(fixtures, league_catalog, team_aliases).select(
        F.col("game_id").alias("fixture_id"), "league", "season", "game", "date", "home_team", "away_team", F.lit(True).alias("_found")
    )
    status = F.when(F.col("fixture_id").isNull(), "no_link").when(F.col("_found").isNull(), "no_fixture").otherwise("matched")
    return (
        parts.select("game_id").join(teams, "game_id", "left")
        .join(links, F.col("game_id") == F.col("report"), "left").join(games, "fixture_id", "left")
        .select(
            "game_id", "fixture_id", "league", "season", "game", "date", status.alias("status"),
            F.when(
                F.col("_home").isNotNull() & F.col("_away").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull(),
                (F.col("_home") == F.col("home_team")) & (F.col("_away") == F.col("away_team")),
            ).alias("teams_agree"),
        )
    )


def report_games_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return report_games(t.html_pages, t.report_links, t.fixtures, t.league_catalog, t.team_aliases)


def _summary_rows(parts: DataFrame, teams: DataFrame) -> DataFrame:
    """Body cells of each team's summary table with their two-level column names."""
    cells = parts.select("game_id", F.explode("cells").alias("c")).select("game_id", "c.*")
    # A report has many other tables, whose cells need not move.
    cells = cells.filter(F.col("table_id").startswith("stats_") & F.col("table_id").endswith("_summary"))
    wanted = teams.select(
        "game_id", "team", "is_home", F.concat(F.lit("stats_"), F.col("team_id"), F.lit("_summary")).alias("table_id")
    )
    # Dealt out by table, as the cells are for their join, so that headers meet their rows without moving again.
    head = cells.filter(F.col("section") == "thead").repartition("game_id", "table_id")
    header = head.groupBy("game_id", "table_id", "col").agg(
        F.max(F.when(F.col("row") == 0, F.col("text"))).alias("grp"),
        F.max(F.when(F.col("row") == 1, F.col("text"))).alias("stat"),
    ).select(
        "game_id", "table_id", "col",
        F.when(F.coalesce(F.col("grp"), F.lit("")) == "", F.lower("stat"))
        .otherwise(F.lower(F.concat_ws("_", "grp", "stat"))).alias("name"),
        "stat",
    )
    # Spark takes the cells for small and would send them all through the driver; a merge join doesn't.
    body = cells.filter(F.col("section") == "tbody").join(wanted.hint("merge"), ["game_id", "table_id"])
    # Headers grow with the pages, too many to send to every task; hence the merge join.
    header_texts = header.groupBy("game_id", "table_id").agg(
        F.array_sort(F.collect_list(F.struct("col", "stat"))).alias("_hdr"),
        F.map_from_entries(F.collect_list(F.struct("col", "name"))).alias("_names"),
    )
    rows = body.groupBy("game_id", "table_id", "team", "is_home", "row", "row_class").agg(
        F.array_sort(F.collect_list(F.struct("col", F.col("text").alias("stat")))).alias("_cells")
    ).join(header_texts.hint("merge"), ["game_id", "table_id"])
    rows = rows.filter(
        ~F.coalesce(F.col("row_class").contains("thead"), F.lit(False)) & (F.col("_cells") != F.col("_hdr"))
    )
    w = Window.partitionBy("game_id", "table_id").orderBy("row")
    rows = rows.withColumn("row_no", F.row_number().over(w).cast("int"))
    # Names come with the table's rows: joined to single cells, they would part the cells of a row.
    return rows.select(
        "game_id", "table_id", "team", "is_home", "row_no", "_names", F.explode("_cells").alias("c")
    ).filter(F.map_contains_key("_names", F.col("c.col"))).select(
        "game_id", "table_id", "team", "is_home", "row_no", F.col("c.col").alias("col"), F.col("c.stat").alias("text"),
        F.col("_names")[F.col("c.col")].alias("name"),
    )


def reference_player_match_stats(html_pages: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Summary statistics of both teams of each report, one row per player, numbers typed."""
    parts = report_parts(html_pages)
    return _player_stats(parts, _teams(parts, team_aliases))


def _player_stats(parts: DataFrame, teams: DataFrame) -> DataFrame:
    # Dealt out by player row first, so that cells are sorted once, apart from the steps that hold whole tables.
    long = _summary_rows(parts, teams).repartition("game_id", "team", "row_no")

    def pick(name: str):
        return F.max(F.when(F.col("name") == name, F.nullif(F.col("text"), F.lit(""))))

    wide = long.groupBy("game_id", "team", "row_no").agg(
        pick("player").alias("player"),
        pick("#").alias("_num"),
        pick("pos").alias("position"),
        pick("min").alias("_min"),
        pick("performance_gls").alias("_gls"),
        pick("performance_sh").alias("_sh"),
    )
    return wide.select(
        "game_id", "team", "player", "row_no",
        F.col("_num").try_cast("int").alias("jersey_number"),
        "position",
        F.regexp_replace("_min", ",", "").try_cast("int").alias("minutes"),
        F.col("_gls").try_cast("int").alias("performance_gls"),
        F.col("_sh").try_cast("int").alias("performance_sh"),
    )


def reference_player_match_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return reference_player_match_stats(t.html_pages, t.team_aliases)


def _is_player() -> Column:
    """Whether a lineup row names a player: a shirt number and a link."""
    numbered = (F.size("cells") >= 2) & F.get(F.col("cells"), 0).try_cast("int").isNotNull()
    return (F.col("row") > 0) & numbered & F.col("link").isNotNull()


def report_players(html_pages: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Each player in a report's lineups with the site's player id and the team."""
    parts = report_parts(html_pages)
    rows = parts.select("game_id", F.explode("lineups").alias("l")).select("game_id", "l.*").filter("block < 2")
    players = rows.filter(_is_player()).select(
        "game_id", (F.col("block") == 0).alias("is_home"), F.col("link").alias("player"), link_part(F.col("href"), 3).alias("player_id")
    )
    return players.join(_teams(parts, team_aliases).select("game_id", "is_home", "team"), ["game_id", "is_home"], "left")


def reference_lineups(html_pages: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Both lineups of each report with starter flag and minutes from the summary table."""
    parts = report_parts(html_pages)
    teams = _teams(parts, team_aliases)
    rows = parts.select("game_id", F.explode("lineups").alias("l")).select("game_id", "l.*")
    rows = rows.filter(F.col("block") < 2).withColumn("is_home", F.col("block") == 0)
    # Lineups keep one key throughout, so that they are dealt out once for all steps up to their team's name.
    lineup = ["game_id", "is_home"]
    marker = rows.filter(F.col("text") == "Bench").groupBy(*lineup).agg(F.min("row").alias("_bench"))
    players = rows.filter(_is_player()).select(
        *lineup, "row",
        F.col("link").alias("player"),
        F.get(F.col("cells"), 0).try_cast("int").alias("jersey_number"),
    ).join(marker, lineup, "left")
    w = Window.partitionBy(*lineup).orderBy("row")
    players = players.select(
        *lineup, "player", "jersey_number",
        F.when(F.col("_bench").isNotNull(), F.col("row") < F.col("_bench")).alias("is_starter"),
        F.row_number().over(w).cast("int").alias("row_no"),
    ).join(teams.select(*lineup, "team"), lineup, "left")
    # Inside a struct, a missing team or number equals another missing one.
    who = F.struct("team", "jersey_number").alias("_who")
    minutes = _player_stats(parts, teams).groupBy("game_id", "player", who).agg(F.max("minutes").alias("_min"))
    players = players.select("game_id", "player", who, "is_starter", "row_no")
    return players.join(minutes, ["game_id", "player", "_who"], "left").select(
        "game_id", "_who.team", "player", "_who.jersey_number", "is_starter", "row_no",
        F.coalesce(F.col("_min"), F.lit(0)).alias("minutes_played"),
    )


def reference_lineups_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return reference_lineups(t.html_pages, t.team_aliases)


def reference_match_events(html_pages: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Goals, cards and substitutions of each report, numbered in match-time order."""
    parts = report_parts(html_pages)
    teams = _teams(parts, team_aliases)
    ev = parts.select("game_id", F.explode("events").alias("e")).select("game_id", "e.*")
    cls = F.split(F.col("classes"), " ")
    ev = ev.filter(F.array_contains(cls, "event") & (F.array_contains(cls, "a") | F.array_contains(cls, "b")))
    minute = F.regexp_replace(F.trim("clock"), r"[’'′]+$", "")
    ev = ev.select(
        "game_id", "pos", F.array_contains(cls, "a").alias("is_home"),
        minute.alias("minute"),
        F.split(minute, r"\+").getItem(0).try_cast("int").alias("base_minute"),
        F.coalesce(F.get(F.split(minute, r"\+"), 1).try_cast("int"), F.lit(0)).alias("added"),
        T.match_minute(minute).alias("match_minute"),
        "score", "player1", "player2", F.col("icon").alias("event_type"),
    )
    w = Window.partitionBy("game_id").orderBy("base_minute", "added", "pos")
    ev = ev.withColumn("seq", F.row_number().over(w).cast("int"))
    out = ev.join(teams.select("game_id", "is_home", "team"), ["game_id", "is_home"], "left")
    return out.select(
        "game_id", "seq", "team", "minute", "base_minute", "added", "match_minute", "score", "player1", "player2",
        "event_type",
    )


def reference_match_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return reference_match_events(t.html_pages, t.team_aliases)


# Reference SQL (DuckDB) stating what the jobs above return.
PAGE_STATUS_SQL = """(CASE
  WHEN html IS NULL OR trim(regexp_replace(html, '\\s+', ' ', 'g')) IN ('', 'null') THEN 'empty'
  WHEN strpos(lower(html), 'just a moment') > 0 OR strpos(lower(html), 'checking your browser') > 0
       OR strpos(lower(html), 'rate limited') > 0 THEN 'blocked'
  WHEN strpos(path, '/match_') > 0
       AND NOT regexp_matches(html, 'class\\s*=\\s*["'']([^"'']*\\s)?scorebox(\\s[^"'']*)?["'']') THEN 'no_content'
  ELSE 'ok' END)"""

PAGE_TRIAGE_SQL = f"SELECT page_id, path, fetched_at, {PAGE_STATUS_SQL} AS status FROM html_pages"


def stale_payloads_sql(as_of: dt.datetime = DEFAULT_AS_OF, max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> str:
    stamp = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return f"""
WITH n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, page_id DESC) AS rn
                 FROM html_pages) WHERE rn = 1
), r AS (
  SELECT path, page_id, fetched_at,
    CASE WHEN {PAGE_STATUS_SQL} IN ('empty', 'blocked') THEN {PAGE_STATUS_SQL}
         WHEN fetched_at < TIMESTAMPTZ '{stamp}+00' - INTERVAL {max_age_days} DAY THEN 'stale' END AS reason
  FROM n
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


STALE_PAYLOADS_SQL = stale_payloads_sql()
