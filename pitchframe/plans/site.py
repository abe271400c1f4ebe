"""League, season, team and player pages of the statistics site, and season and preview pages of the event provider.

The same table differs between pages: some leagues leave a column group blank, older
seasons lack columns, and one cup has no nations.  :func:`reconciled` gives every
column one name over all pages, so that their rows form one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.keys import game_key
from pitchframe.functions.seasons import normalize_season
from pitchframe.functions.text import column_name, link_id, link_part
from pitchframe.operators import dimensions as dims
from pitchframe.operators.columns import names_in, value_at
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.plans.pages import newest_usable_pages
from pitchframe.plans.reference import typed_columns
from pitchframe.plans.schedules import events_schedule
from pitchframe.session import checkpoint_dir
from pitchframe.sources.site import Find, extract_records, extract_tables
from pitchframe.sources.tables import Landing

PLAYER_STATS = ("standard", "shooting", "keeper", "playing_time", "misc")
TEAM_STATS = (*PLAYER_STATS, "keeper_adv", "passing", "passing_types", "possession", "defense")
LOG_STATS = ("shooting", "keeper", "misc", "passing", "passing_types", "possession", "defense")


def page_tables(site_pages: DataFrame, prefix: str, table_id: str) -> DataFrame:
    """Tables of the newest usable page of each path that begins with ``prefix``.

    Parsed once and saved, because headers and rows are read apart.
    """
    checkpoint_dir(site_pages.sparkSession)
    pages = newest_usable_pages(site_pages.filter(F.col("path").startswith(prefix)))
    tables = extract_tables(pages, table_id).select("page_id", "path", F.explode("tables").alias("t"))
    return tables.select("page_id", "path", "t.*").checkpoint()


def reconciled(tables: DataFrame) -> DataFrame:
    """``tables`` with ``names``, one column name for each place of their header.

    A column is named by its group and its own heading.  Where a page leaves the group
    blank, it comes from the widest header that names one for this heading and that the
    page doesn't use itself.  Only the distinct headers are compared, and they are few.
    """
    layouts = tables.select("header").distinct()
    cells = layouts.select("header", F.posexplode("header").alias("pos", "h")).select("header", "pos", "h.grp", "h.stat")
    groups = (
        cells.filter("grp is not null")
        .groupBy("stat", "grp").agg(F.min(F.struct(-F.size("header"), "pos")).alias("place"))
        .groupBy("stat").agg(F.array_sort(F.collect_list(F.struct("place", "grp"))).alias("known"))
        .select("stat", F.col("known.grp").alias("known"))
    )
    same = Window.partitionBy("header", "stat")
    blank = F.row_number().over(Window.partitionBy("header", "stat", F.col("grp").isNull()).orderBy("pos"))
    named = (
        cells.withColumns({"own": F.collect_set("grp").over(same), "nth": blank}).join(groups, "stat", "left")
        .withColumn("grp", F.coalesce("grp", F.get(F.array_except("known", "own"), F.col("nth") - 1)))
        .groupBy("header")
        .agg(F.array_sort(F.collect_list(F.struct("pos", column_name(F.concat_ws(" ", "grp", "stat")).alias("name")))).alias("n"))
        .select("header", F.col("n.name").alias("names"))
    )
    return tables.join(dims.bounded_broadcast(named, 10_000), "header")


def table_rows(tables: DataFrame) -> DataFrame:
    """The body rows of each table, with the table's names."""
    return tables.select("page_id", "path", "table_id", "names", F.explode("rows").alias("r")).select(
        "page_id", "path", "table_id", "names", "r.*"
    )


def cell(name: str, of: str = "cells") -> Column:
    return value_at(F.col(of), F.col("names"), name)


def _season_rows(site_pages: DataFrame, kind: str, table_id: str) -> DataFrame:
    """Rows of league season pages, with league and season from the page's path."""
    parts = rf"^ref_stats/{kind}_(.+)_([0-9]{{4}})_(?:[a-z_]+_)?p[0-9]+\.html$"
    rows = table_rows(reconciled(page_tables(site_pages, f"ref_stats/{kind}_", table_id)))
    return rows.withColumns({
        "league": F.regexp_extract("path", parts, 1), "season": F.regexp_extract("path", parts, 2),
    }).filter("league != ''")


def _with_statistics(rows: DataFrame, keys: list[Column], left_out: set[str]) -> DataFrame:
    """``keys``, then one typed column for every other name in the rows' tables."""
    headers = rows.select("names").distinct()
    names = [n for n in names_in(headers, F.col("names")) if n not in left_out]
    return typed_columns(rows.select(*keys, *[cell(n).alias(n) for n in names]), names)


def _check(stat_type: str, known: tuple[str, ...]) -> None:
    if stat_type not in known:
        raise ValueError(f"stat_type must be one of {', '.join(known)}, not {stat_type!r}")


def player_season_stats(site_pages: DataFrame, team_aliases: DataFrame, stat_type: str = "standard") -> DataFrame:
    """Season totals of each player, one column for each statistic that any league season has.

    A statistic that a page lacks is null.  Pages of national teams have no nation
    column; there the player's nation is the team.
    """
    _check(stat_type, PLAYER_STATS)
    rows = _season_rows(site_pages, "players", f"stats_{stat_type}").filter(F.col("path").contains(f"_{stat_type}_p"))
    nation = F.when(F.array_contains("names", "nation"), cell("nation")).otherwise(cell("squad"))
    keys = [
        F.col("league"), F.col("season"), cell("squad").alias("team"), cell("player").alias("player"),
        link_part(cell("player", "links"), 3).alias("player_id"), nation.alias("nation"),
    ]
    stats = _with_statistics(rows, keys, {"rk", "player", "nation", "squad", "matches"})
    return dims.canonical_teams(stats.filter("player is not null"), team_aliases, "team")


def player_season_stats_job(spark: SparkSession, root: str, stat_type: str = "standard") -> DataFrame:
    t = Landing(spark, root)
    return player_season_stats(t.site_pages, t.team_aliases, stat_type)


def team_season_stats(
    site_pages: DataFrame, team_aliases: DataFrame, stat_type: str = "standard", opponent_stats: bool = False
) -> DataFrame:
    """Season totals of each team, or of its opponents against it."""
    _check(stat_type, TEAM_STATS)
    side = "against" if opponent_stats else "for"
    rows = _season_rows(site_pages, "teams", f"stats_squads_{stat_type}_{side}")
    keys = [
        F.col("league"), F.col("season"), F.regexp_replace(cell("squad"), "^vs ", "").alias("team"),
        link_part(cell("squad", "links"), 3).alias("team_id"), cell("n_pl").try_cast("int").alias("players_used"),
    ]
    stats = _with_statistics(rows, keys, {"squad", "n_pl"})
    return dims.canonical_teams(stats.filter("team is not null"), team_aliases, "team")


def team_season_stats_job(
    spark: SparkSession, root: str, stat_type: str = "standard", opponent_stats: bool = False
) -> DataFrame:
    t = Landing(spark, root)
    return team_season_stats(t.site_pages, t.team_aliases, stat_type, opponent_stats)


def _match_log_rows(
    site_pages: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame, stat_type: str, opponent_stats: bool
) -> DataFrame:
    """League games in the match logs of all teams, with the game's key.

    The page lists a team's games and says where each was played.  The home team comes
    first in the key; on neutral ground the names are put in byte order.
    """
    _check(stat_type, LOG_STATS)
    parts = rf"^ref_stats/matchlogs_(.+)_([0-9]{{4}})_{stat_type}(?:_p[0-9]+)?\.html$"
    pages = site_pages.filter(F.col("path").rlike(parts))
    rows = table_rows(reconciled(page_tables(pages, "ref_stats/matchlogs_", f"matchlogs_{'against' if opponent_stats else 'for'}")))
    above = Window.partitionBy("page_id").orderBy("row")
    leagues = dims.league_lookup(league_catalog).filter("provider = 'ref_stats'").select(F.col("source_id").alias("comp"), "league")
    rows = (
        rows.withColumns({
            "season": F.regexp_extract("path", parts, 2), "team": F.regexp_extract("path", parts, 1),
            "opponent": cell("opponent"), "venue": cell("venue"), "result": cell("result"), "comp": cell("comp"),
            # A blank date repeats the one above it.
            "date": F.last(cell("date"), ignorenulls=True).over(above).try_cast("date"),
            "game_id": F.when(cell("match_report") == "Match Report", link_part(cell("match_report", "links"), 3)),
        })
        .join(leagues, "comp")
    )
    rows = dims.canonical_teams(rows, team_aliases, "team", "opponent")
    team, opponent = F.col("team"), F.col("opponent")
    home = F.when(F.col("venue") == "Home", team).when(F.col("venue") == "Away", opponent).otherwise(F.least(team, opponent))
    away = F.when(F.col("venue") == "Home", opponent).when(F.col("venue") == "Away", team).otherwise(F.greatest(team, opponent))
    return rows.withColumn("game", game_key(F.col("date"), home, away))


LOG_KEYS = ("league", "season", "team", "game", "game_id", "date", "venue", "opponent", "result")


def team_shooting_logs(
    site_pages: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame, opponent_stats: bool = False
) -> DataFrame:
    """Shots of each team in each league game, or of its opponent."""
    rows = _match_log_rows(site_pages, league_catalog, team_aliases, "shooting", opponent_stats)

    def standard(stat: str) -> Column:
        # No page may name the group; then the column has its heading alone.
        return F.regexp_replace(F.coalesce(cell(f"standard_{stat}"), cell(stat)), ",", "")

    counts = [standard(s).try_cast("int").alias(f"standard_{s}") for s in ("gls", "sh", "sot")]
    penalties = [standard(s).try_cast("int").alias(f"standard_{s}") for s in ("pk", "pkatt")]
    share = standard("sot_pct").try_cast("double").alias("standard_sot_pct")
    return rows.select(*LOG_KEYS, *counts, share, *penalties)


def team_shooting_logs_job(spark: SparkSession, root: str, opponent_stats: bool = False) -> DataFrame:
    t = Landing(spark, root)
    return team_shooting_logs(t.site_pages, t.league_catalog, t.team_aliases, opponent_stats)


def team_match_logs(
    site_pages: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame, stat_type: str = "keeper",
    opponent_stats: bool = False,
) -> DataFrame:
    """Any type of match log, with one column for each statistic that the pages have."""
    rows = _match_log_rows(site_pages, league_catalog, team_aliases, stat_type, opponent_stats)
    left_out = {"date", "time", "comp", "venue", "opponent", "result", "match_report"}
    return _with_statistics(rows, [F.col(c) for c in LOG_KEYS], left_out)


def team_match_logs_job(
    spark: SparkSession, root: str, stat_type: str = "keeper", opponent_stats: bool = False
) -> DataFrame:
    t = Landing(spark, root)
    return team_match_logs(t.site_pages, t.league_catalog, t.team_aliases, stat_type, opponent_stats)


def site_leagues(site_pages: DataFrame, league_catalog: DataFrame) -> DataFrame:
    """Competitions that the site lists, one row each, with their link and first and last season."""
    rows = table_rows(reconciled(page_tables(site_pages, "ref_stats/leagues", "comps_.*")))
    found = rows.select(
        cell("competition_name").alias("competition"), cell("country").alias("country"),
        cell("competition_name", "links").alias("url"),
        cell("first_season").alias("first_season"), cell("last_season").alias("last_season"),
    ).filter("competition is not null").distinct()
    leagues = dims.league_lookup(league_catalog).filter("provider = 'ref_stats'").select(
        F.col("source_id").alias("competition"), "league"
    )
    return found.join(leagues, "competition", "left").select(
        "league", "competition", "country", "url", "first_season", "last_season"
    )


def site_leagues_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return site_leagues(t.site_pages, t.league_catalog)


def site_seasons(site_pages: DataFrame, league_catalog: DataFrame) -> DataFrame:
    """Seasons of each competition with their link, winner and format.

    A competition whose seasons end in a final is an elimination, any other a round robin.
    """
    rows = table_rows(reconciled(page_tables(site_pages, "ref_stats/seasons_", "seasons")))
    heading = F.when(F.array_contains("names", "season"), "season").otherwise("year")

    def either(of: str) -> Column:
        return F.when(heading == "season", cell("season", of)).otherwise(cell("year", of))

    seasons = rows.select(
        F.regexp_extract("path", r"seasons_(.+)\.html$", 1).alias("league"), either("cells").alias("season_text"),
        either("links").alias("url"), F.coalesce(cell("champion"), cell("final")).alias("winner"),
        F.when(F.array_contains("names", "final"), "elimination").otherwise("round-robin").alias("format"),
    ).filter("season_text is not null").distinct()
    styles = dims.league_calendar(league_catalog).select("league", "style")
    season = normalize_season(F.col("season_text"), F.col("style"))
    return seasons.join(styles, "league", "left").select("league", season.alias("season"), *seasons.columns[1:])


def site_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return site_seasons(t.site_pages, t.league_catalog)


def season_stages(site_pages: DataFrame) -> DataFrame:
    """Stages of each season of the event provider, one row for each stage id.

    Every season page links to its default stage, without a name.  Seasons of several
    stages also list them by name, and a named stage replaces the unnamed one.
    """
    pages = newest_usable_pages(site_pages.filter(F.col("path").startswith("event_feed/seasons/")))
    default = extract_records(pages, Find(id="sub-navigation"), Find("a"), {"link": Find(attr="href"), "name": Find()})
    default = default.filter("name = 'Fixtures'").withColumn("name", F.lit(None).cast("string"))
    listed = extract_records(pages, Find(id="stages"), Find("option"), {"link": Find(attr="value"), "name": Find()})
    stages = default.unionByName(listed).select(
        F.regexp_extract("path", r"seasons/(.+)_([0-9]{4})\.html$", 1).alias("league"),
        F.regexp_extract("path", r"seasons/(.+)_([0-9]{4})\.html$", 2).alias("season"),
        *[link_id(F.col("link"), n).alias(c) for n, c in (
            ("Regions", "region_id"), ("Tournaments", "tournament_id"), ("Seasons", "season_id"), ("Stages", "stage_id"),
        )],
        F.nullif("name", F.lit("")).alias("stage"),
    ).filter("stage_id is not null")
    return latest_per_key(stages, ["league", "season", "stage_id"], [F.col("stage").isNotNull()])


def season_stages_job(spark: SparkSession, root: str) -> DataFrame:
    return season_stages(Landing(spark, root).site_pages)


def missing_players(
    site_pages: DataFrame, fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Players who were injured, suspended or away before a game, with reason and status.

    A game that the schedule lacks keeps its league and season, without teams.
    """
    pages = newest_usable_pages(site_pages.filter(F.col("path").startswith("event_feed/previews/")))
    # The area holds a heading, then the home side and the away side.
    records = extract_records(pages, Find(id="missing-players"), Find("tr"), {
        "player": Find("td"), "link": Find("a", attr="href"), "reason": Find("span", attr="title"), "status": Find("td", nth=2),
    }).filter("player is not null")
    parts = r"previews/(.+)_([0-9]{4})/([0-9]+)\.html$"
    missing = records.select(
        F.regexp_extract("path", parts, 1).alias("league"), F.regexp_extract("path", parts, 2).alias("season"),
        F.regexp_extract("path", parts, 3).try_cast("bigint").alias("game_id"), (F.col("part") == 1).alias("is_home"),
        "player", link_id(F.col("link"), "Players").alias("player_id"), "reason", "status",
    )
    games = events_schedule(fixtures, league_catalog, team_aliases).select("game_id", "game", "home_team", "away_team")
    return missing.join(games, "game_id", "left").select(
        "league", "season", "game", "game_id", F.when(F.col("is_home"), F.col("home_team")).otherwise(F.col("away_team")).alias("team"),
        "is_home", "player", "player_id", "reason", "status",
    )


def missing_players_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return missing_players(t.site_pages, t.fixtures, t.league_catalog, t.team_aliases)
