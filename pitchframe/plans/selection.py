"""One schedule of all providers for the leagues and seasons that a user asks for."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.seasons import normalize_season
from pitchframe.operators import dimensions as dims
from pitchframe.plans import schedules
from pitchframe.plans.seasons import DEFAULT_AS_OF
from pitchframe.sources.tables import Landing

SCHEDULES = {
    "xg": schedules.xg_schedule, "scores": schedules.scores_schedule, "sports": schedules.sports_schedule,
    "event_feed": schedules.events_schedule, "ref_stats": schedules.reference_schedule,
}
SEASONS_BACK = 6


class UnknownSelectionError(ValueError):
    """A requested league is not in the catalog, or a season can't be read."""


def recent_seasons(as_of: dt.date) -> list[str]:
    """The last seasons that began before the year of ``as_of``."""
    return [f"{as_of.year - i}/{as_of.year - i + 1}" for i in range(1, SEASONS_BACK + 1)]


def selected_seasons(league_catalog: DataFrame, leagues: Sequence[str] | None, seasons: Sequence[str]) -> DataFrame:
    """``league`` and ``season`` code of everything asked for, however the seasons are spelled.

    Each league reads a season in its own style, so ``2020/2021`` is ``2021`` in a league
    that plays from August to May and ``2020`` in one that plays within a year.
    """
    calendar = dims.league_calendar(league_catalog).select("league", "style")
    if leagues is not None:
        known = {r["league"] for r in calendar.filter(F.col("league").isin(list(leagues))).collect()}
        unknown = sorted(set(leagues) - known)
        if unknown or not known:
            raise UnknownSelectionError(f"leagues not in the catalog: {unknown}" if unknown else "no league was asked for")
        calendar = calendar.filter(F.col("league").isin(sorted(known)))
    texts = F.explode(F.array(*map(F.lit, seasons)).cast("array<string>"))
    wanted = calendar.withColumn("text", texts).withColumn("season", normalize_season(F.col("text"), F.col("style")))
    unread = wanted.filter("season is null").first()
    if unread is not None:
        raise UnknownSelectionError(f"season {unread['text']!r} can't be read for {unread['league']}")
    return wanted.select("league", "season").distinct()


def league_season_schedule(
    fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame, leagues: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None, as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Games of the requested leagues and seasons from every provider's schedule.

    By default all leagues of the catalog, and the last seasons before ``as_of``.  An
    empty list of leagues, an unknown league or an unreadable season raises
    :class:`UnknownSelectionError`.  The leagues' provider ids filter the scan.
    """
    wanted = selected_seasons(league_catalog, leagues, recent_seasons(as_of) if seasons is None else seasons)
    if leagues is not None:
        ids = league_catalog.filter(F.col("league").isin(list(leagues))).select("source_id").distinct().collect()
        fixtures = fixtures.filter(F.col("league_source").isin([r["source_id"] for r in ids]))
    columns = ("game_id", "league", "season", "game", "home_team", "away_team")
    games = reduce(DataFrame.unionByName, [
        build(fixtures, league_catalog, team_aliases).select(F.lit(provider).alias("provider"), *columns)
        for provider, build in SCHEDULES.items()
    ])
    return games.join(dims.bounded_broadcast(wanted), ["league", "season"], "left_semi").select("provider", *columns)


def league_season_schedule_job(
    spark: SparkSession, root: str, leagues: Sequence[str] | None = None, seasons: Sequence[str] | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    t = Landing(spark, root)
    return league_season_schedule(t.fixtures, t.league_catalog, t.team_aliases, leagues, seasons, as_of)
