"""Match sheets of the sports provider: a row for each side of a game, and one for each squad player.

The newest fetch of a side counts.  Statistics come as names and values; every name
that the sheets have becomes a column.  Sheets of games that the schedule lacks have no
league or season and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.times import match_minute
from pitchframe.operators import dimensions as dims
from pitchframe.operators.columns import names_in, value_at
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.plans.reference import typed_columns
from pitchframe.plans.schedules import sports_schedule
from pitchframe.sources.tables import Landing

GAME = ("league", "season", "game", "game_id", "team", "is_home")


def _sides(
    match_sheets: DataFrame, fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    games = sports_schedule(fixtures, league_catalog, team_aliases).select("game_id", "league", "season", "game")
    newest = latest_per_key(match_sheets, ["game_id", "side_no"], ["fetched_at"])
    return dims.canonical_teams(newest, team_aliases, "team").join(games, "game_id").withColumn("is_home", F.col("side_no") == 0)


def _with_named(df: DataFrame, keep: list[Column | str], statistics: str = "statistics") -> DataFrame:
    """``keep``, then one typed column for each statistic."""
    names, values = F.col(f"{statistics}.name"), F.col(f"{statistics}.value")
    wanted = names_in(df, names)
    return typed_columns(df.select(*keep, *[value_at(values, names, n).alias(n) for n in wanted]), wanted)


def match_sheet_table(
    match_sheets: DataFrame, fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Two rows for each game: ground, attendance, squad, and a column for each team statistic."""
    sides = _sides(match_sheets, fixtures, league_catalog, team_aliases)
    return _with_named(sides, [*GAME, "venue", "attendance", "capacity", "roster"])


def match_sheet_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return match_sheet_table(t.match_sheets, t.fixtures, t.league_catalog, t.team_aliases)


def playing_spells(starter: Column, minutes: Column) -> Column:
    """When a player was on the pitch, as an array of ``on`` and ``off`` minutes.

    ``minutes`` are the player's substitutions in order; each one takes a player off who is
    on, and brings on one who is off.  ``off`` is null for who stays on to the end.
    """
    none = F.lit(None).cast("int")
    began = F.when(F.coalesce(starter, F.lit(False)), F.array(F.struct(F.lit(0).alias("on"), none.alias("off"))))
    began = F.coalesce(began, F.array().cast("array<struct<on:int,off:int>>"))

    def change(spells: Column, minute: Column) -> Column:
        last = F.try_element_at(spells, F.lit(-1))
        playing = last.isNotNull() & last["off"].isNull()
        off = F.concat(F.slice(spells, 1, F.greatest(F.size(spells) - 1, F.lit(0))), F.array(F.struct(last["on"].alias("on"), minute.alias("off"))))
        on = F.concat(spells, F.array(F.struct(minute.alias("on"), none.alias("off"))))
        return F.when(playing, off).otherwise(on)

    return F.aggregate(F.filter(F.coalesce(minutes, F.array().cast("array<int>")), lambda m: m.isNotNull()), began, change)


def lineups(
    match_sheets: DataFrame, fixtures: DataFrame, league_catalog: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """One row for each squad player of each game, with the minutes of coming on and going off.

    ``minute_on`` is 0 for starters and null for who never played; ``minute_off`` is null
    for who played to the end or never.  ``spells`` has every time on the pitch.
    """
    sides = _sides(match_sheets, fixtures, league_catalog, team_aliases)
    players = sides.select(*GAME, F.explode("roster").alias("p")).select(*GAME, "p.*")
    spells = playing_spells(F.col("starter"), F.transform("sub_clocks", match_minute))
    players = players.withColumn("spells", spells)
    return _with_named(players, [
        *GAME, "player_id", "player", "position", "formation_place", "starter",
        F.get("spells", 0)["on"].alias("minute_on"), F.try_element_at("spells", F.lit(-1))["off"].alias("minute_off"), "spells",
    ])


def lineups_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return lineups(t.match_sheets, t.fixtures, t.league_catalog, t.team_aliases)
