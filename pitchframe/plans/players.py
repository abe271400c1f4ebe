"""The same players under the ids of three providers, matched by team and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.text import plain_name
from pitchframe.operators import dimensions as dims
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.plans.events import match_player_directory
from pitchframe.plans.pages import report_players
from pitchframe.plans.schedules import xg_schedule
from pitchframe.sources.tables import Landing

SOURCES = ("xg", "event", "site")


def player_id_crosswalk(xg: DataFrame, event: DataFrame, site: DataFrame) -> DataFrame:
    """One row for each team and plain name, with the ids that each provider gives it.

    Each input has ``team``, ``name`` and ``player_id``.  Names are compared without
    entities, accents, case and punctuation.  They repeat in every game, so ids are
    grouped by the names as sent first, and only distinct ones are simplified.
    """
    named = None
    for source, rows in zip(SOURCES, (xg, event, site)):
        rows = rows.select(
            "team", "name", *[(F.col("player_id").cast("string") if s == source else F.lit(None).cast("string")).alias(s) for s in SOURCES]
        )
        named = rows if named is None else named.unionByName(rows)
    sent = named.filter("team is not null and name is not null").groupBy("team", "name").agg(
        *[F.collect_set(s).alias(s) for s in SOURCES]
    )
    keyed = sent.withColumn("name_key", plain_name(F.col("name"))).filter("name_key != ''")
    ids = {s: F.array_distinct(F.flatten(F.collect_list(s))) for s in SOURCES}
    # Ids of the first two are numbers, and sort as such.
    numbers = {s: F.array_sort(F.transform(ids[s], lambda i: i.cast("bigint"))) for s in SOURCES[:2]}
    lists = keyed.groupBy("team", "name_key").agg(
        *[numbers[s].alias(f"{s}_ids") for s in SOURCES[:2]], F.array_sort(ids["site"]).alias("site_ids")
    )
    sizes = [F.size(f"{s}_ids") for s in SOURCES]
    return lists.select(
        "*", sum(((n > 0).cast("int") for n in sizes), F.lit(0)).alias("n_sources"), (F.greatest(*sizes) > 1).alias("ambiguous")
    )


def player_id_crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    games = xg_schedule(t.fixtures, t.league_catalog, t.team_aliases).select("game_id", "home_team", "away_team")
    xg = t.player_match_rows.join(games, "game_id").select(
        F.when(F.col("side") == "h", F.col("home_team")).when(F.col("side") == "a", F.col("away_team")).alias("team"),
        F.col("player").alias("name"), "player_id",
    )
    heads = latest_per_key(t.match_heads.drop("player_names"), ["game_id"], ["fetched_at"])
    team = F.when(F.col("team_id") == F.col("home_team_id"), F.col("home_team")).when(
        F.col("team_id") == F.col("away_team_id"), F.col("away_team")
    )
    event = match_player_directory(t.match_heads, t.match_events).join(heads, "game_id").select(team.alias("team"), "name", "player_id")
    event = dims.canonical_teams(event, t.team_aliases, "team")
    site = report_players(t.html_pages, t.team_aliases).select("team", F.col("player").alias("name"), "player_id")
    return player_id_crosswalk(xg, event, site)
