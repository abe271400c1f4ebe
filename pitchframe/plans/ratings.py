"""Player rating versions: squads, wide attribute tables, transfers and team strength."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.casts import leading_int
from pitchframe.sources.tables import Landing

# The 36 player attribute labels of the ratings site, in page order.
ATTRIBUTE_LABELS = (
    "Crossing", "Finishing", "Heading accuracy", "Short passing", "Volleys", "Dribbling", "Curve",
    "FK Accuracy", "Long passing", "Ball control", "Acceleration", "Sprint speed", "Agility",
    "Reactions", "Balance", "Shot power", "Jumping", "Stamina", "Strength", "Long shots",
    "Aggression", "Interceptions", "Positioning", "Vision", "Penalties", "Composure",
    "Defensive awareness", "Standing tackle", "Sliding tackle", "GK Diving", "GK Handling",
    "GK Kicking", "GK Positioning", "GK Reflexes", "Overall rating", "Potential",
)


def column_name(label: str) -> str:
    """Lower-case and delete spaces: ``Overall rating`` gives ``overallrating``."""
    return label.lower().replace(" ", "")


ATTRIBUTE_COLUMNS = tuple(column_name(x) for x in ATTRIBUTE_LABELS)


def rating_versions(rating_cells: DataFrame) -> DataFrame:
    """Each rating version with how many players and teams it rates; the newest is flagged."""
    per = rating_cells.groupBy("version_id").agg(
        F.count_distinct("player_id").alias("n_players"),
        F.count_distinct("team_id").alias("n_teams"),
    )
    newest = rating_cells.agg(F.max("version_id").alias("v")).collect()[0]["v"]
    return per.withColumn("is_latest", F.col("version_id") == F.lit(newest))


def rating_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_versions(Landing(spark, root).rating_cells)


def squad_lists(rating_cells: DataFrame, team_ids: Sequence[int] | None = None) -> DataFrame:
    """One row per player and version with the team (greatest if several) and name."""
    out = rating_cells.groupBy("player_id", "version_id").agg(
        F.max("team_id").alias("team_id"), F.max("player").alias("player")
    )
    if team_ids is not None:
        out = out.filter(F.col("team_id").isin(list(team_ids)))
    return out


def squad_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return squad_lists(Landing(spark, root).rating_cells)


def player_ratings(
    rating_cells: DataFrame,
    team_ids: Sequence[int] | None = None,
    player_ids: Sequence[int] | None = None,
) -> DataFrame:
    """One row per player and version with one integer column per attribute label.

    Labels match exactly, so ``Positioning`` never takes ``GK Positioning``.
    A repeated label keeps the smallest page layout, then the greatest value.
    All 36 columns come from one conditional aggregate, so widening costs a
    single shuffle on (player_id, version_id).
    """
    cells = rating_cells.select(
        "player_id", "version_id", "team_id", "player", "label", "layout",
        leading_int(F.col("score")).alias("value"),
    )
    pick = F.struct((-F.col("layout")).alias("l"), F.col("value").alias("v"))
    wide = cells.groupBy("player_id", "version_id").agg(
        F.max("team_id").alias("team_id"),
        F.max("player").alias("player"),
        *[
            F.max(F.when(F.col("label") == label, pick)).getField("v").alias(column_name(label))
            for label in ATTRIBUTE_LABELS
        ],
    )
    if player_ids is not None:
        wide = wide.filter(F.col("player_id").isin(list(player_ids)))
    elif team_ids is not None:
        wide = wide.filter(F.col("team_id").isin(list(team_ids)))
    return wide.select("player_id", "version_id", "player", *ATTRIBUTE_COLUMNS)


def player_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return player_ratings(Landing(spark, root).rating_cells)


def latest_version_ratings(rating_cells: DataFrame, versions: str | Sequence[int] = "latest") -> DataFrame:
    """Attribute scores in the newest version (``'latest'``), every version (``'all'``) or listed ones.

    The version filter is applied to the cells before widening, so only the
    selected versions are shuffled.
    """
    cells = rating_cells
    if versions == "latest":
        newest = rating_cells.agg(F.max("version_id").alias("v")).collect()[0]["v"]
        cells = cells.filter(F.col("version_id") == F.lit(newest))
    elif versions != "all":
        cells = cells.filter(F.col("version_id").isin([int(v) for v in versions]))
    return player_ratings(cells).select("player_id", "version_id", "player", "overallrating", "potential")


def latest_version_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_version_ratings(Landing(spark, root).rating_cells)


def rating_transfers(rating_cells: DataFrame) -> DataFrame:
    """Players whose team differs between consecutive versions they appear in, with ratings either side."""
    squads = squad_lists(rating_cells)
    overall = player_ratings(rating_cells).select("player_id", "version_id", "overallrating")
    rows = squads.join(overall, ["player_id", "version_id"], "left")
    w = Window.partitionBy("player_id").orderBy("version_id")
    prev = rows.select(
        "player_id",
        F.lag("version_id").over(w).alias("from_version"),
        F.col("version_id").alias("to_version"),
        F.lag("team_id").over(w).alias("from_team_id"),
        F.col("team_id").alias("to_team_id"),
        F.lag("overallrating").over(w).alias("rating_before"),
        F.col("overallrating").alias("rating_after"),
    )
    return prev.filter(F.col("from_version").isNotNull() & ~F.col("from_team_id").eqNullSafe(F.col("to_team_id")))


def rating_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_transfers(Landing(spark, root).rating_cells)


def team_rating_summary(rating_cells: DataFrame) -> DataFrame:
    """Per team and version: squad size, mean and best overall rating, and mean of the best eleven."""
    squads = squad_lists(rating_cells)
    overall = player_ratings(rating_cells).select("player_id", "version_id", "overallrating")
    rows = squads.join(overall, ["player_id", "version_id"], "left")
    best = F.slice(F.sort_array(F.collect_list("overallrating"), asc=False), 1, 11)
    out = rows.groupBy("team_id", "version_id").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.avg("overallrating").alias("mean_overall"),
        F.max("overallrating").alias("best_overall"),
        best.alias("_best"),
    )
    top_mean = F.when(
        F.size("_best") > 0,
        F.aggregate("_best", F.lit(0.0), lambda acc, x: acc + x) / F.size("_best"),
    )
    return out.select("team_id", "version_id", "n_players", "mean_overall", "best_overall", top_mean.alias("top11_mean"))


def team_rating_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return team_rating_summary(Landing(spark, root).rating_cells)


# Reference SQL (DuckDB) stating what the jobs above return.
RATING_VERSIONS_SQL = """
SELECT version_id, count(DISTINCT player_id) AS n_players, count(DISTINCT team_id) AS n_teams,
  version_id = (SELECT max(version_id) FROM rating_cells) AS is_latest
FROM rating_cells GROUP BY version_id
"""

SQUAD_LISTS_SQL = """
SELECT player_id, version_id, max(team_id) AS team_id, max(player) AS player FROM rating_cells GROUP BY ALL
"""


def _player_ratings_sql() -> str:
    cols = ",\n  ".join(
        f"arg_max(TRY_CAST(trim(split_part(score, '+', 1)) AS INTEGER), (-layout, TRY_CAST(trim(split_part(score, '+', 1)) AS INTEGER))) "
        f"FILTER (WHERE label = '{label}') AS {column_name(label)}"
        for label in ATTRIBUTE_LABELS
    )
    return f"SELECT player_id, version_id, max(player) AS player,\n  {cols}\nFROM rating_cells GROUP BY player_id, version_id"


PLAYER_RATINGS_SQL = _player_ratings_sql()

LATEST_VERSION_RATINGS_SQL = f"""
SELECT player_id, version_id, player, overallrating, potential FROM ({PLAYER_RATINGS_SQL})
WHERE version_id = (SELECT max(version_id) FROM rating_cells)
"""

RATING_TRANSFERS_SQL = f"""
WITH r AS (
  SELECT s.player_id, s.version_id, s.team_id, p.overallrating FROM ({SQUAD_LISTS_SQL}) s
  LEFT JOIN ({PLAYER_RATINGS_SQL}) p ON p.player_id = s.player_id AND p.version_id = s.version_id
), l AS (
  SELECT player_id, lag(version_id) OVER w AS from_version, version_id AS to_version,
    lag(team_id) OVER w AS from_team_id, team_id AS to_team_id,
    lag(overallrating) OVER w AS rating_before, overallrating AS rating_after
  FROM r WINDOW w AS (PARTITION BY player_id ORDER BY version_id)
)
SELECT * FROM l WHERE from_version IS NOT NULL AND from_team_id IS DISTINCT FROM to_team_id
"""

TEAM_RATING_SUMMARY_SQL = f"""
WITH r AS (
  SELECT s.team_id, s.version_id, p.overallrating FROM ({SQUAD_LISTS_SQL}) s
  LEFT JOIN ({PLAYER_RATINGS_SQL}) p ON p.player_id = s.player_id AND p.version_id = s.version_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_id, version_id ORDER BY overallrating DESC NULLS LAST) AS k FROM r
)
SELECT team_id, version_id, count(*) AS n_players, avg(overallrating) AS mean_overall, max(overallrating) AS best_overall,
  avg(overallrating) FILTER (WHERE k <= 11) AS top11_mean
FROM ranked GROUP BY team_id, version_id
"""
