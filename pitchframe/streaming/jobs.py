"""Streaming jobs: the live match-event table and the incrementally refreshed fixture table.

Both read landed rows with Structured Streaming's file source (one file per
landing), so a restart from the stream checkpoint processes only files it has
not seen, and both merge each micro-batch with
:func:`pitchframe.streaming.merge.upsert_newest_versions`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from pitchframe.functions import seasons as S
from pitchframe.operators import dimensions as dims
from pitchframe.session import checkpoint_dir
from pitchframe.sources.tables import read_table
from pitchframe.streaming.merge import bucket_of, read_stored, run_available_now, upsert_newest_versions

LIVE_COLUMNS = (
    "game_id", "id", "fetched_at", "type", "outcome_type", "team_id", "player_id", "x", "y", "expanded_minute",
)
FIXTURE_COLUMNS = ("provider", "game_id", "fetched_at", "status_code", "home_score", "away_score", "kickoff")

# Partitions of the live table; a game always lands in the same bucket.
LIVE_BUCKETS = 64


def _schema_of(df: DataFrame, extra: dict[str, str]) -> StructType:
    schema = StructType(list(df.schema.fields))
    for name, typ in extra.items():
        schema = schema.add(name, typ)
    return schema


def landed_stream(
    spark: SparkSession, landing: str, schema: StructType, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows landed as Parquet under ``landing``, a folder or a single file, as a stream.

    File streams watch folders, so a single file is read as the only match in its folder.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(landing)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        landing, glob = path.getParent().toString(), path.getName()
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def update_live_events(
    spark: SparkSession, landing: str, table_path: str, stream_checkpoint: str,
    event_schema: StructType, glob: str | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Fold every poll landed so far into the live table, newest poll per game winning.

    A poll is a whole-game snapshot, so the newest one replaces all stored
    events of its game: additions, corrections and deletions take effect.
    """
    stream = landed_stream(spark, landing, event_schema, glob, max_files_per_trigger).select(
        "*", bucket_of(F.col("game_id"), LIVE_BUCKETS).alias("bucket")
    )
    stored_schema = stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_newest_versions(
            batch, table_path, stored_schema,
            unit_keys=["game_id"], version=["fetched_at"], row_keys=["game_id", "id"], partition_cols=["bucket"],
        )

    run_available_now(stream, handle, stream_checkpoint)


def read_live_events(spark: SparkSession, table_path: str, event_schema: StructType) -> DataFrame:
    """The live table with all event fields."""
    schema = StructType(list(event_schema.fields)).add("bucket", IntegerType())
    return read_stored(spark, table_path, schema).where("game_id is not null").drop("bucket")


def live_event_feed(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the live-event stream over the landed polls of ``root`` and return the live table.

    The stored table and stream checkpoint go to a fresh folder under the
    session's checkpoint folder unless ``work_dir`` is given; rerunning with
    the same ``work_dir`` resumes from its checkpoint.
    """
    work = work_dir or f"{checkpoint_dir(spark).rstrip('/')}/live_event_feed-{uuid.uuid4().hex}"
    schema = read_table(spark, root, "match_events").schema
    table = f"{work}/table"
    update_live_events(spark, f"{root}/match_events.parquet", table, f"{work}/stream", schema)
    return read_live_events(spark, table, schema).select(*LIVE_COLUMNS)


def fixture_partitions(rows: DataFrame, league_catalog: DataFrame) -> DataFrame:
    """Add the league and season partition columns of each fixture landing."""
    lookup = dims.league_lookup(league_catalog).select(
        F.col("provider").alias("_lp"), F.col("source_id").alias("_ls"), "league", F.col("style").alias("_style")
    )
    out = rows.join(
        lookup, (rows["provider"] == F.col("_lp")) & (rows["league_source"] == F.col("_ls")), "left"
    )
    return out.withColumn(
        "season", S.normalize_season(F.col("season_text"), F.col("_style"), F.col("provider"))
    ).drop("_lp", "_ls", "_style")


def update_fixture_table(
    spark: SparkSession, landing: str, table_path: str, stream_checkpoint: str,
    fixture_schema: StructType, league_catalog: DataFrame, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge newly landed fixture rows into the table, one row per provider and game.

    The newest landing wins; among equal landing times the greater status
    code, then the greater home score.  Only league-season partitions holding
    a replaced game are rewritten.
    """
    stream = landed_stream(spark, landing, fixture_schema, glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = fixture_partitions(batch, league_catalog)
        upsert_newest_versions(
            rows, table_path, stored_schema,
            unit_keys=["provider", "game_id"], version=["fetched_at", "status_code", "home_score"],
            row_keys=["provider", "game_id"], partition_cols=["league", "season"],
        )

    stored_schema = _schema_of(stream, {"league": "string", "season": "string"})
    run_available_now(stream, handle, stream_checkpoint)


def read_fixture_table(spark: SparkSession, table_path: str, fixture_schema: StructType) -> DataFrame:
    schema = _schema_of(spark.createDataFrame([], fixture_schema), {"league": "string", "season": "string"})
    return read_stored(spark, table_path, schema).where("game_id is not null")


def incremental_fixture_refresh(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the fixture refresh stream over the landed fixtures of ``root`` and return the table."""
    work = work_dir or f"{checkpoint_dir(spark).rstrip('/')}/fixture_refresh-{uuid.uuid4().hex}"
    schema = read_table(spark, root, "fixtures").schema
    catalog = read_table(spark, root, "league_catalog")
    table = f"{work}/table"
    update_fixture_table(spark, f"{root}/fixtures.parquet", table, f"{work}/stream", schema, catalog)
    return read_fixture_table(spark, table, schema).select(*FIXTURE_COLUMNS)


# Reference SQL (DuckDB): the batch answer each stream's final table must equal.
LIVE_EVENT_FEED_SQL = """
SELECT game_id, id, fetched_at, type, outcome_type, team_id, player_id, x, y, expanded_minute FROM (
  SELECT e.*, row_number() OVER (PARTITION BY e.game_id, e.id ORDER BY e.x) AS _dup FROM match_events e
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM match_events GROUP BY game_id) n
    ON n.game_id = e.game_id AND n.fetched_at = e.fetched_at
) WHERE _dup = 1
"""

INCREMENTAL_FIXTURE_REFRESH_SQL = """
SELECT provider, game_id, fetched_at, status_code, home_score, away_score, kickoff FROM (
  SELECT *, row_number() OVER (PARTITION BY provider, game_id
                               ORDER BY fetched_at DESC, status_code DESC, home_score DESC NULLS LAST) AS rn
  FROM fixtures
) WHERE rn = 1
"""
