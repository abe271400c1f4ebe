"""The live event table across successive landings of whole-game polls.

Each landing is one Parquet file written here; the stream is run after each
landing with the same checkpoint, as a scheduled job would be.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from pitchframe.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2022, 3, 5, 15, 0, tzinfo=UTC)

ARROW_SCHEMA = pa.schema([
    ("game_id", pa.int64()), ("id", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
    ("type", pa.string()), ("outcome_type", pa.string()), ("team_id", pa.int64()), ("player_id", pa.int64()),
    ("x", pa.float64()), ("y", pa.float64()), ("expanded_minute", pa.int32()),
])
EVENT_DDL = (
    "game_id bigint, id bigint, fetched_at timestamp, type string, outcome_type string, team_id bigint, "
    "player_id bigint, x double, y double, expanded_minute int"
)


def land(folder: str, name: str, game_id: int, minutes_after: int, events: list[tuple[int, float]]) -> None:
    """One whole-game poll: (event id, x) pairs, fetched ``minutes_after`` minutes after kick-off."""
    at = T0 + dt.timedelta(minutes=minutes_after)
    rows = {
        "game_id": [game_id] * len(events), "id": [e for e, _ in events], "fetched_at": [at] * len(events),
        "type": ["Pass"] * len(events), "outcome_type": ["Successful"] * len(events),
        "team_id": [1] * len(events), "player_id": [10] * len(events), "x": [x for _, x in events],
        "y": [50.0] * len(events), "expanded_minute": [minutes_after] * len(events),
    }
    pq.write_table(pa.table(rows, schema=ARROW_SCHEMA), os.path.join(folder, name))


def run(spark, work: str) -> dict[tuple[int, int], float]:
    schema: StructType = spark.createDataFrame([], EVENT_DDL).schema
    jobs.update_live_events(spark, f"{work}/landing", f"{work}/table", f"{work}/stream", schema)
    return {(r["game_id"], r["id"]): r["x"] for r in jobs.read_live_events(spark, f"{work}/table", schema).collect()}


def test_newest_poll_wins_and_late_polls_change_nothing(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land(landing, "p1.parquet", 1, 10, [(1, 10.0), (2, 20.0), (3, 30.0)])
    assert run(spark, scratch_dir) == {(1, 1): 10.0, (1, 2): 20.0, (1, 3): 30.0}

    # Newer poll: event 1 corrected, event 3 deleted, event 4 added.
    land(landing, "p2.parquet", 1, 20, [(1, 11.0), (2, 20.0), (4, 40.0)])
    assert run(spark, scratch_dir) == {(1, 1): 11.0, (1, 2): 20.0, (1, 4): 40.0}

    # A poll that lands late but was fetched earlier changes nothing.
    land(landing, "p0.parquet", 1, 5, [(1, 99.0), (9, 99.0)])
    assert run(spark, scratch_dir) == {(1, 1): 11.0, (1, 2): 20.0, (1, 4): 40.0}

    # Another game is added without touching the first.
    land(landing, "q1.parquet", 2, 15, [(1, 5.0)])
    assert run(spark, scratch_dir) == {(1, 1): 11.0, (1, 2): 20.0, (1, 4): 40.0, (2, 1): 5.0}

    # A rerun with nothing new landed leaves the table as it is.
    assert run(spark, scratch_dir) == {(1, 1): 11.0, (1, 2): 20.0, (1, 4): 40.0, (2, 1): 5.0}


FIXTURE_ARROW = pa.schema([
    ("provider", pa.string()), ("game_id", pa.int64()), ("league_source", pa.string()), ("season_text", pa.string()),
    ("kickoff", pa.string()), ("round", pa.int32()), ("home_team_id", pa.int64()), ("home_team", pa.string()),
    ("away_team_id", pa.int64()), ("away_team", pa.string()), ("status_code", pa.int32()),
    ("home_score", pa.int32()), ("away_score", pa.int32()), ("home_xg", pa.string()), ("away_xg", pa.string()),
    ("fetched_at", pa.timestamp("us", tz="UTC")),
])
FIXTURE_DDL = (
    "provider string, game_id bigint, league_source string, season_text string, kickoff string, round int, "
    "home_team_id bigint, home_team string, away_team_id bigint, away_team string, status_code int, "
    "home_score int, away_score int, home_xg string, away_xg string, fetched_at timestamp"
)


def land_fixtures(folder: str, name: str, rows: list[tuple]) -> None:
    """Fixture rows: (game id, season text, status, home score, away score, hours after T0 fetched)."""
    cols = {f.name: [] for f in FIXTURE_ARROW}
    for gid, season, status, hs, as_, hours in rows:
        values = ("scores", gid, "One", season, "1600000000", 1, 1, "Reds", 2, "Blues", status, hs, as_, None, None,
                  T0 + dt.timedelta(hours=hours))
        for f, v in zip(FIXTURE_ARROW, values):
            cols[f.name].append(v)
    pq.write_table(pa.table(cols, schema=FIXTURE_ARROW), os.path.join(folder, name))


def test_fixture_refresh_replaces_only_newer_landings(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    catalog = spark.createDataFrame(
        [("AAA-One", "scores", "One", "Aug", "May", None)],
        "league string, provider string, source_id string, season_start string, season_end string, season_code string",
    )
    schema: StructType = spark.createDataFrame([], FIXTURE_DDL).schema
    table = f"{scratch_dir}/table"

    def run():
        jobs.update_fixture_table(spark, landing, table, f"{scratch_dir}/stream", schema, catalog)
        return {r["game_id"]: (r["status_code"], r["home_score"], r["season"])
                for r in jobs.read_fixture_table(spark, table, schema).collect()}

    land_fixtures(landing, "a.parquet", [(1, "2020/2021", 0, None, None, 0), (2, "2021/2022", 0, None, None, 0)])
    assert run() == {1: (0, None, "2021"), 2: (0, None, "2122")}
    # The finished result of game 1 lands; game 2 in the other season stays as it was.
    land_fixtures(landing, "b.parquet", [(1, "2020/2021", 100, 3, 1, 5)])
    assert run() == {1: (100, 3, "2021"), 2: (0, None, "2122")}
    # An older landing of game 1 that arrives late changes nothing.
    land_fixtures(landing, "c.parquet", [(1, "2020/2021", 0, None, None, 1)])
    assert run() == {1: (100, 3, "2021"), 2: (0, None, "2122")}


def test_a_poll_split_over_files_and_runs_keeps_all_its_events(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land(landing, "p1.parquet", 1, 10, [(1, 10.0), (2, 20.0)])
    run(spark, scratch_dir)
    land(landing, "p2.parquet", 1, 10, [(3, 30.0), (4, 40.0)])
    assert run(spark, scratch_dir) == {(1, 1): 10.0, (1, 2): 20.0, (1, 3): 30.0, (1, 4): 40.0}


def test_tables_stored_as_folders_give_the_batch_answer(spark, sf_tiny, scratch_dir):
    for name in ("match_events", "fixtures"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").repartition(4).write.parquet(f"{scratch_dir}/{name}.parquet")
    spark.read.parquet(f"{sf_tiny}/league_catalog.parquet").write.parquet(f"{scratch_dir}/league_catalog.parquet")
    events = spark.read.parquet(f"{sf_tiny}/match_events.parquet")
    newest = events.groupBy("game_id").agg({"fetched_at": "max"}).withColumnRenamed("max(fetched_at)", "fetched_at")
    want = events.join(newest, ["game_id", "fetched_at"]).select("game_id", "id").distinct().count()
    assert jobs.live_event_feed(spark, scratch_dir).count() == want > 0
    fixtures = spark.read.parquet(f"{sf_tiny}/fixtures.parquet").select("provider", "game_id").distinct().count()
    assert jobs.incremental_fixture_refresh(spark, scratch_dir).count() == fixtures > 0


def test_a_corrected_season_moves_the_game(spark, sf_tiny, scratch_dir):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    catalog = spark.read.parquet(f"{sf_tiny}/league_catalog.parquet")
    rows = spark.read.parquet(f"{sf_tiny}/fixtures.parquet").where("provider = 'scores'").orderBy("game_id").limit(1)
    later = rows.selectExpr("* except (season_text, fetched_at)", "'18/19' season_text",
                            "fetched_at + interval 1 day fetched_at").select(*rows.columns)
    for part in (rows, later):
        part.write.mode("append").parquet(landing)
        jobs.update_fixture_table(spark, landing, table, f"{scratch_dir}/stream", rows.schema, catalog)
    got = jobs.read_fixture_table(spark, table, rows.schema).collect()
    assert [r["season_text"] for r in got] == ["18/19"]


def test_a_table_stored_as_one_file_lands_like_a_folder(spark, scratch_dir):
    schema: StructType = spark.createDataFrame([], EVENT_DDL).schema
    for name in ("one.parquet", "other.parquet"):
        land(scratch_dir, name, 1 if name == "one.parquet" else 2, 10, [(1, 10.0), (2, 20.0)])
    os.makedirs(f"{scratch_dir}/folder")
    land(f"{scratch_dir}/folder", "p.parquet", 1, 10, [(1, 10.0), (2, 20.0)])
    for i, landing in enumerate((f"{scratch_dir}/one.parquet", f"{scratch_dir}/folder")):
        jobs.update_live_events(spark, landing, f"{scratch_dir}/table{i}", f"{scratch_dir}/stream{i}", schema)
        stored = jobs.read_live_events(spark, f"{scratch_dir}/table{i}", schema).collect()
        assert {(r["game_id"], r["id"], r["x"]) for r in stored} == {(1, 1, 10.0), (1, 2, 20.0)}


def test_first_landing_is_written_without_a_copy(spark, tmp_path, monkeypatch):
    frame, copied = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def counted(self, *args, **kwargs):
        copied.append(set(self.columns))
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", counted)
    folder, table = str(tmp_path / "landed"), str(tmp_path / "table")
    os.makedirs(folder)
    land(folder, "a", 1, 5, [(1, 10.0), (2, 20.0)])
    schema = StructType.fromDDL(EVENT_DDL)
    jobs.update_live_events(spark, folder, table, str(tmp_path / "stream"), schema)
    assert {(r["id"], r["x"]) for r in jobs.read_live_events(spark, table, schema).collect()} == {(1, 10.0), (2, 20.0)}
    assert copied == [{"game_id", "_v"}]
