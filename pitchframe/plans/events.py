"""Match-event feed: newest snapshots, the keyed event table, poll changes and summaries.

Each (game_id, fetched_at) of ``match_events`` is one whole-game snapshot.
A live game is polled many times and can hold a large share of all rows, so
nothing here windows over a game's raw rows: the newest poll per game is found
with a map-side-combined ``max`` and selected by a semi-join on
(game_id, fetched_at), which spreads a hot game's polls over many tasks.
Windows run only on a single snapshot, whose size a game bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pitchframe.operators import dimensions as dims
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.sources.sinks import write_table
from pitchframe.sources.tables import Landing

QUALIFIERS_TYPE = ArrayType(StructType([StructField("type", StringType()), StructField("value", StringType())]))

EVENT_TABLE_COLUMNS = (
    "league", "season", "game", "game_id", "period", "minute", "second", "expanded_minute", "type",
    "outcome_type", "team_id", "team", "player_id", "player", "x", "y", "end_x", "end_y",
    "goal_mouth_y", "goal_mouth_z", "blocked_x", "blocked_y", "qualifiers", "is_touch", "is_shot",
    "is_goal", "card_type", "event_id", "related_event_id", "related_player_id", "id",
)

# Optional event fields and their types, added as nulls when a feed lacks them.
OPTIONAL_EVENT_FIELDS = {
    "event_id": "bigint", "second": "int", "card_type": "string", "player_id": "bigint",
    "end_x": "double", "end_y": "double", "goal_mouth_y": "double", "goal_mouth_z": "double",
    "blocked_x": "double", "blocked_y": "double", "is_touch": "boolean", "is_shot": "boolean",
    "is_goal": "boolean", "related_event_id": "bigint", "related_player_id": "bigint",
}


class NoScheduledGameError(ValueError):
    """None of the requested games is in the event provider's schedule."""


def with_optional_fields(events: DataFrame) -> DataFrame:
    """Add absent optional event fields as typed nulls."""
    missing = {c: F.lit(None).cast(t) for c, t in OPTIONAL_EVENT_FIELDS.items() if c not in events.columns}
    if "qualifiers" not in events.columns:
        missing["qualifiers"] = F.lit(None).cast(QUALIFIERS_TYPE)
    return events.withColumns(missing) if missing else events


def newest_polls(match_events: DataFrame) -> DataFrame:
    """(game_id, fetched_at) of each game's newest snapshot; one small row per game."""
    return match_events.groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at"))


#: Landed events for each task that holds whole games, about.
TASK_EVENTS = 500_000


def by_game(events: DataFrame, landed: DataFrame) -> DataFrame:
    """``events`` dealt by game over tasks whose memory doesn't grow with the table.

    Finding copies and ordering events hold a task's rows in memory.  Events compress well,
    so where Spark merges partitions by their shuffled bytes, a task can get millions of
    them.  A given number of partitions is never merged; it comes from the number of
    ``landed`` events.  A table that fits one task is left to Spark.
    """
    tasks = landed.count() // TASK_EVENTS + 1
    if tasks == 1:
        return events.repartition("game_id")
    # With fewer partitions than Spark's own number, a later join would deal the events out again.
    return events.repartition(max(tasks, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "game_id")


def newest_snapshots(match_events: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Rows of each game's newest snapshot, one row per (game_id, id).

    With ``games``, only of the games whose ``game_id`` it lists; events of all others are
    dropped where they are read, before any event crosses the network.

    The newest-poll table has one small row per game; after a row-count
    check it is broadcast, so the semi-join filters polls where they are read
    and only the kept snapshot rows cross the network (a larger table falls
    back to a shuffled join).  Rows equal in (game_id, fetched_at, id) are
    copies, so any copy may stay.  The frame comes out hash-partitioned by
    game_id, which later per-game windows and aggregates reuse without
    another shuffle.
    """
    newest = newest_polls(match_events)
    wanted = newest if games is None else newest.join(games, "game_id", "left_semi")
    polls = dims.bounded_broadcast(wanted, source=newest)
    snap = match_events.join(polls, ["game_id", "fetched_at"], "left_semi")
    return by_game(snap, match_events).dropDuplicates(["game_id", "id"])


def raw_event_snapshots(match_events: DataFrame) -> DataFrame:
    """Each game's newest snapshot untouched, numbered from 0 in match order."""
    snap = newest_snapshots(match_events)
    w = Window.partitionBy("game_id").orderBy(
        F.col("expanded_minute").asc(), F.col("second").asc_nulls_first(), F.col("id").asc()
    )
    out = snap.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
    first = ["game_id", "pos", "fetched_at", "id", "type", "expanded_minute", "second"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def raw_event_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_event_snapshots(Landing(spark, root).match_events)


def _head_names(match_heads: DataFrame, team_aliases: DataFrame) -> DataFrame:
    heads = dims.canonical_teams(match_heads, team_aliases, "home_team", "away_team")
    return heads.select(
        "game_id", "fetched_at",
        F.col("home_team_id").alias("_home_id"), F.col("home_team").alias("_home"),
        F.col("away_team_id").alias("_away_id"), F.col("away_team").alias("_away"),
        F.col("player_names").alias("_names"),
    )


def _listed_name(names: Column, player_id: Column) -> Column:
    """The name listed for a player id in a head's player list (greatest if listed twice)."""
    matches = F.filter(names, lambda p: p["player_id"] == player_id)
    return F.array_max(F.transform(matches, lambda p: p["name"]))


def match_event_table(
    match_events: DataFrame,
    match_heads: DataFrame,
    fixtures: DataFrame,
    league_catalog: DataFrame,
    team_aliases: DataFrame,
) -> DataFrame:
    """The 27-column event table of each scheduled game's newest snapshot, with names and keys."""
    from pitchframe.plans.schedules import events_schedule

    sched = events_schedule(fixtures, league_catalog, team_aliases).select("game_id", "league", "season", "game")
    snap = with_optional_fields(newest_snapshots(match_events, sched.select("game_id")))
    heads = _head_names(match_heads, team_aliases)
    joined = snap.join(sched, "game_id").join(heads, ["game_id", "fetched_at"], "left")
    team = F.when(F.col("team_id") == F.col("_home_id"), F.col("_home")).when(
        F.col("team_id") == F.col("_away_id"), F.col("_away")
    )
    out = joined.select(
        "*",
        team.alias("team"),
        _listed_name(F.col("_names"), F.col("player_id")).alias("player"),
    ).withColumns({
        "event_id": F.coalesce(F.col("event_id"), F.col("id")),
        "qualifiers": F.coalesce(F.col("qualifiers"), F.array().cast(QUALIFIERS_TYPE)),
        "is_touch": F.coalesce(F.col("is_touch"), F.lit(False)),
        "is_shot": F.coalesce(F.col("is_shot"), F.lit(False)),
        "is_goal": F.coalesce(F.col("is_goal"), F.lit(False)),
    })
    return out.select(*EVENT_TABLE_COLUMNS)


def match_event_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return match_event_table(t.match_events, t.match_heads, t.fixtures, t.league_catalog, t.team_aliases)


def publish_match_event_table(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the event table partitioned by league and season."""
    write_table(match_event_table_job(spark, root), out_path, partition_by=["league", "season"])


def match_selection(spark: SparkSession, match_events: DataFrame, fixtures: DataFrame, game_ids: Sequence[int]) -> DataFrame:
    """Event rows of the requested games that the event provider schedules.

    Unknown ids are ignored; the job fails only when none of the requested
    games is scheduled.  The id list reaches the Parquet scans as an ``IN``
    filter.
    """
    ids = [int(g) for g in game_ids]
    scheduled = [
        r["game_id"]
        for r in fixtures.filter((F.col("provider") == "event_feed") & F.col("game_id").isin(ids))
        .select("game_id").distinct().collect()
    ]
    if not scheduled:
        raise NoScheduledGameError(f"none of the requested games is scheduled: {ids[:10]}")
    return match_events.filter(F.col("game_id").isin(scheduled))


def sample_event_games(spark: SparkSession, root: str, n: int = 5) -> list[int]:
    """Default request: the ``n`` smallest scheduled event-feed game ids plus one unknown id."""
    rows = (
        Landing(spark, root).fixtures.filter(F.col("provider") == "event_feed")
        .select("game_id").distinct().orderBy("game_id").limit(n).collect()
    )
    return [r["game_id"] for r in rows] + [-1]


def match_selection_job(spark: SparkSession, root: str, game_ids: Sequence[int] | None = None) -> DataFrame:
    t = Landing(spark, root)
    ids = list(game_ids) if game_ids is not None else sample_event_games(spark, root)
    return match_selection(spark, t.match_events, t.fixtures, ids)


def team_event_summary(match_events: DataFrame) -> DataFrame:
    """Per game, team and event type in the newest snapshot: count and success share."""
    snap = with_optional_fields(newest_snapshots(match_events))
    ok = (F.col("outcome_type") == "Successful").cast("int")
    return snap.groupBy("game_id", "team_id", "type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum(ok), F.lit(0)).cast("bigint").alias("n_successful"),
        (F.coalesce(F.sum(ok), F.lit(0)) / F.count(F.lit(1))).alias("success_pct"),
    )


def team_event_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return team_event_summary(Landing(spark, root).match_events)


def match_player_directory(match_heads: DataFrame, match_events: DataFrame) -> DataFrame:
    """Players named in each game's newest header, with the team of their events in that snapshot."""
    head = latest_per_key(match_heads.select("game_id", "fetched_at", "player_names"), ["game_id"], ["fetched_at"])
    listed = (
        head.select("game_id", "fetched_at", F.explode("player_names").alias("p"))
        .groupBy("game_id", "fetched_at", F.col("p.player_id").alias("player_id"))
        .agg(F.max("p.name").alias("name"))
    )
    counts = (
        match_events.join(head.select("game_id", "fetched_at"), ["game_id", "fetched_at"], "left_semi")
        .filter(F.col("player_id").isNotNull())
        .groupBy("game_id", "player_id", "team_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    team = counts.groupBy("game_id", "player_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("team_id")).alias("neg"), F.col("team_id"))).getField("team_id").alias("team_id")
    )
    return listed.join(team, ["game_id", "player_id"], "left").select("game_id", "player_id", "name", "team_id")


def match_player_directory_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return match_player_directory(t.match_heads, t.match_events)


def event_poll_changes(match_events: DataFrame) -> DataFrame:
    """Events each poll added, changed or deleted relative to the game's previous poll.

    Polls are linked to their neighbours with a window over the small table of distinct
    (game_id, fetched_at) pairs.  The other fields of an event are only compared, so two
    64-bit hashes of their JSON text stand for them and whole events never move.  One
    window over an event's appearances then finds every change; it holds at most one short
    row for each poll of the game.
    """
    in_order = Window.partitionBy("game_id").orderBy("fetched_at")
    polls = match_events.select("game_id", "fetched_at").distinct().withColumns({
        "poll_before": F.lag("fetched_at").over(in_order), "poll_after": F.lead("fetched_at").over(in_order),
    })
    keys = ("game_id", "fetched_at", "id")
    # Adding zero makes -0.0 and 0.0 the same text.
    values = [
        (F.col(c) + F.lit(0).cast(t)).alias(c) if t in ("double", "float") else F.col(c)
        for c, t in match_events.dtypes if c not in keys
    ]
    text = F.to_json(F.struct(*values), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    seen = (
        match_events.select(*keys, text.alias("text"))
        .select(*keys, F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
        .join(polls, ["game_id", "fetched_at"])
        .repartition("game_id", "id")
        .groupBy(*keys, "poll_before", "poll_after").agg(F.max("h1").alias("h1"), F.max("h2").alias("h2"))
    )
    event = Window.partitionBy("game_id", "id").orderBy("fetched_at")
    there_before = F.lag("fetched_at").over(event).eqNullSafe(F.col("poll_before"))
    there_after = F.lead("fetched_at").over(event).eqNullSafe(F.col("poll_after"))
    same = (F.lag("h1").over(event) == F.col("h1")) & (F.lag("h2").over(event) == F.col("h2"))
    now = F.when(F.col("poll_before").isNull(), None).when(~there_before, "added").when(~same, "changed")
    gone = F.when(F.col("poll_after").isNotNull() & ~there_after, "deleted")
    changes = F.array(
        F.struct(F.col("fetched_at"), now.alias("change")), F.struct(F.col("poll_after").alias("fetched_at"), gone.alias("change"))
    )
    return (
        seen.select("game_id", "id", changes.alias("c")).select("game_id", "id", F.explode("c").alias("c"))
        .select("game_id", "c.fetched_at", "id", "c.change").filter("change is not null")
    )


def event_poll_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return event_poll_changes(Landing(spark, root).match_events)


def match_loader_tables(
    match_events: DataFrame, match_heads: DataFrame, fixtures: DataFrame,
    league_catalog: DataFrame, team_aliases: DataFrame,
) -> dict[str, DataFrame]:
    """Games, teams, players and events of the newest snapshots as four linked tables.

    ``games`` is keyed by game_id; ``teams`` by (game_id, team_id);
    ``players`` by (game_id, player_id); ``events`` by (game_id, id).
    """
    from pitchframe.plans.schedules import events_schedule

    events = match_event_table(match_events, match_heads, fixtures, league_catalog, team_aliases)
    sched = events_schedule(fixtures, league_catalog, team_aliases)
    # Games with any event rows, from the small newest-poll table rather than the event table.
    games = sched.join(newest_polls(match_events).select("game_id"), "game_id", "left_semi")
    heads = latest_per_key(match_heads, ["game_id"], ["fetched_at"])
    heads = dims.canonical_teams(heads, team_aliases, "home_team", "away_team").join(
        games.select("game_id"), "game_id", "left_semi"
    )
    teams = heads.select(
        "game_id",
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team"), F.lit(True).alias("is_home")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team"), F.lit(False).alias("is_home")),
        )).alias("t"),
    ).select("game_id", "t.*")
    players = match_player_directory(match_heads, match_events).join(games.select("game_id"), "game_id", "left_semi")
    return {"games": games, "teams": teams, "players": players, "events": events}


def match_loader_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per game linking the four loader tables: its keys and row counts in each."""
    per_game = [
        tables["teams"].groupBy("game_id").agg(F.count(F.lit(1)).alias("n_teams")),
        tables["players"].groupBy("game_id").agg(F.count(F.lit(1)).alias("n_players")),
        tables["events"].groupBy("game_id").agg(F.count(F.lit(1)).alias("n_events")),
    ]
    out = tables["games"].select("game_id", "league", "season", "game", "home_team_id", "away_team_id")
    for part in per_game:
        out = out.join(part, "game_id", "left")
    return out.fillna(0, subset=["n_teams", "n_players", "n_events"])


def match_loader_tables_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return match_loader_summary(
        match_loader_tables(t.match_events, t.match_heads, t.fixtures, t.league_catalog, t.team_aliases)
    )



def match_headers(
    match_heads: DataFrame, match_events: DataFrame, fixtures: DataFrame,
    league_catalog: DataFrame, team_aliases: DataFrame,
) -> DataFrame:
    """League, season, teams, result and label/value details of each game's newest header.

    ``result`` is the scheduled final score (``home : away``) of a finished
    game.  ``details`` maps labels to text: ``Date`` and ``Kick off`` from the
    schedule, ``Half time`` and ``Full time`` from the goal events of the
    newest snapshot (an own goal counts for the other side), ``Players``
    listed in the header.  Without any landed event both scores are null.  Games missing from the schedule keep null keys.
    """
    from pitchframe.plans.schedules import events_schedule

    head = latest_per_key(
        match_heads.select("game_id", "fetched_at", "home_team_id", "home_team", "away_team_id", "away_team",
                           "player_names"),
        ["game_id"], ["fetched_at"],
    )
    head = dims.canonical_teams(head, team_aliases, "home_team", "away_team")
    sched = events_schedule(fixtures, league_catalog, team_aliases).select(
        "game_id", "league", "season", "game", "date", "home_score", "away_score", "status_code"
    )
    goals = newest_snapshots(match_events).filter(F.col("type") == "Goal").select(
        "game_id", "team_id", "period",
        F.exists(F.coalesce("qualifiers", F.array().cast(QUALIFIERS_TYPE)), lambda q: q["type"] == "OwnGoal")
        .alias("own"),
    )
    scored = goals.join(head.select("game_id", "home_team_id", "away_team_id"), "game_id")
    for_home = (scored["team_id"] == scored["home_team_id"]) != scored["own"]
    for_away = (scored["team_id"] == scored["away_team_id"]) != scored["own"]
    first = F.col("period") == "FirstHalf"
    tally = scored.groupBy("game_id").agg(
        F.sum(for_home.cast("int")).alias("_fh"), F.sum(for_away.cast("int")).alias("_fa"),
        F.sum((for_home & first).cast("int")).alias("_hh"), F.sum((for_away & first).cast("int")).alias("_ha"),
    )
    seen = newest_polls(match_events).select("game_id", F.lit(True).alias("_seen"))
    out = head.join(sched, "game_id", "left").join(tally, "game_id", "left").join(seen, "game_id", "left")

    def score(h: str, a: str) -> Column:
        goals = F.concat_ws(" : ", F.coalesce(F.col(h), F.lit(0)).cast("string"),
                            F.coalesce(F.col(a), F.lit(0)).cast("string"))
        return F.when(F.col("_seen"), goals)

    details = F.map_from_arrays(
        F.array(*[F.lit(k) for k in ("Date", "Kick off", "Half time", "Full time", "Players")]),
        F.array(
            F.date_format("date", "yyyy-MM-dd"), F.date_format("date", "HH:mm"),
            score("_hh", "_ha"), score("_fh", "_fa"), F.size("player_names").cast("string"),
        ),
    )
    finished = (F.col("status_code") == 100) & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return out.select(
        "game_id", "league", "season", "game", "home_team_id", "home_team", "away_team_id", "away_team",
        F.when(finished, F.concat_ws(" : ", F.col("home_score").cast("string"), F.col("away_score").cast("string")))
        .alias("result"),
        details.alias("details"),
    )


def match_headers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return match_headers(t.match_heads, t.match_events, t.fixtures, t.league_catalog, t.team_aliases)


# Reference SQL (DuckDB) stating what the jobs above return.
NEWEST_SNAPSHOT_SQL = """
SELECT * FROM (
  SELECT e.*, row_number() OVER (PARTITION BY e.game_id, e.id ORDER BY e.x) AS _dup
  FROM match_events e
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM match_events GROUP BY game_id) n
    ON n.game_id = e.game_id AND n.fetched_at = e.fetched_at
) WHERE _dup = 1
"""

RAW_EVENT_SNAPSHOTS_SQL = f"""
SELECT game_id,
  CAST(row_number() OVER (PARTITION BY game_id ORDER BY expanded_minute, second NULLS FIRST, id) - 1 AS INTEGER) AS pos,
  fetched_at, id, type, expanded_minute, second, * EXCLUDE (game_id, fetched_at, id, type, expanded_minute, second, _dup),
  CAST(NULL AS DOUBLE) AS blocked_x, CAST(NULL AS DOUBLE) AS blocked_y
FROM ({NEWEST_SNAPSHOT_SQL})
"""

TEAM_EVENT_SUMMARY_SQL = f"""
SELECT game_id, team_id, type, count(*) AS n_events,
  sum(CASE WHEN outcome_type = 'Successful' THEN 1 ELSE 0 END) AS n_successful,
  sum(CASE WHEN outcome_type = 'Successful' THEN 1 ELSE 0 END) / count(*) AS success_pct
FROM ({NEWEST_SNAPSHOT_SQL}) GROUP BY game_id, team_id, type
"""

EVENT_VALUE_COLUMNS = (
    "event_id", "minute", "second", "expanded_minute", "period", "type", "outcome_type", "card_type", "team_id",
    "player_id", "x", "y", "end_x", "end_y", "goal_mouth_y", "goal_mouth_z", "is_touch", "is_shot", "is_goal",
    "related_event_id", "related_player_id", "qualifiers",
)

EVENT_POLL_CHANGES_SQL = f"""
WITH polls AS (
  SELECT game_id, fetched_at, lead(fetched_at) OVER (PARTITION BY game_id ORDER BY fetched_at) AS next_at
  FROM (SELECT DISTINCT game_id, fetched_at FROM match_events)
), cur AS (
  SELECT e.* FROM match_events e JOIN polls p ON p.game_id = e.game_id AND p.next_at IS NOT NULL
    AND e.fetched_at IN (SELECT next_at FROM polls q WHERE q.game_id = e.game_id)
), prev AS (
  SELECT p.next_at AS fetched_at, e.* EXCLUDE (fetched_at) FROM match_events e
  JOIN polls p ON p.game_id = e.game_id AND p.fetched_at = e.fetched_at WHERE p.next_at IS NOT NULL
), c AS (SELECT DISTINCT * FROM cur), pv AS (SELECT DISTINCT * FROM prev)
SELECT coalesce(c.game_id, pv.game_id) AS game_id, coalesce(c.fetched_at, pv.fetched_at) AS fetched_at,
  coalesce(c.id, pv.id) AS id,
  CASE WHEN pv.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'deleted' ELSE 'changed' END AS change
FROM c FULL OUTER JOIN pv ON c.game_id = pv.game_id AND c.fetched_at = pv.fetched_at AND c.id = pv.id
WHERE pv.id IS NULL OR c.id IS NULL
   OR {' OR '.join(f'c.{col} IS DISTINCT FROM pv.{col}' for col in EVENT_VALUE_COLUMNS)}
"""

MATCH_PLAYER_DIRECTORY_SQL = """
WITH head AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) AS rn FROM match_heads)
  WHERE rn = 1
), listed AS (
  SELECT game_id, fetched_at, p.player_id AS player_id, max(p.name) AS name
  FROM (SELECT game_id, fetched_at, unnest(player_names) AS p FROM head) GROUP BY ALL
), counts AS (
  SELECT e.game_id, e.player_id, e.team_id, count(*) AS n FROM match_events e
  JOIN head h ON h.game_id = e.game_id AND h.fetched_at = e.fetched_at
  WHERE e.player_id IS NOT NULL GROUP BY ALL
), team AS (
  SELECT game_id, player_id, arg_max(team_id, (n, -team_id)) AS team_id FROM counts GROUP BY ALL
)
SELECT l.game_id, l.player_id, l.name, t.team_id FROM listed l
LEFT JOIN team t ON t.game_id = l.game_id AND t.player_id = l.player_id
"""


def _match_event_table_sql() -> str:
    from pitchframe.plans.catalog import TEAM_ALIAS_MAP_SQL
    from pitchframe.plans.schedules import EVENTS_SCHEDULE_SQL

    return f"""
WITH e AS ({NEWEST_SNAPSHOT_SQL}),
amap AS ({TEAM_ALIAS_MAP_SQL}),
h AS (
  SELECT m.game_id, m.fetched_at, m.home_team_id, coalesce(ah.team, m.home_team) AS home_team,
    m.away_team_id, coalesce(aa.team, m.away_team) AS away_team, m.player_names
  FROM match_heads m LEFT JOIN amap ah ON ah.alias = m.home_team LEFT JOIN amap aa ON aa.alias = m.away_team
)
SELECT g.league, g.season, g.game, e.game_id, e.period, e.minute, e.second, e.expanded_minute, e.type,
  e.outcome_type, e.team_id,
  CASE WHEN e.team_id = h.home_team_id THEN h.home_team WHEN e.team_id = h.away_team_id THEN h.away_team END AS team,
  e.player_id,
  list_max(list_transform(list_filter(h.player_names, lambda p: p.player_id = e.player_id), lambda p: p.name))
    AS player,
  e.x, e.y, e.end_x, e.end_y, e.goal_mouth_y, e.goal_mouth_z,
  CAST(NULL AS DOUBLE) AS blocked_x, CAST(NULL AS DOUBLE) AS blocked_y,
  coalesce(e.qualifiers, []) AS qualifiers,
  coalesce(e.is_touch, FALSE) AS is_touch, coalesce(e.is_shot, FALSE) AS is_shot,
  coalesce(e.is_goal, FALSE) AS is_goal, e.card_type, coalesce(e.event_id, e.id) AS event_id,
  e.related_event_id, e.related_player_id, e.id
FROM e JOIN ({EVENTS_SCHEDULE_SQL}) g ON g.game_id = e.game_id
LEFT JOIN h ON h.game_id = e.game_id AND h.fetched_at = e.fetched_at
"""


MATCH_EVENT_TABLE_SQL = _match_event_table_sql()
