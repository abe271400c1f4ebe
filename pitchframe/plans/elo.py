"""Club Elo ratings: ratings on a date, club histories, smoothing, top clubs and pre-match ratings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions import casts as C
from pitchframe.functions import times as T
from pitchframe.operators import dimensions as dims
from pitchframe.operators.dedupe import latest_per_key
from pitchframe.operators.intervals import covering_intervals
from pitchframe.sources.tables import Landing

DEFAULT_AS_OF = dt.date(2020, 1, 15)


class UnknownClubError(ValueError):
    """No spelling of the requested club has Elo rows."""


def elo_by_date(elo_intervals: DataFrame, league_catalog: DataFrame, as_of: dt.date) -> DataFrame:
    """Every club's rating on ``as_of`` with rank, country, level and canonical league.

    The date filter reaches the Parquet scan; of several covering rows (files
    landed again) the latest landing, then the greatest rating, wins.
    """
    day = F.lit(as_of).cast("date")
    covering = elo_intervals.filter((F.col("from_date") <= day) & (F.col("to_date") >= day))
    picked = latest_per_key(
        covering.select("club", "fetched_at", "rank", "country", "level", "elo", "from_date", "to_date"),
        ["club"],
        ["fetched_at", "elo"],
    )
    lookup = dims.league_lookup(league_catalog).filter(F.col("provider") == "elo").select(
        F.col("source_id").alias("_sid"), "league"
    )
    sid = F.concat(F.col("country"), F.lit("_"), F.col("level").cast("string"))
    return (
        picked.join(lookup, sid == F.col("_sid"), "left")
        .select(
            F.col("club").alias("team"),
            C.as_int(F.col("rank")).alias("rank"),
            "country",
            "level",
            "elo",
            F.col("from_date").alias("from"),
            F.col("to_date").alias("to"),
            "league",
        )
    )


def elo_by_date_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = Landing(spark, root)
    return elo_by_date(t.elo_intervals, t.league_catalog, as_of)


def club_histories(elo_intervals: DataFrame) -> DataFrame:
    """One row per (club, from_date): the latest landing, then the greatest rating."""
    return latest_per_key(
        elo_intervals.select("club", "from_date", "to_date", "rank", "country", "level", "elo", "fetched_at"),
        ["club", "from_date"],
        ["fetched_at", "elo"],
    )


def club_candidates(spark: SparkSession, team: str, team_aliases: DataFrame) -> DataFrame:
    """Spellings to try for a club, in order: the name, its canonical name, then that name's aliases."""
    amap = dims.alias_map(team_aliases)
    given = spark.createDataFrame([(team,)], "name string")
    canonical = given.join(amap, given["name"] == amap["alias"], "left").select(
        F.coalesce(amap["team"], given["name"]).alias("canonical")
    )
    aliases = amap.join(canonical, amap["team"] == canonical["canonical"], "left_semi").select(
        F.lit(2).alias("step"), F.col("alias").alias("name")
    )
    return (
        given.select(F.lit(0).alias("step"), "name")
        .unionByName(canonical.select(F.lit(1).alias("step"), F.col("canonical").alias("name")))
        .unionByName(aliases)
    )


def resolve_club(spark: SparkSession, team: str, elo_intervals: DataFrame, team_aliases: DataFrame) -> str:
    """The first candidate spelling with Elo rows; raises :class:`UnknownClubError` if none has."""
    cands = club_candidates(spark, team, team_aliases)
    clubs = elo_intervals.select(F.col("club").alias("name")).distinct()
    found = cands.join(clubs, "name", "left_semi").orderBy("step", "name").limit(1).collect()
    if not found:
        raise UnknownClubError(f"no Elo history for club {team!r} or its aliases")
    return found[0]["name"]


def elo_team_history(spark: SparkSession, elo_intervals: DataFrame, team_aliases: DataFrame, team: str) -> DataFrame:
    """One club's full history, looked up by canonical name or alias; ``team`` is shown as given."""
    club = resolve_club(spark, team, elo_intervals, team_aliases)
    hist = club_histories(elo_intervals.filter(F.col("club") == club))
    return hist.select(
        F.col("from_date").alias("from"),
        F.col("to_date").alias("to"),
        C.as_int(F.col("rank")).alias("rank"),
        F.lit(team).alias("team"),
        "country",
        "level",
        "elo",
    )


def first_aliased_club(spark: SparkSession, root: str) -> str:
    """A club name for default runs: the first Elo club in byte order that the alias list names."""
    t = Landing(spark, root)
    amap = dims.alias_map(t.team_aliases)
    names = amap.select(F.col("team").alias("club")).unionByName(amap.select(F.col("alias").alias("club")))
    row = (
        t.elo_intervals.select("club").join(names, "club", "left_semi")
        .agg(F.min("club").alias("club")).collect()
    )
    if row and row[0]["club"] is not None:
        return row[0]["club"]
    return t.elo_intervals.agg(F.min("club").alias("club")).collect()[0]["club"]


def elo_team_history_job(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    t = Landing(spark, root)
    return elo_team_history(spark, t.elo_intervals, t.team_aliases, team or first_aliased_club(spark, root))


def elo_rolling_mean(elo_intervals: DataFrame, n: int = 100) -> DataFrame:
    """Each club's rating with the mean of its last ``n`` history rows (null until there are ``n``).

    No window spans a club's whole history, so a club holding a large share
    of all rows is still spread over many tasks.  A club has at most one
    history row per date, so a (club, year) bucket holds at most 366 rows:
    running sums and counts are taken inside each bucket and offset by the
    totals of the club's earlier years (a window over one row per year).
    The mean of rows ``i-n+1..i`` is then the difference of the running sums
    at ``i`` and ``i-n``, found by an equi-join on (club, row index), whose
    keys are unique.
    """
    hist = club_histories(elo_intervals).select("club", "from_date", "elo", F.year("from_date").alias("_year"))
    value = F.coalesce(F.col("elo"), F.lit(0.0))
    counted = F.col("elo").isNotNull().cast("long")
    in_year = Window.partitionBy("club", "_year").orderBy("from_date")
    running = in_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = hist.select(
        "club", "from_date", "elo", "_year",
        F.row_number().over(in_year).alias("_k"),
        F.sum(value).over(running).alias("_s"),
        F.sum(counted).over(running).alias("_c"),
    )
    years = hist.groupBy("club", "_year").agg(
        F.count(F.lit(1)).alias("_yn"), F.sum(value).alias("_ys"), F.sum(counted).alias("_yc")
    )
    before = Window.partitionBy("club").orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = years.select(
        "club", "_year",
        F.coalesce(F.sum("_yn").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_ys").over(before), F.lit(0.0)).alias("_os"),
        F.coalesce(F.sum("_yc").over(before), F.lit(0)).alias("_oc"),
    )
    indexed = rows.join(offsets, ["club", "_year"]).select(
        "club", "from_date", "elo",
        (F.col("_on") + F.col("_k")).alias("_i"),
        (F.col("_os") + F.col("_s")).alias("_cs"),
        (F.col("_oc") + F.col("_c")).alias("_cc"),
    )
    back = indexed.select(
        "club", (F.col("_i") + n).alias("_i"), F.col("_cs").alias("_bs"), F.col("_cc").alias("_bc")
    )
    out = indexed.join(back, ["club", "_i"], "left")
    window_sum = F.col("_cs") - F.coalesce(F.col("_bs"), F.lit(0.0))
    window_count = F.col("_cc") - F.coalesce(F.col("_bc"), F.lit(0))
    return out.select(
        F.col("club").alias("team"),
        F.col("from_date").alias("from"),
        "elo",
        F.when((F.col("_i") >= n) & (window_count == n), window_sum / n).alias("rolling_elo"),
    )


def elo_rolling_mean_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return elo_rolling_mean(Landing(spark, root).elo_intervals, n)


def top_teams_elo(elo_intervals: DataFrame, league_catalog: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """Histories of the ``k`` highest-rated clubs on ``as_of`` with their rank 1..k."""
    top = (
        elo_by_date(elo_intervals, league_catalog, as_of)
        .orderBy(F.col("elo").desc(), F.col("team").asc())
        .limit(k)
        .select("team", "elo")
    )
    ranked = top.select(
        F.col("team").alias("club"),
        F.row_number().over(Window.orderBy(F.col("elo").desc(), F.col("team").asc())).alias("top_rank"),
    )
    hist = club_histories(elo_intervals.join(F.broadcast(ranked.select("club")), "club", "left_semi"))
    return hist.join(F.broadcast(ranked), "club").select(
        F.col("club").alias("team"),
        F.col("top_rank").cast("int").alias("top_rank"),
        F.col("from_date").alias("from"),
        F.col("to_date").alias("to"),
        "elo",
    )


def top_teams_elo_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    t = Landing(spark, root)
    return top_teams_elo(t.elo_intervals, t.league_catalog, as_of, k)


def elo_series_aligned(elo_intervals: DataFrame, teams: Sequence[str]) -> DataFrame:
    """Listed clubs' ratings on the union of their interval start dates, long form.

    The grid is every start date for every listed club with history.  Each grid point
    takes the club's rated interval that covers the date; of several, the one that began last.
    """
    hist = club_histories(elo_intervals.filter(F.col("club").isin(list(teams)))).select(
        "club", "from_date", "to_date", "elo"
    )
    dates = hist.select(F.col("from_date").alias("date")).distinct()
    rated = hist.select("club").distinct()
    grid = dates.select("date", F.explode(F.array(*[F.lit(t) for t in dict.fromkeys(teams)])).alias("team")).join(
        rated, F.col("team") == F.col("club"), "left_semi"
    )
    covering = covering_intervals(grid, hist.filter("elo is not null"), "team", "date", "club").groupBy("date", "team").agg(
        F.max(F.struct("from_date", "elo"))["elo"].alias("elo")
    )
    return grid.join(covering, ["date", "team"], "left")


def top_clubs_for_alignment(spark: SparkSession, root: str, k: int = 3) -> list[str]:
    """Default clubs to align: the ``k`` best-rated clubs on the default date."""
    t = Landing(spark, root)
    rows = (
        elo_by_date(t.elo_intervals, t.league_catalog, DEFAULT_AS_OF)
        .orderBy(F.col("elo").desc(), F.col("team").asc())
        .limit(k)
        .collect()
    )
    return [r["team"] for r in rows]


def elo_series_aligned_job(spark: SparkSession, root: str, teams: Sequence[str] | None = None) -> DataFrame:
    teams = list(teams) if teams is not None else top_clubs_for_alignment(spark, root)
    return elo_series_aligned(Landing(spark, root).elo_intervals, teams)


def pre_match_elo(
    fixtures: DataFrame, elo_intervals: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Both clubs' ratings on the match date for every scheduled game, and the gap.

    Home and away probes go through one month-bucketed range join; of several
    covering intervals the latest landing, then the greatest rating, wins.
    """
    games = latest_per_key(
        fixtures.select("provider", "game_id", "kickoff", "home_team", "away_team", "fetched_at"),
        ["provider", "game_id"],
        ["fetched_at"],
    )
    games = games.withColumn("date", T.utc_date(T.kickoff_utc(F.col("kickoff"))))
    games = dims.canonical_teams(games, team_aliases, "home_team", "away_team")
    probes = games.select(
        "provider", "game_id", "date",
        F.explode(F.array(
            F.struct(F.lit(True).alias("is_home"), F.col("home_team").alias("club")),
            F.struct(F.lit(False).alias("is_home"), F.col("away_team").alias("club")),
        )).alias("p"),
    ).select("provider", "game_id", "date", "p.is_home", F.col("p.club").alias("probe_club"))
    intervals = elo_intervals.select("club", "from_date", "to_date", "elo", "fetched_at")
    hits = covering_intervals(
        probes.filter(F.col("date").isNotNull() & F.col("probe_club").isNotNull()),
        intervals, "probe_club", "date", "club",
    )
    rated = hits.groupBy("provider", "game_id").agg(
        F.max(F.when(F.col("is_home"), F.struct("fetched_at", "elo"))).getField("elo").alias("home_elo"),
        F.max(F.when(~F.col("is_home"), F.struct("fetched_at", "elo"))).getField("elo").alias("away_elo"),
    )
    return games.join(rated, ["provider", "game_id"], "left").select(
        "provider", "game_id", "date", "home_team", "away_team", "home_elo", "away_elo",
        (F.col("home_elo") - F.col("away_elo")).alias("elo_diff"),
    )


def pre_match_elo_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return pre_match_elo(t.fixtures, t.elo_intervals, t.team_aliases)


# Reference SQL (DuckDB) stating what the jobs above return.
def elo_by_date_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    from pitchframe.plans.seasons import _league_lookup_sql

    return f"""
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY club ORDER BY fetched_at DESC, elo DESC) AS rn
                 FROM elo_intervals WHERE from_date <= DATE '{as_of}' AND to_date >= DATE '{as_of}') WHERE rn = 1
), lk AS (SELECT source_id, league FROM {_league_lookup_sql()} WHERE provider = 'elo')
SELECT c.club AS team, TRY_CAST(trim(c.rank) AS INTEGER) AS rank, c.country, c.level, c.elo,
  c.from_date AS "from", c.to_date AS "to", lk.league
FROM c LEFT JOIN lk ON lk.source_id = c.country || '_' || CAST(c.level AS VARCHAR)
"""


ELO_BY_DATE_SQL = elo_by_date_sql()

CLUB_HISTORIES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY club, from_date ORDER BY fetched_at DESC, elo DESC) AS rn
               FROM elo_intervals) WHERE rn = 1
"""



def _elo_team_history_sql() -> str:
    """History of the default club: the first Elo club in byte order that the alias list names."""
    from pitchframe.plans.catalog import TEAM_ALIAS_MAP_SQL

    return f"""
WITH amap AS ({TEAM_ALIAS_MAP_SQL}),
names AS (SELECT team AS n FROM amap UNION SELECT alias FROM amap),
pick AS (
  SELECT coalesce((SELECT min(club) FROM elo_intervals WHERE club IN (SELECT n FROM names)),
                  (SELECT min(club) FROM elo_intervals)) AS club
)
SELECT h.from_date AS "from", h.to_date AS "to", TRY_CAST(trim(h.rank) AS INTEGER) AS rank, h.club AS team,
  h.country, h.level, h.elo
FROM ({CLUB_HISTORIES_SQL}) h JOIN pick ON pick.club = h.club
"""


ELO_TEAM_HISTORY_SQL = _elo_team_history_sql()

def elo_rolling_mean_sql(n: int = 100) -> str:
    return f"""
SELECT club AS team, from_date AS "from", elo,
  CASE WHEN count(elo) OVER w = {n} THEN avg(elo) OVER w END AS rolling_elo
FROM ({CLUB_HISTORIES_SQL})
WINDOW w AS (PARTITION BY club ORDER BY from_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
"""


ELO_ROLLING_MEAN_SQL = elo_rolling_mean_sql()


def top_teams_elo_sql(as_of: dt.date = DEFAULT_AS_OF, k: int = 5) -> str:
    return f"""
WITH top AS (
  SELECT team, CAST(row_number() OVER (ORDER BY elo DESC, team ASC) AS INTEGER) AS top_rank
  FROM ({elo_by_date_sql(as_of)}) ORDER BY elo DESC, team ASC LIMIT {k}
)
SELECT h.club AS team, t.top_rank, h.from_date AS "from", h.to_date AS "to", h.elo
FROM ({CLUB_HISTORIES_SQL}) h JOIN top t ON t.team = h.club
"""


TOP_TEAMS_ELO_SQL = top_teams_elo_sql()


def _pre_match_elo_sql() -> str:
    from pitchframe.plans.catalog import TEAM_ALIAS_MAP_SQL
    from pitchframe.plans.seasons import KICKOFF_UTC_SQL

    return f"""
WITH g AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider, game_id ORDER BY fetched_at DESC) AS rn
                 FROM fixtures) WHERE rn = 1
), amap AS ({TEAM_ALIAS_MAP_SQL}),
k AS (
  SELECT g.provider, g.game_id, CAST({KICKOFF_UTC_SQL.replace('kickoff', 'g.kickoff')} AS DATE) AS date,
    coalesce(h.team, g.home_team) AS home_team, coalesce(a.team, g.away_team) AS away_team
  FROM g LEFT JOIN amap h ON h.alias = g.home_team LEFT JOIN amap a ON a.alias = g.away_team
), side AS (
  SELECT k.provider, k.game_id, e.club, arg_max(e.elo, (e.fetched_at, e.elo)) AS elo, TRUE AS is_home
  FROM k JOIN elo_intervals e ON e.club = k.home_team AND k.date BETWEEN e.from_date AND e.to_date GROUP BY ALL
  UNION ALL
  SELECT k.provider, k.game_id, e.club, arg_max(e.elo, (e.fetched_at, e.elo)), FALSE
  FROM k JOIN elo_intervals e ON e.club = k.away_team AND k.date BETWEEN e.from_date AND e.to_date GROUP BY ALL
)
SELECT k.provider, k.game_id, k.date, k.home_team, k.away_team, h.elo AS home_elo, a.elo AS away_elo,
  h.elo - a.elo AS elo_diff
FROM k LEFT JOIN side h ON h.provider = k.provider AND h.game_id = k.game_id AND h.is_home
LEFT JOIN side a ON a.provider = k.provider AND a.game_id = k.game_id AND NOT a.is_home
"""


PRE_MATCH_ELO_SQL = _pre_match_elo_sql()
