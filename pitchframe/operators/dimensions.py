"""Small dimensions and the lookups that use them.

The league catalog and the alias list are fixed dimensions of a few hundred
rows.  They are broadcast only after a row-count check proves the bound; a
larger table falls back to an ordinary shuffled join, which adaptive
execution may still turn into a broadcast from runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.seasons import season_style

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000

# Verdicts of row-count checks, per DataFrame object (kept alive with its
# verdict); only the most recent ones are kept, so a long session does not
# hold on to every table it ever checked.
_CHECKED: dict[int, tuple[DataFrame, int, bool]] = {}
_CHECKED_KEEP = 256


def has_at_most(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    One small job that stops reading after ``max_rows + 1`` rows, run once per
    DataFrame object: a job that looks the same dimension up several times
    pays for one check.  The verdict belongs to the object, so re-read a table
    to check it again.
    """
    hit = _CHECKED.get(id(df))
    if hit is not None and hit[0] is df and hit[1] == max_rows:
        return hit[2]
    ok = df.limit(max_rows + 1).count() <= max_rows
    _CHECKED[id(df)] = (df, max_rows, ok)
    while len(_CHECKED) > _CHECKED_KEEP:
        del _CHECKED[next(iter(_CHECKED))]
    return ok


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, source: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``source`` is a table that ``df`` has at most as many rows as (``df`` is
    a filter, projection or grouping of it); checking the source needs only a
    scan, no shuffle.  A larger table falls back to an ordinary shuffled join.
    """
    if has_at_most(source if source is not None else df, max_rows):
        return F.broadcast(df)
    return df


def league_dimension(league_catalog: DataFrame) -> DataFrame:
    """One row per (league, provider, source_id) with its season calendar and style.

    Repeated catalog rows (a user overlay listing a league again) merge: each
    calendar field takes the non-null value, the greatest if they differ.
    """
    merged = (
        league_catalog.filter(F.col("league").isNotNull())
        .groupBy("league", "provider", "source_id")
        .agg(
            F.max("season_start").alias("season_start"),
            F.max("season_end").alias("season_end"),
            F.max("season_code").alias("season_code"),
        )
    )
    return merged.withColumn(
        "style", season_style(F.col("season_code"), F.col("season_start"), F.col("season_end"))
    )


def league_lookup(league_catalog: DataFrame) -> DataFrame:
    """(provider, source_id) -> league and style, one row per provider id.

    Used for left joins, so a provider id listed under two leagues must not
    multiply rows: the greatest league name wins.
    """
    dim = league_dimension(league_catalog)
    picked = dim.groupBy("provider", "source_id").agg(
        F.max(F.struct("league", "style", "season_end")).alias("_w")
    )
    return bounded_broadcast(
        picked.select(
            "provider",
            "source_id",
            F.col("_w.league").alias("league"),
            F.col("_w.style").alias("style"),
            F.col("_w.season_end").alias("season_end"),
        ),
        source=league_catalog,
    )


def league_calendar(league_catalog: DataFrame) -> DataFrame:
    """league -> style and season_end, one row per league."""
    dim = league_dimension(league_catalog)
    picked = dim.groupBy("league").agg(
        F.max("style").alias("style"), F.max("season_end").alias("season_end")
    )
    return bounded_broadcast(picked, source=league_catalog)


def alias_map(team_aliases: DataFrame) -> DataFrame:
    """alias -> canonical team, exactly one row per alias.

    An alias listed under several teams goes to the entry with the greatest
    list position, then the greatest team name in byte order.  Self-aliases
    stay.  Matching downstream is exact: case, accents and hyphen kinds differ.
    """
    return (
        team_aliases.filter(F.col("alias").isNotNull() & F.col("team").isNotNull())
        .groupBy("alias")
        .agg(F.max(F.struct("list_pos", "team")).alias("_w"))
        .select("alias", F.col("_w.team").alias("team"))
    )


def canonical_teams(df: DataFrame, aliases: DataFrame, *cols: str) -> DataFrame:
    """Replace each named team column by its canonical name; unknown names stay.

    One broadcast left join per column against the alias map, which has one
    row per alias, so the row count never changes.
    """
    lookup = bounded_broadcast(alias_map(aliases), source=aliases)
    out = df
    for c in cols:
        tmp = f"_canon_{c}"
        out = (
            out.join(lookup.select(F.col("alias").alias(tmp + "_a"), F.col("team").alias(tmp)),
                     out[c] == F.col(tmp + "_a"), "left")
            .withColumn(c, F.coalesce(F.col(tmp), F.col(c)))
            .drop(tmp, tmp + "_a")
        )
    return out
