"""Interval lookups: the rating whose [from, to] interval covers a date.

A plain join on the entity plus a ``between`` condition compares every probe
of an entity with every interval of it, which grows quadratically with a
club's history.  Intervals are therefore exploded into the calendar months
they touch and joined on (entity, month) first; the inclusive range test then
runs only on the few intervals of the probe's month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_buckets(from_date: Column, to_date: Column) -> Column:
    """Array of first-of-month dates from ``from_date``'s month to ``to_date``'s month."""
    start = F.trunc(from_date, "month")
    end = F.trunc(to_date, "month")
    return F.when(
        end >= start, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def covering_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    probe_key: str,
    probe_date: str,
    interval_key: str,
    from_col: str = "from_date",
    to_col: str = "to_date",
) -> DataFrame:
    """Every (probe, interval) pair where the interval covers the probe's date (inclusive).

    Columns of ``intervals`` keep their names; the caller picks among several
    covering intervals.  Probes without a date or a covering interval are
    absent (use a left join back to keep them).
    """
    bucketed = intervals.withColumn("_month", F.explode(month_buckets(F.col(from_col), F.col(to_col))))
    keyed = probes.withColumn("_month", F.trunc(F.col(probe_date), "month"))
    cond = (
        (keyed[probe_key] == bucketed[interval_key])
        & (keyed["_month"] == bucketed["_month"])
        & (keyed[probe_date] >= bucketed[from_col])
        & (keyed[probe_date] <= bucketed[to_col])
    )
    return keyed.join(bucketed, cond, "inner").drop(keyed["_month"]).drop(bucketed["_month"])
