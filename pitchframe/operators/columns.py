"""Columns whose names come from the data.

Some tables carry their statistics as names and values, and new ones appear over
time.  The names are few and bounded, so they are collected first; each then becomes
one column expression over the row's arrays, without a pivot's shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_COLUMNS = 1000


def names_in(df: DataFrame, names: Column, most: int = MOST_COLUMNS) -> list[str]:
    """The distinct names in an array column, by their usual place in it.

    More than ``most`` names raise an error: such data are no columns.
    """
    found = (
        df.select(F.posexplode(names).alias("place", "name")).filter("name is not null and name != ''")
        .groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").limit(most + 1).collect()
    )
    if len(found) > most:
        raise ValueError(f"more than {most} different names, for example {found[-1]['name']!r}")
    return [r["name"] for r in found]


def value_at(values: Column, names: Column, name: str) -> Column:
    """The value beside the first ``name``; null if the row has none or only white space there."""
    value = F.get(values, (F.array_position(names, name) - 1).cast("int"))
    return F.when(value.rlike(r"\S"), value)
