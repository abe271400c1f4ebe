"""The game key shared between providers.

``yyyy-MM-dd Home-Away`` after team names are made canonical, or
``Home-Away`` when the date is unknown.  Club names contain hyphens, so the
key is only ever compared whole, never split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def game_key(date: Column, home_team: Column, away_team: Column) -> Column:
    teams = F.concat(home_team, F.lit("-"), away_team)
    return F.when(date.isNull(), teams).otherwise(
        F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), teams)
    )
