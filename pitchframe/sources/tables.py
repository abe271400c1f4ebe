"""Landed tables: one Parquet dataset per table under a root folder.

Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
Callers name only the columns they need in later ``select`` calls; nothing
here materialises data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "league_catalog",
    "team_aliases",
    "match_results",
    "elo_intervals",
    "fixtures",
    "shot_records",
    "player_match_rows",
    "match_events",
    "match_heads",
    "html_pages",
    "rating_cells",
    "match_sheets",
    "report_links",
    "site_pages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one landed table."""
    return spark.read.parquet(table_path(root, name))


class Landing:
    """Lazy handles on the landed tables of one folder.

    ``Landing(spark, root).fixtures`` is ``spark.read.parquet(root/fixtures.parquet)``,
    read once per handle.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._reads: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            # One read per table and folder, so checks made on a dimension
            # (its row count before a broadcast) are made once per job.
            if name not in self._reads:
                self._reads[name] = read_table(self.spark, self.root, name)
            return self._reads[name]
        raise AttributeError(name)
