"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitchframe.session import checkpoint_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Later steps read those files instead of repeating the work, also after an
    executor is lost.  Spark removes them when nothing refers to them any more.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame, rows_like: str | Column | None = None) -> DataFrame:
    """Deal rows evenly over the shuffle partitions when a scan yields few tasks."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n) if rows_like is None else df.repartition(n, rows_like)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def positioned(rows: DataFrame, order: list[str | Column], into: str) -> DataFrame:
    """Number the rows from 0 in the given order, without gaps, in a column ``into``.

    Rows are range-partitioned and sorted, so no task sees more than its range;
    one small row for each partition carries the counts that come before it.
    Rows equal in every ordering column may take each other's number.
    """
    local, part = f"__{into}_local", f"__{into}_part"
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = saved(
        rows.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(local, F.monotonically_increasing_id())
    )
    # The id holds the partition above its lowest 33 bits and the row's place in it below.
    placed = placed.withColumn(part, F.shiftright(local, 33))
    counts = placed.groupBy(part).agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.orderBy(part).rowsBetween(W.unboundedPreceding, -1))
    starts = counts.select(part, F.coalesce(before, F.lit(0)).alias(into))
    return (
        placed.join(F.broadcast(starts), part)
        .withColumn(into, F.col(into) + F.col(local).bitwiseAND((1 << 33) - 1))
        .drop(part, local)
    )
