"""Keep a stored table equal to "the newest version of each unit seen so far".

Each micro-batch brings rows tagged with a version (for example a poll time).
A unit (a game, or a provider's game) is replaced when the batch holds a newer
version than the stored one; rows of the same version are added to it, so a
version may be split over files and batches.  Late, older and replayed batches
change nothing.  Only the partitions that contain replaced units are
rebuilt: their merged content is first materialised with a reliable
``checkpoint()`` in the shared checkpoint folder (cutting the lineage back to
the files about to be overwritten) and then written with dynamic partition
overwrite, so all other partitions stay untouched.  The write is rebalanced
by the partition columns, which adaptive execution splits when one partition
value (a hot league season) holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchframe.operators.dimensions import bounded_broadcast
from pitchframe.session import checkpoint_dir

#: Replaced units of a batch, each a key and a version, that are sent to every task.
MAX_UNITS = 500_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, or an empty frame of its schema before the first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def upsert_newest_versions(
    batch: DataFrame,
    table_path: str,
    schema: StructType,
    unit_keys: Sequence[str],
    version: Sequence[str],
    row_keys: Sequence[str],
    partition_cols: Sequence[str],
) -> None:
    """Merge one batch into the stored table.

    ``version`` columns order the versions of a unit (compared as a struct);
    the newest version's rows replace all stored rows of the unit.  Rows with
    equal ``row_keys`` inside one version count once (the greatest row wins).
    A row whose unit moves to another partition leaves the one it was in.
    Readers skip rows without keys, which only keep emptied partitions in place.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    columns = [f.name for f in schema.fields]
    batch = batch.select(*columns)
    vkey = F.struct(*[F.col(c) for c in version])

    def newest(df: DataFrame) -> DataFrame:
        return df.groupBy(*unit_keys).agg(F.max(vkey).alias("_v"))

    stored = read_stored(spark, table_path, schema).where(F.col(row_keys[0]).isNotNull())
    batch_best = newest(batch)
    stored_best = newest(stored.join(batch_best.select(*unit_keys), list(unit_keys), "left_semi")).withColumnRenamed(
        "_v", "_sv"
    )
    advanced = (
        batch_best.join(stored_best, list(unit_keys), "left")
        .filter(F.col("_sv").isNull() | (F.col("_v") >= F.col("_sv")))
        .select(*unit_keys, "_v")
    ).checkpoint()
    if advanced.isEmpty():
        return
    # The units are few beside their rows; sent to every task, they let only the newest rows move.
    chosen = bounded_broadcast(advanced, MAX_UNITS)
    # A version can arrive in several batches, so its stored rows count along with the new ones.
    newest_rows = batch.unionByName(stored).withColumn("_v", vkey).join(chosen, [*unit_keys, "_v"], "left_semi").drop("_v")
    # Rows are dealt out first: the greatest one is found by sorting, which would otherwise be done before and after.
    fresh = newest_rows.repartition(*row_keys).groupBy(*row_keys).agg(
        F.max(F.struct(*[F.col(c) for c in columns if c not in row_keys])).alias("_r")
    ).select(*row_keys, "_r.*").select(*columns)

    def write(rows: DataFrame) -> None:
        (
            rows.hint("rebalance", *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(table_path)
        )

    if not path_exists(spark, table_path):
        # Nothing is read back or emptied, so the rows need no copy of their own.
        write(fresh)
        return

    def same_partition(a: DataFrame, b: DataFrame) -> list[Column]:
        return [a[c].eqNullSafe(b[c]) for c in partition_cols]

    # A unit can move to another partition; the one it leaves is rebuilt too.
    left = stored.join(advanced.select(*unit_keys), list(unit_keys), "left_semi")
    touched = newest_rows.select(*partition_cols).union(left.select(*partition_cols)).distinct().checkpoint()
    keep = stored.join(touched, same_partition(stored, touched), "left_semi").join(
        advanced.select(*unit_keys), list(unit_keys), "left_anti"
    )
    merged = keep.unionByName(fresh).checkpoint()
    # Overwriting leaves a partition alone that gets no row, so an emptied one gets a row without keys.
    emptied = touched.join(merged, same_partition(touched, merged), "left_anti").select(
        *[F.col(f.name) if f.name in partition_cols else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )
    write(merged.unionByName(emptied))


def run_available_now(
    stream: DataFrame,
    handler,
    checkpoint_location: str,
    query_name: str | None = None,
) -> None:
    """Process everything landed so far in micro-batches, then stop.

    The stream's checkpoint records which files were processed, so a rerun
    with the same ``checkpoint_location`` picks up only newly landed files.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_location)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bucket_of(col: Column, buckets: int) -> Column:
    """Stable bucket number of a key, used as a partition column."""
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")
