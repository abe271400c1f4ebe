"""Cut a table into shards that each cover a small region of several columns.

Every column is quantised into levels that hold about equally many rows.  The
levels of a row are the coordinates of a cell, and a Hilbert curve visits all
cells so that neighbours on the curve are neighbours in space.  Rows are sorted
along the curve and cut into runs of equal length: a shard then spans a narrow
range of every column, and readers that filter on any of them can skip files by
their minimum and maximum.

Null values take the lowest level.  A value shared by many rows is spread by a
hash of the key, so no task sorts a hot value alone.  Shard sizes differ by at
most one row; a table with fewer rows than shards leaves some shards empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.llm.common import positioned, read_table


def _as_number(df: DataFrame, name: str) -> Column:
    """An order-preserving number; texts count by their first six bytes."""
    if isinstance(df.schema[name].dataType, T.StringType):
        first = F.substring(F.rpad(F.hex(F.col(name).cast("binary")), 12, "0"), 1, 12)
        return F.conv(first, 16, 10).cast("double")
    return F.col(name).cast("double")


def levels(df: DataFrame, columns: Sequence[str], bits: int) -> list[Column]:
    """Each column as an integer level from 0 to ``2**bits - 1``, by quantiles over all rows."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.agg(
        *[F.percentile_approx(_as_number(df, c), shares, 2000).alias(f"cut{i}") for i, c in enumerate(columns)]
    ).first()

    def level(name: str, at: list[float] | None) -> Column:
        if not at:
            return F.lit(0)
        value = _as_number(df, name)
        limits = F.array(*[F.lit(float(x)) for x in sorted(set(at))])
        return F.coalesce(F.size(F.filter(limits, lambda x: x < value)), F.lit(0))

    return [level(c, cuts[i]) for i, c in enumerate(columns)]


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell, following Skilling's transform of its coordinates."""
    dims = len(coordinates)
    steps = F.array(*[
        F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(dims)
    ])

    def turn(x: Column, step: Column) -> Column:
        low, first, own = step["q"] - 1, x[0], x[step["i"]]
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        hit = own.bitwiseAND(step["q"]) != 0
        new_first = F.when(hit, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))
        new_own = F.when(hit, own).otherwise(own.bitwiseXOR(swap))
        return F.transform(
            x, lambda v, j: F.when(j == 0, new_first).when(j == step["i"], new_own).otherwise(v)
        )

    turned = F.aggregate(steps, F.array(*coordinates), turn) if bits > 1 else F.array(*coordinates)

    def gray(x: Column) -> Column:
        out = [x[0]]
        for i in range(1, dims):
            out.append(out[-1].bitwiseXOR(x[i]))
        last, flip = out[-1], F.lit(0)
        for b in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(last.bitwiseAND(1 << b) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        return F.struct(F.array(*out).alias("x"), flip.alias("flip"))

    coded = F.transform(F.array(turned), gray)[0]
    index = F.lit(0).cast("long")

    def woven(cell: Column) -> Column:
        out = index
        for b in range(bits - 1, -1, -1):
            for i in range(dims):
                bit = F.shiftright(cell["x"][i].bitwiseXOR(cell["flip"]), b).bitwiseAND(1)
                out = out + bit.cast("long") * (1 << (b * dims + dims - 1 - i))
        return out

    return F.transform(F.array(coded), woven)[0]


def hilbert_shards(
    rows: DataFrame, columns: Sequence[str], key: str, shards: int, bits: int = 5
) -> DataFrame:
    """Add ``curve``, ``shard`` (from 0) and ``slot``, the row's place in its shard.

    Pass only the columns worth moving: every one is sorted with the row.
    """
    plain = [c for c in rows.columns if rows.schema[c].dataType.typeName() not in ("map", "variant")]
    placed = positioned(
        rows.withColumn("curve", hilbert_index(levels(rows, columns, bits), bits)),
        ["curve", F.xxhash64(key), *plain],
        "slot",
    )
    total = F.lit(max(placed.count(), 1))
    shard = F.floor(F.col("slot") * shards / total.cast("decimal(38,0)")).cast("int")
    first = F.ceil(F.col("shard").cast("decimal(20,0)") * total / F.lit(shards)).cast("long")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("slot") - first)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its rows in curve order."""
    n = sharded.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sharded.repartition(int(n), "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document by source, language, length and key, with its size and text checksum."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return hilbert_shards(docs, ["source", "lang", "size", "doc_id"], "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
