"""Store token ids as wavelet matrices: compressed files that answer queries.

A wavelet matrix keeps a sequence of ids as bit planes, from the highest bit to
the lowest.  After each plane the ids are regrouped, those with a 0 bit first.
With counts of ones at regular places, a reader can get the id at any position,
count an id up to a position, and find its n-th occurrence, each in one step for
each plane and without decoding the rest.

``write_token_shards`` encodes every document and writes the ids in ascending
``doc_id`` order.  A shard is one row of a Parquet table and closes once it has
``shard_tokens`` ids, so a task's memory is bounded by that and its longest
document.  A null text counts as empty and still gets its end id; documents with
the same key are all stored, next to each other; null keys come first; other
columns are not stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table
from pitchframe.llm.tokens import in_chunks, tokenizer_file, word_encoder
from pitchframe.session import checkpoint_dir

#: Bits between stored counts of ones.
BLOCK = 512

SHARD = "shard long, n long, width int, planes binary, doc_ids array<long>, lengths array<long>"


class WaveletMatrix:
    """A sequence of ids with access, counting and lookup of occurrences."""

    def __init__(self, planes: np.ndarray, n: int):
        """``planes`` has one row of packed bits for each bit of an id, highest first."""
        self.planes, self.n, self.width = planes, n, len(planes)
        padded = np.zeros((self.width, -(-max(n, 1) // BLOCK) * BLOCK // 8), np.uint8)
        padded[:, : planes.shape[1]] = planes
        ones = np.bitwise_count(padded).reshape(self.width, -1, BLOCK // 8).sum(2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((self.width, 1), np.int64), np.cumsum(ones, 1)], 1)
        self.zeros = n - self.before[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        return cls(pack_planes(ids, width), len(ids))

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before ``end``."""
        block = end // BLOCK
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : -(-end // 8)], count=end - block * BLOCK)
        return int(self.before[level, block] + bits.sum())

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(self.width):
            bit = (self.planes[level, position // 8] >> (7 - position % 8)) & 1
            ones = self._ones(level, position)
            position = int(self.zeros[level]) + ones if bit else position - ones
            value = value << 1 | int(bit)
        return value

    def rank(self, value: int, end: int) -> int:
        """How often an id occurs before ``end``."""
        start = 0
        for level in range(self.width):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> (self.width - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return end - start

    def select(self, value: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of an id, from 0; -1 if there are fewer."""
        if nth >= self.rank(value, self.n):
            return -1
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.rank(value, middle + 1) <= nth else (low, middle)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the regrouping from the lowest plane up."""
        ids = np.zeros(self.n, np.uint16 if self.width <= 16 else np.uint32)
        for level in range(self.width - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            back, zeros = np.empty_like(ids), int(self.zeros[level])
            back[~bits] = ids[:zeros]
            back[bits] = ids[zeros:] | (1 << (self.width - 1 - level))
            ids = back
        return ids.astype(np.uint32)


def pack_planes(ids: np.ndarray, width: int) -> np.ndarray:
    """The packed bit planes of a wavelet matrix."""
    ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
    planes = np.empty((width, -(-len(ids) // 8)), np.uint8)
    for level in range(width):
        bits = (ids & ids.dtype.type(1 << (width - 1 - level))) != 0
        planes[level] = np.packbits(bits)
        ids = np.concatenate([ids[~bits], ids[bits]])
    return planes


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, width: int = 16, shard_tokens: int = 2_000_000
) -> None:
    """Encode all texts, append ``end_id`` to each, and write the ids to ``path`` in ``doc_id`` order."""

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, keys, ids, lengths, have, made = word_encoder(tokenizer_json, most_words=1_200_000), [], [], [], 0, 0
        part = None

        def close() -> pd.DataFrame:
            every, sizes = np.concatenate(ids), np.concatenate(lengths)
            return pd.DataFrame([{
                "shard": (part << 32) + made, "n": len(every), "width": width,
                "planes": pack_planes(every, width).tobytes(), "doc_ids": np.concatenate(keys), "lengths": sizes,
            }])

        for b in batches:
            part = int(b["part"].iloc[0]) if len(b) else part
            texts = b["text"].tolist()
            for cut in in_chunks(texts, 4_000_000):
                plain, sizes = encoder.encode(texts[cut])
                keys.append(b["doc_id"].iloc[cut].to_numpy(object))
                ids.append(np.insert(plain, np.cumsum(sizes), end_id))
                lengths.append(sizes + 1)
                have += len(ids[-1])
                if have >= shard_tokens:
                    yield close()
                    keys, ids, lengths, have, made = [], [], [], 0, made + 1
        if ids:
            yield close()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(n, "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id().cast("long"))
    )
    ordered.mapInPandas(shards, SHARD).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from the shards: ``doc_id``, ``start`` over all shards, ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    part = F.shiftright("shard", 32)
    sizes = shards.select("shard", "n", part.alias("part"))
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("all")).withColumn("before", F.coalesce(F.sum("all").over(earlier), F.lit(0)))
    inside = W.partitionBy("part").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        sizes.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(F.broadcast(parts), "part")
        .select("shard", (F.col("before") + F.col("inside")).alias("offset"))
    )

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for s in b.itertuples(index=False):
                planes = np.frombuffer(s.planes, np.uint8).reshape(s.width, -1)
                data = WaveletMatrix(planes, s.n).decode().astype("<u4").tobytes()
                ends = np.cumsum(s.lengths)
                starts = ends - s.lengths
                yield pd.DataFrame({
                    "shard": s.shard, "doc_id": s.doc_ids, "start": starts, "n_tokens": s.lengths,
                    "ids": [data[4 * a : 4 * e] for a, e in zip(starts, ends)],
                })

    decoded = shards.mapInPandas(documents, "shard long, doc_id long, start long, n_tokens long, ids binary")
    slim = decoded
    return slim.join(F.broadcast(offsets), "shard").withColumn("start", F.col("start") + F.col("offset")).drop("shard", "offset")


def token_files_job(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write all documents' token ids, read them back, and give each document's place and checksum."""
    path = f"{checkpoint_dir(spark)}/token-shards-{uuid.uuid4().hex}"
    write_token_shards(read_table(spark, root, "documents"), path, tokenizer_file(tokenizer), end_id=1)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
