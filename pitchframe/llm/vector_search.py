"""Exact search for the vectors with the highest inner product.

Vectors are compared coarse to fine.  Each is summarised by the means and
deviations of its segments, first a few long segments, then more short ones.  Two
summaries bound the inner product from above: the means give their exact share,
the deviations at most their product.  A candidate whose bound is below the score
already reached by enough others is dropped; only the rest are compared in full.

Queries and candidates are dealt into blocks, and every pair of blocks is one
piece of work, so memory does not depend on the number of vectors.  Each block goes to
the tasks that need it, never through the driver.  A block pair returns its best
candidates for each query, and these are merged.

Vectors that are null, or hold null or non-finite components, take no part, nor
do rows without an id.  Rows that repeat an id count once.  Only vectors of equal
length are compared.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table, saved

#: Numbers of segments, coarse to fine.
LEVELS = (4, 16)


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled segment means, then segment deviations; their inner product bounds that of the vectors."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    sums = np.add.reduceat(vectors, cuts[:-1], axis=1)
    squares = np.add.reduceat(vectors * vectors, cuts[:-1], axis=1)
    means = sums / np.sqrt(np.diff(cuts))
    return np.hstack([means, np.sqrt(np.maximum(squares - means * means, 0))])


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """The ``k`` highest integer inner products for each query: query id, vector id, score."""
    own, other = queries.astype(float), vectors.astype(float)
    bounds = [(summaries(own, s), summaries(other, s)) for s in LEVELS]
    slack = 1e-9 * (np.linalg.norm(own, axis=1) * np.linalg.norm(other, axis=1).max(initial=0)) + 1e-6
    out = []
    for i, query in enumerate(query_ids):
        bound = bounds[0][1] @ bounds[0][0][i]
        bound[ids == query] = -np.inf
        few = min(2 * k, len(ids))
        first = np.argpartition(-bound, few - 1)[:few]
        first = first[ids[first] != query]
        reached = np.sort(vectors[first] @ queries[i])[::-1]
        enough = reached[k - 1] - slack[i] if len(reached) >= k else -np.inf
        left = np.flatnonzero((bound >= enough) & (ids != query))
        for own_part, other_part in bounds[1:]:
            left = left[other_part[left] @ own_part[i] >= enough]
        scores = vectors[left] @ queries[i]
        for j in np.lexsort((ids[left], -scores))[:k]:
            out.append((int(query), int(ids[left[j]]), int(scores[j])))
    return out


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows packed by hash of their id into about ``size`` for each block."""
    n = max(1, -(-vectors.count() // size))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        data = np.stack(rows["vector"].to_numpy())
        short = np.iinfo(np.int16)
        kind = "int16" if short.min <= data.min() and data.max() <= short.max else "int64"
        return pd.DataFrame([{
            name: rows[name].iloc[0], "width": data.shape[1], f"{name}_ids": rows["id"].to_numpy().tobytes(),
            f"{name}_kind": kind, f"{name}_data": data.astype(kind).tobytes(),
        }])

    dealt = vectors.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    schema = f"{name} int, width int, {name}_ids binary, {name}_kind string, {name}_data binary"
    return dealt.groupBy(name, F.size("vector")).applyInPandas(pack, schema), n


def top_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, block: int = 8192, query_block: int = 4096
) -> DataFrame:
    """The ``k`` best matches of each query among all other rows.

    ``vectors`` has ``id`` and ``vector``, an array of integers.
    """
    candidates, n = _blocks(vectors, block, "c")
    queries, m = _blocks(vectors.where(is_query), query_block, "q")
    key = ["q", "c", "width"]
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(blocks: DataFrame, other: str, count: int) -> DataFrame:
        return blocks.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).repartition(tasks, *key)

    # Spark takes the repeated blocks for small and would send them all through the driver; a merge join doesn't.
    pairs = dealt(candidates, "q", m).join(dealt(queries, "c", n).hint("merge"), key)

    def read(data: bytes, kind: str, width: int) -> np.ndarray:
        return np.frombuffer(data, kind).reshape(-1, width).astype(np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for p in b.itertuples(index=False):
                found = best_in_block(
                    read(p.q_data, p.q_kind, p.width), np.frombuffer(p.q_ids, np.int64),
                    read(p.c_data, p.c_kind, p.width), np.frombuffer(p.c_ids, np.int64), k,
                )
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product, in steps of 1/256."""
    rows = read_table(spark, root, "embeddings").where("vec_id is not null and size(embedding) > 0")
    finite = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = finite.select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    return top_vectors(saved(whole), F.col("id") % 50 == 0)
