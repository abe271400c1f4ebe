"""Mix sources in given proportions, hitting each source's budget of words.

Every source gets a weight.  Its target is a share of the whole mix by weight,
but at most ``max_repeats`` times its own size; what capped sources can't take is
shared among the others by weight.

A source is first repeated whole as often as its target allows.  The rest of the
target is filled with a part of its documents: documents are counted by exact
length, each length gives the same share of its documents, and a bounded
knapsack over the counts that remain picks lengths whose sum closes the gap.
Which documents of a length are taken is decided by a seeded hash, so runs agree.

The knapsack sees one row for each distinct length, never the documents.  A null
or empty text has no words and is not taken; repeated rows count as documents of
their own; a null source is a source of its own; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitchframe.llm.common import WORD, read_table, saved

def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Share ``total`` by weight, no source above ``max_repeats`` times its size."""
    caps = [max_repeats * s for s in sizes]
    order = sorted(range(len(sizes)), key=lambda i: caps[i] / weights[i])
    targets, left, weight = [0.0] * len(sizes), float(total), float(sum(weights))
    for i in order:
        targets[i] = min(caps[i], left * weights[i] / weight) if weight > 0 else 0.0
        left, weight = left - targets[i], weight - weights[i]
    return targets


def closest_subset(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many of each length to take so that their sum comes closest to ``budget`` from below.

    Reachable sums are the bits of one integer; each length enters in powers of
    two, so its count costs only its logarithm.
    """
    reach, steps = 1, []
    full = (1 << (budget + 1)) - 1
    for i, (length, count) in enumerate(zip(lengths, counts)):
        count, size = min(count, budget // length if length else 0), 1
        while count > 0:
            take = min(size, count)
            steps.append((i, take, reach))
            reach |= (reach << (take * length)) & full
            count, size = count - take, size * 2
        if reach >> budget:
            break
    taken, at = [0] * len(lengths), reach.bit_length() - 1
    for i, take, before in reversed(steps):
        if not (before >> at) & 1:
            taken[i] += take
            at -= take * lengths[i]
    return taken


def plan_lengths(lengths: Sequence[int], counts: Sequence[int], budget: int, knapsack: int = 1 << 16) -> list[int]:
    """How many documents of each length to take for a budget of words.

    Each length gives its share, rounded down.  The gap is closed from the longest
    length down until it fits ``knapsack`` words, and then by ``closest_subset``.
    """
    total = sum(a * b for a, b in zip(lengths, counts))
    if total <= 0 or budget <= 0:
        return [0] * len(lengths)
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    gap = budget - sum(a * b for a, b in zip(lengths, taken))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if gap <= knapsack:
            break
        more = min(counts[i] - taken[i], (gap - knapsack // 2) // lengths[i] if lengths[i] else 0)
        taken[i], gap = taken[i] + max(more, 0), gap - max(more, 0) * lengths[i]
    near = sorted((i for i in order if counts[i] > taken[i] and 0 < lengths[i] <= gap), key=lambda i: lengths[i])
    extra = closest_subset([lengths[i] for i in near], [counts[i] - taken[i] for i in near], min(gap, 2 * knapsack))
    for i, n in zip(near, extra):
        taken[i] += n
    return taken


def source_targets(
    measured: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, max_repeats: float = 2
) -> DataFrame:
    """One row for each source: its ``source_size`` and its ``target`` in words.

    Sources are taken in code point order, null last, and get ``weights`` in turn.
    The whole mix has ``total_share`` times the words of all sources.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows = sorted(((r["source"], r["n"]) for r in sizes), key=lambda r: (r[0] is None, r[0] or ""))
    own = [float(weights[i % len(weights)]) for i in range(len(rows))]
    targets = share_targets([n for _, n in rows], own, total_share * sum(n for _, n in rows), max_repeats)
    schema = T.StructType([
        T.StructField("source", measured.schema["source"].dataType),
        T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()),
    ])
    return measured.sparkSession.createDataFrame([(s, n, float(t)) for (s, n), t in zip(rows, targets)], schema)


def _plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole repeats, and how many more documents of each length, for one source."""
    total, target = int(lengths["source_size"].iloc[0]), int(lengths["target"].iloc[0])
    repeats = target // total if total else 0
    extra = plan_lengths(lengths["size"].tolist(), lengths["n"].tolist(), target - repeats * total)
    return pd.DataFrame({"source": lengths["source"], "size": lengths["size"], "repeats": repeats, "extra": extra})


def plan_mix(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and length: whole repeats, and the draw up to which one more copy is taken.

    ``measured`` has ``source``, ``size`` and ``draw``, a seeded hash of each document.
    """
    source, same = measured.schema["source"].dataType.simpleString(), ["source", "size"]
    parts = measured.withColumn("part", F.shiftright("draw", 54))
    cells = parts.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    wanted = (
        lengths.alias("l")
        .join(F.broadcast(targets).alias("t"), F.col("l.source").eqNullSafe(F.col("t.source")))
        .select("l.*", "source_size", "target")
        .groupBy("source")
        .applyInPandas(_plan_source, f"source {source}, size long, repeats int, extra long")
    )
    wanted = saved(wanted)

    def on(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        match = F.lit(True)
        for k in keys:
            match = match & a[k].eqNullSafe(b[k])
        return a.join(b, match).select(a["*"], *[b[c] for c in b.columns if c not in keys])

    before = F.sum("n").over(W.partitionBy(*same).orderBy("part")) - F.col("n")
    edges = on(cells.withColumn("before", before), wanted.where("extra > 0").select(*same, "extra"), same)
    edges = edges.where("before < extra and extra <= before + n").select(*same, "part", (F.col("extra") - F.col("before")).alias("nth"))
    place = F.row_number().over(W.partitionBy(*same, "part").orderBy("draw"))
    last = on(parts, edges, [*same, "part"]).withColumn("place", place).where("place = nth").select(*same, "draw")
    return wanted.alias("w").join(
        last.alias("d"), F.col("w.source").eqNullSafe(F.col("d.source")) & (F.col("w.size") == F.col("d.size")), "left"
    ).select("w.source", "w.size", "w.repeats", F.col("d.draw").alias("up_to"))


def measure(docs: DataFrame, seed: int = 5) -> DataFrame:
    """Add ``size`` in words and ``draw``, a seeded hash of the document."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "draw": F.xxhash64("doc_id", "text", F.lit(seed)),
    })


def with_copies(measured: DataFrame, targets: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, and its source's size and target."""
    m, t, p = measured.alias("m"), F.broadcast(targets).alias("t"), plan.alias("p")
    more = F.coalesce((F.col("m.draw") <= F.col("p.up_to")).cast("int"), F.lit(0))
    return (
        m.join(t, F.col("m.source").eqNullSafe(F.col("t.source")))
        .join(p, F.col("m.source").eqNullSafe(F.col("p.source")) & (F.col("m.size") == F.col("p.size")))
        .select("m.*", "t.source_size", "t.target", (F.col("p.repeats") + more).alias("copies"))
    )


def mix_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    slim = saved(measure(docs).select("source", "size", "draw"))
    targets = source_targets(slim, **shares)
    held = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text", "source")
    mixed = with_copies(measure(held).drop("text"), targets, plan_mix(slim, targets))
    copies = mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return copies.select("doc.*")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at 150% of their size."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    slim = saved(measure(docs).drop("text"))
    targets = source_targets(slim)
    return with_copies(slim, targets, plan_mix(slim, targets)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
