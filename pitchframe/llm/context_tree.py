"""Score documents by context-tree weighting, a language model over bytes.

A byte is coded as eight binary decisions.  For each decision the tree looks at
the bytes before it: none, the last one, the last two, up to ``DEPTH``.  Every
such context keeps how often the decision was 0 or 1, which gives a
Krichevsky-Trofimov estimate.  The weighting mixes the estimates of all depths by
how well each described the corpus, so that long contexts count where they help.
The result is a probability for each text, in other words its code length.

Spark counts all byte sequences of the training texts and adds them up to
contexts, from the longest to the shortest.  On the way back each context passes
its mixture on to the longer ones, so that every sequence ends up with one
probability.  All contexts count, however rare; one that the corpus does not have
leaves the decision to the next shorter context.  The workers look up the most
frequent ``MOST_SEQUENCES`` sequences; the others are joined.

Beside it stands a plain unigram score with add-one smoothing.  Frequent words are
looked up on the workers too, and the others joined.  Words are
told apart by a 64-bit hash.

A null text counts as empty and consists of its end alone.  Repeated rows are
scored and counted each for itself; a document with a null key belongs to the
training part.  Without any training text all bytes are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table, saved
from pitchframe.llm.tokens import in_chunks

#: Bytes of context.
DEPTH = 4
#: Stands before and after every text; no UTF-8 text has this byte.
EDGE = 255
MOST_SEQUENCES = 1 << 21
MOST_WORDS = 1 << 20
#: Hash that Spark's ``xxhash64`` uses.
SEED = 42


def byte_sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and the end of each text, the byte with its context as one number; and the counts by text."""
    data = [(t or "").encode().lower() for t in texts]
    sizes = np.array([len(d) + 1 for d in data])
    edge = bytes([EDGE]) * DEPTH
    # The edge that ends a text is the first byte of context for the next; the others are dropped.
    flat = np.frombuffer(edge + edge.join(data) + edge[:1], np.uint8)
    grams = np.zeros(len(flat) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        grams = (grams << np.uint64(8)) | flat[i : len(flat) - DEPTH + i]
    used = np.ones(len(grams), bool)
    ends = np.cumsum(sizes + DEPTH - 1) - DEPTH + 1
    for i in range(DEPTH - 1):
        used[ends[:-1] + i] = False
    return grams[used], sizes


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words)).view(np.int64)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is, and whether it is there at all."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def count_corpus(docs: DataFrame) -> DataFrame:
    """Counts over all texts: ``kind`` 0 for byte sequences, 1 for words, 2 for texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = b["text"].tolist()
            for cut in in_chunks(texts, 1_000_000):
                grams, n = np.unique(byte_sequences(texts[cut])[0], return_counts=True)
                yield pd.DataFrame({"kind": 0, "key": grams.astype(np.int64), "n": n})
                words: dict[bytes, int] = {}
                for t in texts[cut]:
                    for w in (t or "").encode().lower().split():
                        words[w] = words.get(w, 0) + 1
                yield pd.DataFrame({"kind": 1, "key": word_hashes(list(words)), "n": list(words.values())})
                yield pd.DataFrame({"kind": [2], "key": [0], "n": [len(texts[cut])]})

    rows = docs.select("text").mapInPandas(run, "kind int, key long, n long")
    return rows.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def log_gamma(x: Column) -> Column:
    """Stirling's series after moving the argument up by eight."""
    shift = x
    for i in range(1, 8):
        shift = shift * (x + i)
    y = x + 8
    return (y - 0.5) * F.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(shift)


def log_chances(grams: DataFrame) -> DataFrame:
    """Log probability of each sequence's last byte after the others, mixed over all depths.

    ``grams`` has each ``key`` once, with its count ``n`` in the corpus, which may
    be 0.  Returns ``key`` and ``log10``.

    A node is a context with the bits already known of the next byte.  It has at
    most 256 nodes of the next depth below it, so no join or sum meets a large key.
    """
    zeros, ones = F.col("zeros"), F.col("ones")
    own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)
    decisions = grams.selectExpr("key", "n", "explode(sequence(0, 7)) as bit").selectExpr(
        "shiftleft(shiftright(key, 8), 8) | shiftleft(1, bit) | shiftright(key & 255, 8 - bit) as node",
        "shiftright(key, 7 - bit) & 1 as one", "n",
    )
    deepest = decisions.groupBy("node").agg(
        F.sum(F.col("n") * (1 - F.col("one"))).alias("zeros"), F.sum(F.col("n") * F.col("one")).alias("ones")
    )
    levels = [saved(deepest.withColumn("weighted", own).withColumn("stop", F.lit(1.0)))]

    def above(depth: int) -> Column:
        return F.col("node").bitwiseAND(F.lit((1 << (8 * depth)) - 1))

    for depth in range(DEPTH, 0, -1):
        level = levels[-1].groupBy(above(depth).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("deeper")
        ).withColumn("own", own)
        either = F.greatest("own", "deeper") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("deeper"))))
        level = level.withColumn("weighted", either - np.log(2))
        levels.append(saved(level.select(
            "node", "zeros", "ones", "weighted", F.exp(F.col("own") - np.log(2) - F.col("weighted")).alias("stop")
        )))

    # What the shorter contexts give to a 1, the weight they leave, and the estimate of the longest one seen.
    given, left, last = F.lit(0.0), F.lit(1.0), F.lit(0.5)
    nodes = levels.pop()
    for depth in range(DEPTH + 1):
        if depth:
            shorter = nodes.withColumnRenamed("node", "above")
            nodes = levels.pop().withColumn("above", above(depth)).join(shorter, "above")
            given, left, last = F.col("given"), F.col("left"), F.col("last")
        seen, one = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1)
        nodes = nodes.select(
            "node",
            F.when(seen, given + left * F.col("stop") * one).otherwise(given).alias("given"),
            F.when(seen, left * (1 - F.col("stop"))).otherwise(left).alias("left"),
            F.when(seen, one).otherwise(last).alias("last"),
        )
    chance = F.struct(F.col("node").bitwiseAND(F.lit(255)), F.col("given") + F.col("left") * F.col("last"))
    contexts = nodes.groupBy(F.shiftright("node", 8).alias("context")).agg(
        F.map_from_entries(F.collect_list(chance)).alias("chances")
    )
    total = F.lit(0.0)
    for bit in range(8):
        known = F.shiftright(F.col("key").bitwiseAND(F.lit(255)), 8 - bit).bitwiseOR(F.lit(1 << bit))
        p = F.col("chances")[known]
        total = total + F.log10(F.when(F.shiftright("key", 7 - bit).bitwiseAND(F.lit(1)) == 1, p).otherwise(1 - p))
    return grams.withColumn("context", F.shiftright("key", 8)).join(contexts, "context").select("key", total.alias("log10"))


def least_uses(grams: DataFrame, most: int) -> int:
    """A number of uses that at most ``most`` sequences reach."""
    sizes = grams.groupBy(F.floor(F.log2("uses")).alias("power")).agg(F.count("*").alias("n")).orderBy(F.desc("power"))
    kept = 0
    for r in sizes.collect():
        kept += r["n"]
        if kept > most:
            return 2 << r["power"]
    return 0


def score_documents(
    docs: DataFrame, counts: DataFrame, most_words: int = MOST_WORDS, most_sequences: int = MOST_SEQUENCES
) -> DataFrame:
    """Both scores of every document, from the counts of a training corpus.

    The corpus has all documents that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score`` (log10 probabilities) and ``bits_per_byte``.
    """
    spark = docs.sparkSession
    words = counts.where("kind > 0")
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    frequent = words.where(F.col("n") >= total / most_words).where("kind = 1").orderBy("key").toArrow()
    ends = words.where("kind = 2").agg(F.sum("n")).first()[0] or 0
    trained = counts.where("kind = 0").select("key", "n", F.col("n").alias("uses"))
    new = count_corpus(docs.where("held_out")).where("kind = 0").select("key", F.lit(0).alias("n"), F.col("n").alias("uses"))
    grams = saved(trained.unionByName(new).groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))
    least_used = least_uses(grams, most_sequences)
    logs = saved(log_chances(grams.select("key", "n")).join(grams.select("key", "uses"), "key"))
    common = logs.where(F.col("uses") >= least_used).select("key", "log10").orderBy("key").toArrow()
    model = spark.sparkContext.broadcast((
        common["key"].to_numpy().astype(np.uint64), common["log10"].to_numpy(),
        frequent["key"].to_numpy(), frequent["n"].to_numpy(),
    ))
    least = float(np.log10(total + distinct + 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences, sequence_logs, known, known_n = model.value
        row = TaskContext.get().partitionId() << 40
        for b in batches:
            texts = b["text"].tolist()
            for cut in in_chunks(texts, 500_000):
                part = b.iloc[cut]
                grams, sizes = byte_sequences(texts[cut])
                owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                # Each sequence of each text once, with how often it has it.
                pairs, times = np.unique(grams << np.uint64(24) | owner, return_counts=True)
                owner = (pairs & np.uint64((1 << 24) - 1)).astype(np.int64)
                grams = pairs >> np.uint64(24)
                place, common_one = find(sequences, grams)
                logs = np.where(common_one, sequence_logs[place], 0) if len(sequences) else np.zeros(len(grams))
                score = np.bincount(owner, logs * times, len(sizes))
                other = np.flatnonzero(~common_one)
                other = other[np.argsort(owner[other], kind="stable")]
                other_cuts = np.searchsorted(owner[other], np.arange(1, len(sizes)))
                other_grams = np.split(grams[other].astype(np.int64), other_cuts)
                other_times = np.split(times[other], other_cuts)

                number: dict[bytes, int] = {}
                split = [(t or "").encode().lower().split() for t in texts[cut]]
                n_words = np.array([len(ws) for ws in split], np.int64)
                ids = np.fromiter(
                    (number.setdefault(w, len(number)) for ws in split for w in ws), np.int64, int(n_words.sum())
                )
                hashes = word_hashes(list(number))
                at, hit = find(known, hashes)
                value = np.log10(np.where(hit, known_n[at] if len(known) else 0, 0) + 1.0)
                who = np.repeat(np.arange(len(split)), n_words)
                base = np.bincount(who, value[ids], len(split)) + np.log10(ends + 1.0)
                n_known = np.bincount(who, hit[ids], len(split)).astype(np.int64) + (ends > 0)
                rare_who, rare = who[~hit[ids]], hashes[ids[~hit[ids]]]
                cuts = np.searchsorted(rare_who, np.arange(1, len(split)))
                yield pd.DataFrame({
                    "row": row + np.arange(len(split)), "doc_id": part["doc_id"].to_numpy(object),
                    "held_out": part["held_out"], "n_tokens": n_words + 1, "n_known": n_known,
                    "base": base, "score": score, "n_bytes": sizes - 1, "rare": np.split(rare, cuts),
                    "rare_grams": other_grams, "rare_times": other_times,
                })
                row += len(split)

    schema = (
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
        "n_bytes long, rare array<long>, rare_grams array<long>, rare_times array<long>"
    )
    scored = saved(docs.select("doc_id", "text", "held_out").mapInPandas(run, schema))
    # Words that the workers don't know: add what the corpus has on them.
    rare = scored.select("row", F.explode("rare").alias("key"))
    more = (
        rare.join(words.where("kind = 1").where(F.col("n") < total / most_words).select("key", "n"), "key")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    more_score = (
        scored.select("row", F.explode(F.arrays_zip("rare_grams", "rare_times")).alias("rare"))
        .select("row", F.col("rare.rare_grams").alias("key"), F.col("rare.rare_times").alias("times"))
        .join(logs.where(F.col("uses") < least_used).select("key", "log10"), "key")
        .groupBy("row")
        .agg(F.sum(F.col("log10") * F.col("times")).alias("more_score"))
    )
    n_tokens, score = F.col("n_tokens"), F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return scored.drop("rare", "rare_grams", "rare_times").join(more, "row", "left").join(more_score, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - n_tokens * least).alias("base_score"),
        score.alias("score"),
        (-score / np.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def with_holdout(docs: DataFrame) -> DataFrame:
    """Mark a seventh of the documents, by a checksum of the key, as held out from training."""
    part: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return docs.withColumn("held_out", F.coalesce(part, F.lit(False)))


def text_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Learn from six sevenths of the documents and score all of them."""
    docs = with_holdout(read_table(spark, root, "documents").select("doc_id", "text"))
    return score_documents(docs, saved(count_corpus(docs.where("not held_out"))))
