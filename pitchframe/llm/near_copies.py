"""Join documents whose word sequences overlap by a Jaccard similarity of 0.8 or more.

A document is the set of its sequences of five words (all its words, if fewer).
Documents with the same set are copies and stand for one set from then on.

Similar sets are found along chosen paths.  Every set has a signature of minimum
hashes: two sets agree in a share of its places equal to their similarity.  A run
samples a place and splits all sets by their value there; a part that is still
large is split again at other sampled places.  Similar sets tend to take the same
path.  In small parts all signatures are compared.  A part that stays large after
``DEPTH`` splits holds sets that agree wherever they were sampled, so they are
linked to one of them unseen.  Runs repeat until a pair at the limit is missed with
a chance below ``1 - recall``.

The links so far are only candidates.  Sets connected by them form blocks, and in
every block all pairs are compared exactly, in tiles of bounded size, so no pair
within a block is missed, whichever links led to it.  Only counts and one link
for each set leave a tile, never all pairs.

A null or empty text has no words and is similar to nothing.  Repeated rows are
copies.  A text whose every copy has a null key takes no part in links to other
texts.  Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table, saved
from pitchframe.llm.components import connected_components
from pitchframe.llm.tokens import in_chunks, map_texts

WORDS = 5
SIMILARITY = 0.8
PLACES = 48
#: Equal places that make two sets worth comparing; a pair at the limit has fewer less than once in 50,000 times.
LIKELY = 26
DEPTH = 4
#: Largest part whose signatures are compared at once, and largest side of a tile.
PART = 512
TILE = 1024

_FACTORS = np.random.default_rng(48).integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BASE = 0x5851F42D4C957F2D
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and where each text's words start among them.

    A word's hash is the polynomial of its bytes, taken from one running sum over
    all texts, so no word is looked at by itself.
    """
    flat = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
    space = _SPACE[flat]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers = np.cumprod(np.full(len(flat), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(flat), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(flat * powers, dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    texts = np.cumsum([1, *(len(d) + 1 for d in data)])
    return words, np.searchsorted(starts, texts)


def word_sequences(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word sequences."""
    words, first = word_hashes([(t or "").encode() for t in texts])
    joined = words[: max(len(words) - WORDS + 1, 0)].copy()
    for i in range(1, WORDS):
        joined = _mix(joined) + words[i : i + len(joined)]
    joined = _mix(joined)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= WORDS:
            yield np.unique(joined[start : end - WORDS + 1])
        elif end > start:
            yield np.array([xxhash.xxh64_intdigest(words[start:end].tobytes())], np.uint64)
        else:
            yield words[:0]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of ``PLACES`` hash functions over a set."""
    least = [
        (hashes[i : i + 2048, None] * _FACTORS).min(0) >> np.uint64(32) for i in range(0, len(hashes), 2048)
    ]
    return np.min(least, 0).astype(np.uint32)


def describe(docs: DataFrame, with_hashes: bool) -> DataFrame:
    """``doc_id`` and ``set_id`` of each document, with its signature, or with the hashes of its set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = b["text"].tolist()
            for cut in in_chunks(texts):
                sets = list(word_sequences(texts[cut]))
                ids = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
                if with_hashes:
                    data = [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]
                else:
                    data = [signature(s).tobytes() if len(s) else None for s in sets]
                yield pd.DataFrame({
                    "doc_id": b["doc_id"].iloc[cut].to_numpy(object), "set_id": pd.array(ids, "Int64"), "data": data
                })

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, set_id long, data binary")


def runs_for(recall: float) -> int:
    """Runs after which a pair at the limit has met with at least this chance, also where one more split is needed."""
    meet = SIMILARITY * SIMILARITY
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _place(node: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64(node, F.lit(salt)), F.lit(PLACES)).cast("int")


def _step(node: Column, place: Column, data: Column) -> Column:
    """The part of a node that a set falls into by its value at one place of its signature."""
    return F.xxhash64(node, place, F.substring(data, place * 4 + 1, F.lit(4)))


def in_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[dict[str, np.ndarray], bool]]:
    """Columns of the rows of one key at a time, from rows sorted by ``keys``.

    With each group comes whether it is the last that its batch completes, a good
    time to pass on results.
    """
    held: dict[str, np.ndarray] = {}
    for b in batches:
        if not len(b):
            continue
        rows = {c: b[c].to_numpy() for c in b.columns}
        if held:
            rows = {c: np.concatenate([held[c], rows[c]]) for c in rows}
        changed = np.any([rows[k][1:] != rows[k][:-1] for k in keys], 0)
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for i in range(len(cuts) - 1):
            yield {c: v[cuts[i] : cuts[i + 1]] for c, v in rows.items()}, i == len(cuts) - 2
        held = {c: v[cuts[-1] :] for c, v in rows.items()}
    if held:
        yield held, True


def _spanning(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the least row it is connected with."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1, initial=len(label)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for part, last in in_groups(batches, ["node"]):
        ids = part["set_id"]
        data = np.frombuffer(b"".join(part["data"]), np.uint32).reshape(len(ids), PLACES)
        if len(ids) == 2:
            label = np.array([0, int((data[0] == data[1]).sum() < LIKELY)])
        else:
            same = np.zeros((len(ids), len(ids)), np.uint8)
            for i in range(PLACES):
                same += data[:, i, None] == data[None, :, i]
            label = _spanning(same >= LIKELY)
        moved = np.flatnonzero(label != np.arange(len(label)))
        found.append((ids[moved], ids[label[moved]]))
        if last:
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})
            found = []


def candidate_links(sets: DataFrame, recall: float = 0.9999) -> DataFrame:
    """Links that connect sets which are likely similar; ``sets`` has ``set_id`` and ``data``, the signature."""
    n = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = F.explode(F.sequence(F.lit(1), F.lit(runs_for(recall)))).alias("run")
    rows = sets.select("set_id", "data", runs)
    place = _place(F.col("run"), 0)
    rows = rows.select("set_id", _step(F.col("run"), place, F.col("data")).alias("node"))
    links = None
    for depth in range(1, DEPTH + 1):
        sizes = saved(rows.groupBy("node").agg(F.count("*").alias("n"), F.min("set_id").alias("first")).where("n > 1"))
        rows = saved(rows.join(sizes, "node"))
        small = rows.where(F.col("n") <= PART).select("node", "set_id").join(sets, "set_id")
        found = small.repartition(n, "node").sortWithinPartitions("node").mapInPandas(
            _compare_signatures, "a long, b long"
        )
        links = found if links is None else links.union(found)
        large = rows.where(F.col("n") > PART)
        if large.isEmpty():
            return links
        if depth == DEPTH:
            return links.union(large.select(F.col("set_id").alias("a"), F.col("first").alias("b")))
        # One place for each node, and for every fourth a second one.
        more = F.when(F.pmod(F.xxhash64("node"), F.lit(4)) == 0, 2).otherwise(1)
        rows = large.select("node", "set_id", F.explode(F.sequence(F.lit(1), more)).alias("salt")).join(sets, "set_id")
        place = F.pmod(F.xxhash64("node", "salt"), F.lit(PLACES)).cast("int")
        rows = rows.select("set_id", _step(F.col("node"), place, F.col("data")).alias("node"))
    return links


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each pair of sets shares, summed over blocks of the hashes that occur on both sides."""
    a, b = np.concatenate(left), np.concatenate(right)
    rows_a, rows_b = np.repeat(np.arange(len(left)), [len(s) for s in left]), np.repeat(
        np.arange(len(right)), [len(s) for s in right]
    )
    common = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 8192):
        part = common[start : start + 8192]

        def dense(hashes: np.ndarray, rows: np.ndarray, height: int) -> np.ndarray:
            at = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
            hit = part[at] == hashes
            out = np.zeros((height, len(part)), np.float32)
            out[rows[hit], at[hit]] = 1
            return out

        out += dense(a, rows_a, len(left)) @ dense(b, rows_b, len(right)).T
    return out


def _compare_tile(tile: dict[str, np.ndarray]) -> pd.DataFrame | None:
    """Links of each set in a tile, and the least set it is connected with there."""
    _, once = np.unique(tile["set_id"], return_index=True)
    ids, copies, part = tile["set_id"][once], tile["copies"][once], tile["part"][once]
    sets = [np.unique(np.frombuffer(tile["data"][i], np.uint32)) for i in once]
    sizes = np.array([len(s) for s in sets])
    one, two = int(tile["tile_a"][0]), int(tile["tile_b"][0])
    a, b = np.flatnonzero(part == one), np.flatnonzero(part == two)
    if not len(a) or not len(b):
        return None
    shared = _shared([sets[i] for i in a], [sets[i] for i in b])
    near = shared >= SIMILARITY * (sizes[a][:, None] + sizes[b][None, :] - shared) - 1e-3
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[np.ix_(a, b)] = near
    linked[np.ix_(b, a)] |= near.T
    np.fill_diagonal(linked, False)
    links = linked @ copies
    return pd.DataFrame({"set_id": ids, "other": ids[_spanning(linked)], "n": links})[links > 0]


def _compare_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: list[pd.DataFrame] = []
    for tile, last in in_groups(batches, ["block", "tile_a", "tile_b"]):
        if (links := _compare_tile(tile)) is not None:
            found.append(links)
        if last and found:
            yield pd.concat(found)
            found = []


def similar_sets(docs: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compare all pairs within connected candidates: ``set_id``, ``other`` (a set it is connected with) and ``n`` links."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = saved(connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("block")))
    sides = blocks.groupBy("block").agg(F.ceil(F.count("*") / TILE).cast("int").alias("sides"))
    wanted = blocks.join(sides, "block").join(sets.select("set_id", "copies", "doc_id"), "set_id")
    # One document stands for each set; of repeated rows with its key any will do.
    hashes = describe(docs, True).join(wanted, ["set_id", "doc_id"]).withColumn(
        "part", F.pmod(F.xxhash64("set_id"), F.col("sides")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other")
    tiles = hashes.select("*", other).withColumns({
        "tile_a": F.least("part", "other"), "tile_b": F.greatest("part", "other"),
    }).drop("sides", "other", "doc_id")
    keys = ["block", "tile_a", "tile_b"]
    return tiles.repartition(n, *keys).sortWithinPartitions(*keys, "set_id").mapInPandas(
        _compare_sets, "set_id long, other long, n long"
    )


def group_near_copies(docs: DataFrame, recall: float = 0.9999) -> DataFrame:
    """For each document, ``class_id``, the least ``doc_id`` it is connected with, and ``n_links``.

    ``n_links`` counts all documents it is similar to, copies of it included.
    """
    described = saved(describe(docs, False))
    sets = saved(
        described.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min("data").alias("data"))
    )
    similar = saved(similar_sets(docs, sets, candidate_links(sets.select("set_id", "data"), recall)))
    classes = connected_components(similar.select(F.col("set_id").alias("a"), F.col("other").alias("b")))
    counts = similar.groupBy("set_id").agg(F.sum("n").alias("n"))
    judged = (
        sets.drop("data")
        .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(counts, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    least = judged.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    judged = judged.join(least, "component").select(
        "set_id", "class_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    )
    return described.select("doc_id", "set_id").join(judged, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document."""
    return group_near_copies(read_table(spark, root, "documents"))
