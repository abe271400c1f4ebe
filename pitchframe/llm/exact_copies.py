"""Find documents with exactly the same text, and say which one stays.

Each partition sums up its texts in a counting quotient filter: a 48-bit fingerprint
is cut into a quotient, kept by its place, and a remainder, stored in sorted runs,
with a counter for fingerprints seen more than once.  Nothing is lost in that form,
so the filters of all partitions merge, range by range, by merging their sorted
remainders and adding the counters.  A text copied very often is one counter in each
partition.

Fingerprints counted once belong to unique texts, which are never compared or moved.
Texts with the other fingerprints are compared byte by byte, by grouping them on the
whole text, so different texts that share a fingerprint stay apart.

Of equal texts the row with the greatest key stays.  A null text equals an empty one;
null keys come before all others.  Rows that repeat both key and text are copies too:
exactly one of them stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table, saved, text_or_empty

QUOTIENT_BITS, REMAINDER_BITS = 16, 32
#: Fingerprints that one partition collects before it writes a filter.
FILTER_ROWS = 1 << 21
#: Repeated fingerprints, 8 bytes each, that may be sent to every executor.
MOST_SENT = 1_000_000


class QuotientFilter(NamedTuple):
    """Fingerprints of one range of quotients, each with its count."""

    first_quotient: int
    occupied: bytes  #: a bit for each quotient: has it any remainder?
    run_ends: bytes  #: a bit for each remainder: is it its quotient's last?
    remainders: bytes  #: sorted within each quotient
    repeated: bytes  #: places of remainders counted more than once
    counters: bytes  #: and their counts


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
    """A filter of sorted, distinct fingerprints."""
    quotients = fingerprints >> REMAINDER_BITS
    first = int(quotients[0])
    occupied = np.zeros(int(quotients[-1]) - first + 1, bool)
    occupied[quotients - first] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)
    repeated = np.flatnonzero(counts > 1)
    return QuotientFilter(
        first, np.packbits(occupied).tobytes(), np.packbits(run_ends).tobytes(),
        fingerprints.astype("<u4").tobytes(), repeated.astype("<u4").tobytes(), counts[repeated].astype("<i8").tobytes(),
    )


def read_filter(f: QuotientFilter) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and their counts."""
    remainders = np.frombuffer(f.remainders, "<u4").astype(np.int64)
    run_ends = np.unpackbits(np.frombuffer(f.run_ends, np.uint8), count=len(remainders))
    runs = np.flatnonzero(np.unpackbits(np.frombuffer(f.occupied, np.uint8))) + f.first_quotient
    counts = np.ones(len(remainders), np.int64)
    counts[np.frombuffer(f.repeated, "<u4")] = np.frombuffer(f.counters, "<i8")
    return runs[np.cumsum(run_ends) - run_ends] << REMAINDER_BITS | remainders, counts


def merge_sorted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal fingerprints; runs that are sorted already merge fast."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts[order], first)


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """Fingerprints (column ``print``) that occur more than once, from merged filters."""
    spark = prints.sparkSession
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), rows // (FILTER_ROWS // 4))
    part_bits = min(QUOTIENT_BITS, (parts - 1).bit_length())
    shift = REMAINDER_BITS + QUOTIENT_BITS - part_bits

    def filters(found: list[np.ndarray]) -> pd.DataFrame:
        values = np.concatenate(found)
        values, counts = merge_sorted(values, np.ones(len(values), np.int64))
        part = values >> shift
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(values)]
        pieces = [(int(part[a]), *build_filter(values[a:b], counts[a:b])) for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame(pieces, columns=["part", *QuotientFilter._fields])

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = [], 0
        for b in batches:
            if len(b):
                found.append(b["print"].to_numpy(np.int64))
                n += len(b)
            if n >= FILTER_ROWS:
                yield filters(found)
                found, n = [], 0
        if found:
            yield filters(found)

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        read = [read_filter(QuotientFilter(*p)) for p in pieces[list(QuotientFilter._fields)].itertuples(index=False)]
        values, counts = merge_sorted(*(np.concatenate(x) for x in zip(*read)))
        return pd.DataFrame({"print": values[counts > 1]})

    schema = "part int, first_quotient int, " + ", ".join(f"{c} binary" for c in QuotientFilter._fields[1:])
    return prints.select("print").mapInPandas(build, schema).groupBy("part").applyInPandas(merge, "print long")


def mark_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs`` its key, text checksum, group size, and the key of the row that stays.

    The result has the columns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    whole = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    whole = whole.withColumn("print", F.shiftrightunsigned(F.xxhash64("text"), 64 - QUOTIENT_BITS - REMAINDER_BITS))
    rows = saved(whole.select(
        "print", F.sha2("text", 256).alias("text_sha256"),
        F.struct("key", F.monotonically_increasing_id().alias("row")).alias("at"),
    ))
    repeated = saved(repeated_fingerprints(rows, rows.count()))
    if repeated.count() <= MOST_SENT:
        repeated = F.broadcast(repeated)
    equal = (
        whole.join(repeated, "print", "left_semi").groupBy("text").count().where("count > 1")
        .select(F.sha2("text", 256).alias("text_sha256"))
    )
    # Saved, so that the join below reads plain exchanges and a large group can be split over tasks.
    groups = saved(
        rows.join(repeated, "print", "left_semi")
        .groupBy("text_sha256").agg(F.max("at").alias("stays"), F.count("*").alias("group_size"))
        .join(equal, "text_sha256", "left_semi")
    )
    stays = F.coalesce("stays", "at")
    return rows.join(groups, "text_sha256", "left").select(
        F.col("at.key").alias(key), stays["key"].alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("at.row") == stays["row"]).alias("kept"), "text_sha256",
    )


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the exact copy of it that stays."""
    return mark_exact_copies(read_table(spark, root, "documents"))
