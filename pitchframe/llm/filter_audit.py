"""Show how document filters interact: what each removes, in every order of applying them.

Every document is marked with the filters it fails, one bit for each.  All that the
audit needs is how many documents of each part share a combination of bits, so the
corpus is read once and reduced to at most ``2^n`` cells for each part.

The orders come from a recursive query.  It extends prefixes of filters by each letter
not used yet, joined to the cells' bits, and carries the bits applied so far.  Each
level emits what its step does with a cell: keep it, remove it, or find it removed
before.  The recursion's size depends on the number of filters alone; its rows are
joined to the counts of all parts once.

A null text counts as empty and a null source as the part with an empty name.  Documents
without labels count as neither good nor toxic; several labels of one document count
once.  Repeated rows all count; rows equal in text and key are no copies of each other.
An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import WORD, read_table, saved, text_or_empty

#: One row for each prefix of filters and cell; ``letters`` names the filters from the lowest bit on.
FILTER_STEPS_SQL = """
WITH RECURSIVE
cells AS (SELECT CAST(id AS INT) AS failed FROM range({cells})),
letters AS (SELECT CAST(pos AS INT) AS pos, letter, shiftleft(1, pos) AS bit
            FROM (SELECT posexplode(split('{letters}', '')) AS (pos, letter))),
steps AS (
  SELECT failed, '' AS prefix, '' AS letter, 0 AS step, 0 AS applied, false AS kept, false AS removed, false AS redundant
  FROM cells
  UNION ALL
  SELECT s.failed, concat(s.prefix, l.letter), l.letter, s.step + 1, s.applied | l.bit,
         s.failed & (s.applied | l.bit) = 0,
         s.failed & s.applied = 0 AND s.failed & l.bit != 0,
         s.failed & s.applied != 0 AND s.failed & l.bit != 0
  FROM steps s JOIN letters l ON s.applied & l.bit = 0
)
SELECT failed, prefix, letter, step, kept, removed, redundant, removed AND failed = shiftleft(1, pos) AS unique_fails
FROM steps JOIN letters USING (letter)
"""
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def audit_filters(cells: DataFrame, letters: str) -> DataFrame:
    """Counts for each part, order of filters and step.

    ``cells`` has ``part``, ``failed`` (bit i: fails filter ``letters[i]``), and the
    numbers ``n``, ``good`` and ``toxic`` of its documents; cells may repeat.
    """
    steps = cells.sparkSession.sql(FILTER_STEPS_SQL.format(cells=1 << len(letters), letters=letters))
    here = {c: F.col(c).cast("long") * F.col("n") for c in COUNTS[:4]}
    here |= {f"{c}_lost": F.col("removed").cast("long") * F.col(c) for c in ("good", "toxic")}
    by_prefix = (
        cells.join(F.broadcast(steps), "failed")
        .groupBy("part", "prefix", "letter", "step")
        .agg(*[F.sum(v).alias(c) for c, v in here.items()])
    )
    # Each prefix begins as many orders as the letters left can be arranged in.
    orders = F.element_at(F.array(*[F.lit(factorial(len(letters) - k)) for k in range(1, len(letters) + 1)]), F.col("step"))
    shares = by_prefix.groupBy("part", "letter").agg(F.sum(F.col("removed") * orders).alias("shapley"))
    whole = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    prefixes = whole.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")).withColumn(
        "prefix", F.substring("filter_order", F.lit(1), F.col("step"))
    )
    return (
        by_prefix.join(F.broadcast(prefixes), ["prefix", "step"])
        .join(shares, ["part", "letter"])
        .select("part", "filter_order", "step", *COUNTS, "shapley")
    )


def form_failures(text: Column) -> list[Column]:
    """Whether a text has few words, repeats them, has many capitals, or has symbols."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    return [
        F.size(words) < 50,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) * 100 > F.length(text) * 5,
        text.rlike(r"[#$%&*|]"),
    ]


def failed_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Numbers of documents by source and failed filters: the four of form, then copies.

    A copy has the text of a document with a smaller ``doc_id``.
    """
    text = text_or_empty()
    bits = sum((f.cast("int") * (1 << i) for i, f in enumerate(form_failures(text))), F.lit(0))
    rows = saved(docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("form"), F.unhex(F.sha2(text, 256)).alias("digest")
    ))
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Saved, so that the join below reads plain exchanges and a large group can be split over tasks.
    copied = saved(firsts.where("first < last").select("digest", "first"))
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return (
        rows.join(known, "doc_id", "left")
        .join(copied, "digest", "left")
        .groupBy("part", (F.col("form") + copy * 16).alias("failed"))
        .agg(F.count("*").alias("n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    )


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The five filters of form and copies in all 120 orders, for each source."""
    cells = saved(failed_cells(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
    return audit_filters(cells, "ABCDE")
