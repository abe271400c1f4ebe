"""Keep well-formed documents, with cutoffs that bound how many good ones are lost.

Every document gets measures of bad form: the share of its words in repeated word
sequences, the share of repeated lines, and symbols, capitals and punctuation
marks in proportion to its text.  Documents of under ``LEAST_WORDS`` words, or
with more than half their words in repeated sequences, always go.

The other cutoffs are learned from all documents labelled good or bad, apart for
each language.  Labelled good documents above a cutoff are the false rejections
it would cause.  An exact binomial test says whether a cutoff loses less than its
share of ``false_rejections`` of the good documents.  Cutoffs are tested from the
safest down until one fails, and the error level is divided by the number of
languages and measures, so all bounds hold together with ``1 - error``.  Of the
cutoffs that pass, the one that rejects most bad documents is used, where each
good one lost weighs as much as ``good_weight`` bad ones.  Languages with too few
labelled documents to prove any bound have no cutoff: the fixed rules alone decide.

A null or empty text has no words and is rejected.  Repeated rows are judged
alike.  Documents without a label, or with a null one, are judged but not learned
from; a null language is a language of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table, saved

LEAST_WORDS = 50
WINDOW = 3
SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Measures of bad form in hundredths, higher is worse.
MEASURES = ("repeats", "lines", "symbols", "capitals", "marks")


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by a window of three words that occurs at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = ids[:-2] * len(number) + ids[1:-1]
    if len(number) > 2_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i : i + n] |= again
    return int(covered.sum())


def _without(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def form_of(text: str | None) -> tuple[int, ...]:
    """Counts of one text, then its measures of bad form."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n, chars = max(len(words), 1), len(text) - _without(data, SPACE)
    lines = [line for line in data.split(b"\n") if line.split()] if b"\n" in data else [data]
    symbols, dup_lines, repeated = _without(data, SYMBOLS), len(lines) - len(set(lines)), _repeated_words(words)
    shares = (
        repeated / n, dup_lines / max(len(lines), 1), symbols / n,
        _without(data, CAPITALS) / max(chars, 1), _without(data, MARKS) / max(chars, 1),
    )
    return (len(words), chars, symbols, dup_lines, repeated, *(int(min(x, 1.0) * 100) for x in shares))


def _forms(texts: pa.Array) -> pa.Array:
    # One text at a time, so the batch stays in its compact form.
    columns = zip(*(form_of(t.as_py()) for t in texts)) if len(texts) else [()] * (len(COUNTS) + len(MEASURES))
    kinds = [pa.int64()] * len(COUNTS) + [pa.int32()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*COUNTS, *MEASURES])


def form(text: str) -> Column:
    """``form_of`` a text column, as a struct."""
    fields = [f"{c} long" for c in COUNTS] + [f"{m} int" for m in MEASURES]
    return F.arrow_udf(_forms, ", ".join(fields))(text)


def base_failed(counts: Column) -> Column:
    return (counts["n_words"] < LEAST_WORDS) | (counts["n_repeat_words"] * 100 > counts["n_words"] * 50)


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` hits in ``n`` draws with chance ``p``."""
    i = np.arange(k + 1)
    steps = np.concatenate([[0.0], np.log((n - i[:-1]) / (i[:-1] + 1))])
    return float(min(1.0, np.exp(np.cumsum(steps) + i * math.log(p) + (n - i) * math.log1p(-p)).sum()))


def pick_cutoff(good: np.ndarray, bad: np.ndarray, loss: float, error: float, good_weight: float) -> int | None:
    """The measure from which documents go, or None; both arrays count documents by measure."""
    n, best, choice = int(good.sum()), 0.0, None
    for cut in range(len(good) - 1, 0, -1):
        lost = int(good[cut:].sum())
        if n == 0 or lost >= n * loss or binomial_at_most(lost, n, loss) > error:
            break
        gain = bad[cut:].sum() - good_weight * lost
        if gain > best:
            best, choice = gain, cut
    return choice


def learn_cutoffs(
    judged: DataFrame, labels: DataFrame, false_rejections: float = 0.02, error: float = 0.05, good_weight: float = 20
) -> dict[tuple[str | None, str], int]:
    """Cutoffs by language and measure.

    ``judged`` has ``doc_id``, ``lang`` and ``form``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    """
    labelled = judged.where(~base_failed(F.col("form"))).join(
        labels.where("quality is not null").select("doc_id", "quality"), "doc_id"
    )
    counts = (
        labelled.select("lang", "quality", F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col("form")[m].alias("at")) for m in MEASURES
        ])).alias("m"))
        .groupBy("lang", "m.measure", "m.at")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
        .collect()
    )
    tables: dict[tuple[str | None, str], np.ndarray] = {}
    for r in counts:
        tables.setdefault((r["lang"], r["measure"]), np.zeros((2, 101), np.int64))[:, r["at"]] += (r["good"], r["bad"])
    cuts = {
        k: pick_cutoff(t[0], t[1], false_rejections / len(MEASURES), error / len(tables), good_weight)
        for k, t in tables.items()
    }
    return {k: c for k, c in cuts.items() if c is not None}


def kept(counts: Column, lang: Column, cutoffs: dict[tuple[str | None, str], int]) -> Column:
    """Whether a document passes the fixed rules and its language's cutoffs."""
    fails = base_failed(counts)
    for (language, measure), cut in sorted(cutoffs.items(), key=str):
        fails = fails | (lang.eqNullSafe(F.lit(language)) & (counts[measure] >= cut))
    return ~fails


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    judged = saved(docs.select("doc_id", "lang", form("text").alias("form")))
    cutoffs = learn_cutoffs(judged, labels)
    marked = docs.withColumn("__form", form("text"))
    return marked.where(kept(F.col("__form"), F.col("lang"), cutoffs)).drop("__form")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", form("text").alias("form"))
    judged = saved(docs)
    cutoffs = learn_cutoffs(judged, read_table(spark, root, "labels"))
    return judged.select(
        "doc_id", *[F.col("form")[c].alias(c) for c in COUNTS], base_failed(F.col("form")).alias("base_failed"),
        kept(F.col("form"), F.col("lang"), cutoffs).alias("kept"),
    )
