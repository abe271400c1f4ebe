"""Rearrange texts so that a model learns to fill in the middle.

A text is cut at two token boundaries into prefix, middle and suffix, and written with
marks in front of each part, the middle last.  Tokens are runs of ASCII letters and
single other characters.  Cuts are drawn from a checksum of the row's key, so reruns
agree.

Cuts are found on UTF-8 bytes but texts are cut by characters.  Between the two stands
a sparse index of exceptions: only characters of more than one byte are recorded, by
position and by the bytes they have in excess.  A binary search in it turns a byte cut
into a character cut; stretches of ASCII need no entries, only arithmetic.

A text stays as it is if it is empty, contains one of the marks, or by chance.  A null
text counts as empty, a null key as an empty one.  Repeated rows get the same cuts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes looked at in one go when a token is sought by its number.
BLOCK = 1 << 16


class CharacterIndex:
    """Turns byte positions of a UTF-8 text into character positions."""

    def __init__(self, data: np.ndarray):
        leads = np.flatnonzero(data >= 0xC0)
        lead = data[leads]
        #: Where each multibyte character begins, in bytes, and the excess bytes up to and with it.
        self.bytes_at = leads.astype(np.int32)
        self.excess = np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int32)

    def to_chars(self, at: int) -> int:
        """Characters before a byte position where a character begins."""
        before = np.searchsorted(self.bytes_at, at)
        return int(at - (self.excess[before - 1] if before else 0))


def token_starts(data: np.ndarray) -> np.ndarray:
    """For each byte, whether a token begins there."""
    letter = (data | 0x20) - np.uint8(97) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def nth_start(starts: np.ndarray, per_block: np.ndarray, n: int) -> int:
    """Byte position of token ``n``, or the length of the text if it has no more."""
    ends = np.cumsum(per_block)
    block = int(np.searchsorted(ends, n, "right"))
    if block == len(ends):
        return len(starts)
    within = np.flatnonzero(starts[block * BLOCK : (block + 1) * BLOCK])
    return block * BLOCK + int(within[n - (ends[block] - per_block[block])])


def cut_points(text: bytes, draws: tuple[int, int]) -> tuple[int, int, int]:
    """Number of tokens, then the characters before the middle and before the suffix."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return 0, 0, 0
    starts = token_starts(data)
    per_block = np.add.reduceat(starts, np.arange(0, len(data), BLOCK), dtype=np.int64)
    n = int(per_block.sum())
    index = CharacterIndex(data)
    first, second = (index.to_chars(nth_start(starts, per_block, k)) for k in sorted(d % (n + 1) for d in draws))
    return n, first, second


def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    found = [
        cut_points(memoryview(t.as_buffer()), (a, b)) for t, a, b in zip(text, one.to_pylist(), two.to_pylist())
    ]
    columns = zip(*found) if found else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n", "first", "second"])


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "fim",
    rearranged: int = 90, suffix_first: int = 20, seed: int = 1,
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``rearranged`` of 100 texts are cut; of those, ``suffix_first`` of 100 have the
    suffix before the prefix (form ``spm``, else ``psm``).  All other columns pass
    through; a column already named ``into`` raises an error.
    """
    if into in docs.columns:
        raise ValueError(f"the documents already have a column {into}")
    whole = text_or_empty(text)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    plain = (whole == "") | (draw(2) % 100 >= rearranged)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | whole.contains(mark)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    cuts = F.arrow_udf(_cuts, "n long, first long, second long")
    cut = docs.withColumn(into, cuts(whole.cast("binary"), draw(0), draw(1)))
    first, second = F.col(into)["first"].cast("int"), F.col(into)["second"].cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, second + 1, F.length(whole)))
    output = F.when(form == "plain", whole).when(form == "spm", F.concat(suffix, prefix, middle))
    return cut.withColumn(into, F.struct(
        F.col(into)["n"].alias("n"), form.alias("form"),
        F.when(form != "plain", first.cast("long")).alias("prefix_chars"),
        F.when(form != "plain", (second - first).cast("long")).alias("middle_chars"),
        output.otherwise(F.concat(prefix, suffix, middle)).alias("output"),
    ))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(
        F.concat(parts[1], parts[3], parts[2])
    )


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """Cuts and checksums of all documents, rearranged and restored."""
    done = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    fim = F.col("fim")
    return done.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(fim["output"], 256).alias("output_sha256"),
        F.sha2(restored(fim["output"], fim["form"]), 256).alias("restored_sha256"),
    )
