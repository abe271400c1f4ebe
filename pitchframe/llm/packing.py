"""Pack documents into windows of a fixed number of tokens with little padding.

Each task packs the documents it reads, one by one.  A document longer than a
window is cut into full windows and a rest.  A rest goes to the partly filled
window whose new fill keeps the sum of squares of the counts of windows at each
fill level smallest; that keeps all levels in supply, so later documents find an
exact fit.  The counts are held in one array over the levels.  Windows left open
at the end are joined by cutting their contents, so a task pads one window at most.

A null text counts as empty and is its end id alone.  Repeated rows are packed as
documents of their own.  The result depends only on how the input is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table
from pitchframe.llm.tokens import in_chunks, map_texts, tokenizer_file, word_encoder

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: A piece of a document: key, start in the document, ids, length of the document.
Piece = tuple[object, int, np.ndarray, int]


class SumOfSquares:
    """Open windows by fill level, and the rule that picks one for the next piece."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.n_open = 0

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece; returns its window if that is now full."""
        size, counts = len(piece[2]), self.counts
        # Growth of the sum of squares, halved and without terms that are the same for all, by old level.
        growth = counts[size:] - counts[: self.window + 1 - size]
        growth = np.where(counts[: self.window + 1 - size] > 0, growth + 1.0, np.inf)
        growth[0] = counts[size] + 0.5
        growth[-1] = 0.5 - counts[self.window - size] if counts[self.window - size] or size == self.window else np.inf
        level = int(np.argmin(growth))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            counts[level] -= 1
            self.n_open -= 1
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.open.setdefault(level + size, []).append(pieces)
        counts[level + size] += 1
        self.n_open += 1
        return None

    def join_open(self) -> Iterator[list[Piece]]:
        """Close all open windows, cutting pieces so that all but the last are full."""
        now, room = [], self.window
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                for key, start, ids, total in pieces:
                    while len(ids):
                        now.append((key, start, ids[:room], total))
                        start, ids, room = start + len(now[-1][2]), ids[room:], room - len(now[-1][2])
                        if not room:
                            yield now
                            now, room = [], self.window
        if now:
            yield now
        self.__init__(self.window)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, window: int = 4096, most_open: int = 4096, most_words: int = 150_000,
) -> DataFrame:
    """Pieces of all documents with their sequence and offset in it.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``most_open`` bounds the
    windows a task holds; beyond it they are joined and closed.  ``most_words`` bounds
    the words whose ids a worker keeps, at some 200 bytes each; more are faster.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = word_encoder(tokenizer_json, most_words), SumOfSquares(window)
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(pieces: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for key, start, ids, total in pieces:
                rows.append((key, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
                offset += len(ids)
            number += 1

        def table() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=[f.split()[0] for f in PIECE.split(", ")])
            rows.clear()
            return out

        for b in batches:
            texts, keys = b["text"].tolist(), b["doc_id"].tolist()
            for cut in in_chunks(texts):
                ids, sizes = encoder.encode(texts[cut])
                ends = np.cumsum(sizes)
                for key, end, size in zip(keys[cut], ends.tolist(), sizes.tolist()):
                    own = np.append(ids[end - size : end], np.uint32(end_id))
                    whole = len(own) // window * window
                    for start in range(0, whole, window):
                        close([(key, start, own[start : start + window], len(own))])
                    if whole < len(own) and (full := packer.add((key, whole, own[whole:], len(own)))):
                        close(full)
                if packer.n_open > most_open:
                    for pieces in packer.join_open():
                        close(pieces)
                if rows:
                    yield table()
        for pieces in packer.join_open():
            close(pieces)
        if rows:
            yield table()

    return map_texts(docs.select("doc_id", "text"), run, PIECE)


def packed_sequences_job(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer_file(tokenizer), end_id=2, most_words=1_200_000)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
