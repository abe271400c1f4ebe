"""Encode whole texts with a public tokenizer, each distinct word only once.

The tokenizers used here drop white space and never merge across it, so a text's
ids are the ids of its words in a row.  Words repeat, and their ids are kept.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

#: Letters that Unicode normalisation leaves alone, then ASCII punctuation.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
LETTERS = "".join(map(chr, (*range(65, 91), *range(97, 123), *range(192, 215), *range(216, 247), *range(248, 256))))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Ids of texts by a tokenizer that treats each word by itself.

    ``most_words`` bounds the words kept; beyond it the memory starts anew.
    """

    def __init__(self, tokenizer_json: str, most_words: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.most_words = most_words
        if self._ids("a b") != self._ids("a") + self._ids("b"):
            raise ValueError("this tokenizer keeps white space, so words can't be encoded one by one")
        # What the model sees for each letter, from the tokenizer's own normaliser and splitter.
        self.seen = str.maketrans({c: self._seen(c) for c in LETTERS})
        probe = "ÀbcÿZ"
        self.by_letters = [t.id for t in self.tokenizer.model.tokenize(probe.translate(self.seen))] == self._ids(
            probe
        ) and self._ids(probe + ".,") == self._ids(probe) + self._ids(".,")
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _seen(self, letter: str) -> str:
        t = self.tokenizer
        text = t.normalizer.normalize_str(letter) if t.normalizer else letter
        return "".join(p for p, _ in t.pre_tokenizer.pre_tokenize_str(text)) if t.pre_tokenizer else text

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.stems: dict[str, int] = {}
        self.tails: dict[str, list[int]] = {}
        self.first, self.size, self.flat = array("q"), array("q"), array("I")

    def _add(self, ids: list[int]) -> int:
        self.first.append(len(self.flat))
        self.size.append(len(ids))
        self.flat.extend(ids)
        return len(self.first) - 1

    def _stem(self, letters: str) -> int:
        seen = letters.translate(self.seen)
        if (at := self.stems.get(seen)) is None:
            at = self.stems[seen] = self._add([t.id for t in self.tokenizer.model.tokenize(seen)])
        return at

    def _word(self, word: str) -> int:
        plain = PLAIN_WORD.fullmatch(word) if self.by_letters else None
        if plain is None:
            return self._add(self._ids(word))
        at = self._stem(plain[1])
        if not plain[2]:
            return at
        ids = self.flat[self.first[at] : self.first[at] + self.size[at]]
        return self._add([*ids, *self._tail(plain[2])])

    def _tail(self, marks: str) -> list[int]:
        if marks not in self.tails:
            self.tails[marks] = self._ids(marks)
        return self.tails[marks]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row as unsigned 32-bit integers, and how many each text has."""
        if len(self.number) > self.most_words:
            self._forget()
        # Empty words, as at the ends of a text, have no ids.
        words = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        for w in distinct:
            if w not in self.number:
                self.number[w] = self._word(w)
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        at = numbers[coded.indices.to_numpy()]
        size = np.array(self.size, np.int64)[at]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        place = np.arange(total) + np.repeat(np.array(self.first, np.int64)[at] - ends + size, size)
        ids = np.array(self.flat, np.uint32)[place]
        ids_before = np.concatenate([[0], ends])[words.offsets.to_numpy()]
        return ids, np.diff(ids_before)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, most_words: int = 150_000) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json, most_words)


def map_texts(
    docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, most_bytes: int = 1_000_000
) -> DataFrame:
    """``mapInPandas`` on frames of at most ``most_bytes`` of text, or a single longer text.

    Spark hands over thousands of rows at once.  Here they stay in Arrow's compact form
    until it is their turn, so a worker's memory doesn't depend on the length of texts.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sizes = pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False)
            part = (np.cumsum(sizes, dtype=np.int64) - 1) // most_bytes
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(sizes)]
            for start, end in zip(cuts, cuts[1:]):
                yield b.slice(start, end - start).to_pandas(integer_object_nulls=True)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in run(frames(batches)):
            yield pa.RecordBatch.from_pandas(out, schema=target, preserve_index=False)

    return docs.mapInArrow(work, schema)


def in_chunks(texts: list[str | None], characters: int = 1_000_000) -> Iterator[slice]:
    """Cut a batch where its texts reach so many characters."""
    start, seen = 0, 0
    for i, t in enumerate(texts):
        seen += len(t or "")
        if seen >= characters:
            yield slice(start, i + 1)
            start, seen = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
