"""Text files with a header, where columns, their order and the encoding differ from file to file.

Spark's own CSV reader takes one header for all files.  Here each file is read whole in
a Python worker, and every line keeps the names of its own file's header beside its
values; columns are then picked by name for all files at once.  A season's result file
is small, and Spark packs many of them into one task.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Ship this module's code to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "path string, fetched_at timestamp, line_no int, names array<string>, cells array<string>"


def file_lines(content: bytes, legacy_encoding: str) -> Iterator[tuple[int, list[str], list[str]]]:
    """Number, header names and values of each line after the header.

    A byte-order mark means UTF-8; files without one are in the older encoding.
    """
    marked = content.startswith(codecs.BOM_UTF8)
    text = content.decode("utf-8-sig" if marked else legacy_encoding, "replace")
    csv.field_size_limit(sys.maxsize)
    names: list[str] | None = None
    for number, cells in enumerate(csv.reader(io.StringIO(text, newline=""))):
        if names is None:
            names = [n.strip() for n in cells] or None
        elif cells:
            yield number, names, cells


def read_files(spark: SparkSession, folder: str, legacy_encoding: str = "latin-1") -> DataFrame:
    """All lines of the files under ``folder``, each with its file's column names.

    ``fetched_at`` is when the file was last written.  A line may have fewer values than
    names, or more; see :func:`pitchframe.plans.results.overlong_lines`.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, at, content in zip(b["path"], b["modificationTime"], b["content"]):
                lines = pd.DataFrame(file_lines(content, legacy_encoding), columns=["line_no", "names", "cells"])
                yield lines.assign(path=path, fetched_at=at)[["path", "fetched_at", "line_no", "names", "cells"]]

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "modificationTime", "content").mapInPandas(run, LINES_SCHEMA)
