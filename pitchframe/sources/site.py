"""Tables and records of any landed page, also of tables that pages hide in comments.

The statistics site wraps some tables in HTML comments and fills them in by script.
Comments that hold a table are therefore parsed as part of the page.

:func:`extract_tables` returns whole tables with their two-level headers.
:func:`extract_records` returns records from any other markup: a rule says which
elements are records, and one rule for each field says where its value is.  Both parse
pages in Arrow-batched Python workers; what follows is Spark work on the rows.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.sources.html import Node, TreeBuilder, in_slices

# Ship this module's code to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLES_SCHEMA = (
    "page_id bigint, path string, tables array<struct<table_id:string,"
    "header:array<struct<grp:string,stat:string>>,"
    "rows:array<struct<row:int,cells:array<string>,links:array<string>>>>>"
)
RECORDS_SCHEMA = "page_id bigint, path string, records array<struct<part:int,row:int,fields:array<string>>>"


class PageBuilder(TreeBuilder):
    """A page's tree, with the tables in its comments."""

    def handle_comment(self, data):
        if "<table" in data:
            for child in parse_page(data).children:
                if isinstance(child, Node):
                    child.parent = self.cur
                self.cur.children.append(child)


def parse_page(html: str | None) -> Node:
    builder = PageBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _section(row: Node, table: Node) -> str:
    node = row.parent
    while node is not None and node is not table:
        if node.tag in ("thead", "tbody", "tfoot"):
            return node.tag
        node = node.parent
    return "tbody"


def _cells(row: Node) -> list[tuple[str, str | None]]:
    """Text and first link of each cell, repeated over the columns that it spans."""
    out = []
    for cell in row.elements():
        if cell.tag in ("td", "th"):
            link = cell.first("a")
            span = cell.attrs.get("colspan") or "1"
            value = (cell.text().strip(), link.attrs.get("href") if link is not None else None)
            out += [value] * max(1, int(span) if span.isdecimal() else 1)
    return out


def read_table(table: Node) -> dict:
    """A table's header (group and name of each column) and its body rows, without repeated headers."""
    rows = [(_section(r, table), r.classes(), _cells(r)) for r in table.find_all("tr")]
    heads = [[text for text, _ in cells] for section, _, cells in rows if section == "thead"]
    names = heads[-1] if heads else []
    groups = heads[-2] if len(heads) > 1 else []
    groups += [""] * (len(names) - len(groups))
    body = [
        cells for section, classes, cells in rows
        if section == "tbody" and cells and "thead" not in classes and [text for text, _ in cells] != names
    ]
    return {
        "table_id": table.attrs.get("id"),
        "header": [
            {"grp": g if g and not g.startswith("Unnamed") else None, "stat": n} for g, n in zip(groups, names)
        ],
        "rows": [
            {"row": i, "cells": [text for text, _ in cells], "links": [link for _, link in cells]}
            for i, cells in enumerate(body)
        ],
    }


def extract_tables(pages: DataFrame, table_id: str) -> DataFrame:
    """``page_id``, ``path`` and ``tables``, those whose whole id matches the regular expression ``table_id``.

    Filter the pages before calling, since filters cannot pass through the Python step.
    """
    wanted = re.compile(table_id)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in (pages for batch in batches for pages in in_slices(batch, "html")):
            found = [
                [read_table(t) for t in parse_page(html).find_all("table") if wanted.fullmatch(t.attrs.get("id") or "")]
                for html in b["html"]
            ]
            yield pd.DataFrame({"page_id": b["page_id"], "path": b["path"], "tables": found})

    return pages.select("page_id", "path", "html").mapInPandas(run, TABLES_SCHEMA)


@dataclass(frozen=True)
class Find:
    """The ``nth`` element with this tag, class and id.  Its value is its text, or the attribute ``attr``.

    Without tag, class and id it is the element that the search starts from.
    """

    tag: str | None = None
    cls: str | None = None
    id: str | None = None
    nth: int = 0
    attr: str | None = None

    def fits(self, node: Node) -> bool:
        return (
            (self.tag is None or node.tag == self.tag)
            and (self.cls is None or self.cls in node.classes())
            and (self.id is None or node.attrs.get("id") == self.id)
        )

    def all(self, node: Node) -> list[Node]:
        if self.tag is self.cls is self.id is None:
            return [node]
        return [n for n in node.walk() if self.fits(n)]

    def value(self, node: Node) -> str | None:
        found = self.all(node)[self.nth : self.nth + 1]
        if not found:
            return None
        return found[0].attrs.get(self.attr) if self.attr else found[0].text().strip()


def read_records(root: Node, area: Find, row: Find, fields: list[Find]) -> list[dict]:
    """Records in the children of the first ``area``; ``part`` numbers the children from 0."""
    out = []
    for place in area.all(root)[:1]:
        for part, child in enumerate(place.elements()):
            for n, element in enumerate(e for e in (child, *child.walk()) if row.fits(e)):
                values = [f.value(element) for f in fields]
                if any(v is not None for v in values):
                    out.append({"part": part, "row": n, "fields": values})
    return out


def extract_records(pages: DataFrame, area: Find, row: Find, fields: dict[str, Find]) -> DataFrame:
    """One row for each record, with ``page_id``, ``path``, ``part``, ``row`` and the fields as text."""
    rules = list(fields.values())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in (pages for batch in batches for pages in in_slices(batch, "html")):
            found = [read_records(parse_page(html), area, row, rules) for html in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"], "path": b["path"], "records": found})

    records = pages.select("page_id", "path", "html").mapInPandas(run, RECORDS_SCHEMA)
    return records.select("page_id", "path", F.explode("records").alias("r")).select(
        "page_id", "path", "r.part", "r.row", *[F.get("r.fields", i).alias(name) for i, name in enumerate(fields)]
    )
