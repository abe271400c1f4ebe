"""Match-report pages to typed rows.

Spark's XPath functions reject ordinary HTML, so each page is parsed once in
a Python worker with the standard library's ``html.parser`` (inside
``mapInPandas``, Arrow-batched) and turned into four arrays of plain structs:

* ``teams``   – the first links inside ``strong`` elements of the scorebox;
* ``lineups`` – the rows of each ``lineup`` block;
* ``cells``   – every cell of every table that has an id, colspans expanded;
* ``events``  – the event blocks under ``#events_wrap``.

Everything after that (choosing pages, naming columns, ordering, joining
teams and keys) is Spark work on the exploded arrays.  Comments, scripts and
styles are skipped, unclosed cells and rows are closed by the next one, and
entities are decoded by the parser.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark import cloudpickle

# Ship this module's code to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An open tag of the second kind is closed implicitly when the first opens,
# searching upwards no further than the boundary tags.
AUTO_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "body"}),
}

PARTS_SCHEMA = (
    "page_id bigint, game_id string, "
    "teams array<struct<pos:int,name:string,href:string>>, "
    "lineups array<struct<block:int,row:int,cells:array<string>,link:string,href:string,text:string>>, "
    "cells array<struct<table_id:string,section:string,row:int,row_class:string,col:int,tag:string,"
    "text:string,href:string>>, "
    "events array<struct<pos:int,classes:string,clock:string,score:string,icon:string,"
    "player1:string,player2:string>>"
)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def text(self) -> str:
        out, left = [], list(reversed(self.children))
        while left:
            c = left.pop()
            if isinstance(c, str):
                out.append(c)
            else:
                left.extend(reversed(c.children))
        return "".join(out)

    def own_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def walk(self) -> Iterator[Node]:
        left = list(reversed(self.children))
        while left:
            c = left.pop()
            if isinstance(c, Node):
                yield c
                left.extend(reversed(c.children))

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list[Node]:
        return [n for n in self.walk() if (tag is None or n.tag == tag) and (cls is None or cls in n.classes())]

    def first(self, tag: str | None = None, cls: str | None = None) -> Node | None:
        for n in self.walk():
            if (tag is None or n.tag == tag) and (cls is None or cls in n.classes()):
                return n
        return None


class TreeBuilder(HTMLParser):
    """Lenient HTML to :class:`Node` tree; comments, scripts and styles are dropped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        rule = AUTO_CLOSE.get(tag)
        if rule:
            closers, bounds = rule
            n = self.cur
            while n is not self.root and n.tag not in bounds:
                if n.tag in closers:
                    self.cur = n.parent
                    break
                n = n.parent
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        if tag in ("script", "style"):
            return
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        if not self.skip:
            self.cur.children.append(data)


def in_slices(pages: pd.DataFrame, text: str, size: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """The pages in slices of about ``size`` characters, a single page at least.

    Parsed pages take many times the room of their text, so a worker holds one slice at a time.
    """
    part = pages[text].str.len().fillna(0).cumsum() // size
    for _, rows in pages.groupby(part.to_numpy(), sort=False):
        yield rows


def parse(html: str) -> Node:
    b = TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def _teams(root: Node) -> list[dict]:
    box = root.first(cls="scorebox")
    out = []
    if box is None:
        return out
    for strong in box.find_all("strong"):
        for a in strong.find_all("a"):
            out.append({"pos": len(out), "name": a.text(), "href": a.attrs.get("href")})
    return out


def _lineups(root: Node) -> list[dict]:
    out = []
    for block_no, block in enumerate(root.find_all(cls="lineup")):
        for row_no, tr in enumerate(block.find_all("tr")):
            cells = [c for c in tr.elements() if c.tag in ("td", "th")]
            a = tr.first("a")
            out.append({
                "block": block_no,
                "row": row_no,
                "cells": [c.text().strip() for c in cells],
                "link": a.text() if a is not None else None,
                "href": a.attrs.get("href") if a is not None else None,
                "text": tr.text().strip(),
            })
    return out


def _cells(root: Node) -> list[dict]:
    out = []
    for table in root.find_all("table"):
        tid = table.attrs.get("id")
        if not tid:
            continue
        row_no = 0
        for tr in table.find_all("tr"):
            section = "tbody"
            p = tr.parent
            while p is not None and p is not table:
                if p.tag in ("thead", "tbody", "tfoot"):
                    section = p.tag
                    break
                p = p.parent
            col = 0
            for cell in tr.elements():
                if cell.tag not in ("td", "th"):
                    continue
                try:
                    span = max(1, int(cell.attrs.get("colspan") or 1))
                except ValueError:
                    span = 1
                a = cell.first("a")
                for _ in range(span):
                    out.append({
                        "table_id": tid, "section": section, "row": row_no,
                        "row_class": tr.attrs.get("class"), "col": col, "tag": cell.tag,
                        "text": cell.text().strip(), "href": a.attrs.get("href") if a is not None else None,
                    })
                    col += 1
            row_no += 1
    return out


def _events(root: Node) -> list[dict]:
    wrap = next((n for n in root.walk() if n.attrs.get("id") == "events_wrap"), None)
    out = []
    if wrap is None:
        return out
    for ev in wrap.find_all("div"):
        cls = ev.classes()
        if "event" not in cls:
            continue
        kids = [k for k in ev.elements() if k.tag == "div"]
        clock = score = icon = p1 = p2 = None
        if kids:
            clock = kids[0].own_text().strip()
            small = kids[0].first("small")
            score = small.text().strip() if small is not None else None
        if len(kids) > 1:
            icon_node = kids[1].first(cls="event_icon")
            if icon_node is not None:
                icon = " ".join(c for c in icon_node.classes() if c != "event_icon") or None
            people = [k for k in kids[1].elements() if k is not icon_node]
            if people:
                holder = people[0]
                first_div = holder.first("div")
                p1 = (first_div.text() if first_div is not None else holder.own_text()).strip()
                small2 = holder.first("small")
                if small2 is not None:
                    link = small2.first("a")
                    p2 = link.text().strip() if link is not None else None
        out.append({
            "pos": len(out), "classes": " ".join(cls), "clock": clock, "score": score,
            "icon": icon, "player1": p1, "player2": p2,
        })
    return out


def report_parts(html: str | None) -> dict:
    root = parse(html or "")
    return {"teams": _teams(root), "lineups": _lineups(root), "cells": _cells(root), "events": _events(root)}


def _parts_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for pages in in_slices(pdf, "html"):
            parts = pd.DataFrame([report_parts(html) for html in pages["html"]])
            yield pd.DataFrame({"page_id": pages["page_id"].array, "game_id": pages["game_id"].array}).join(parts)


def extract_report_parts(pages: DataFrame) -> DataFrame:
    """One row per page with its scorebox teams, lineup rows, table cells and events.

    ``pages`` needs ``page_id``, ``game_id`` and ``html``; ``game_id`` is passed
    through so that the parts need no join back to their page.  Filter the
    pages (triage, newest page per path) before calling, since filters cannot
    pass through the Python step.
    """
    return pages.select("page_id", "game_id", "html").mapInPandas(_parts_batches, PARTS_SCHEMA)
