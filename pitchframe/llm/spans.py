"""Positions of regular-expression matches as array columns.

``regexp_extract_all`` gives the matched strings and ``split`` the text between
them; a running sum of both gives each match's position, so spans are found by
SQL functions alone.  Positions count code points; the end is exclusive.

Patterns that scan long runs start with ``(?:\\G|(?<![class]))``: a run is tried
from its first character, or from where the previous match ended, which finds
the same leftmost matches without trying every suffix of a run.

Spark copies an array to append to it, so arrays are gathered in blocks: a text
with a hundred thousand matches takes seconds, not hours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,match:string,before:string,after:string>"
#: Items that one block gathers.
BLOCK = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used inside."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """The array cut into arrays of ``BLOCK`` items."""
    return bound(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int")),
        lambda i: F.slice(all_items, i * BLOCK + 1, F.lit(BLOCK)),
    ))


def gathered(
    items: Column, item_type: str, carry: Column, move: Callable[[Column, Column], Column],
    give: Callable[[Column, Column], Column],
) -> Column:
    """Go through an array with a carried number and gather what each item gives.

    ``move(carry, item)`` is the next carried number; ``give(carry, item)`` an array
    of ``item_type``, seen with the number before the move.  The numbers at the start
    of all blocks come first, so each block is then gathered by itself.
    """

    def block_start(state: Column, block: Column) -> Column:
        return F.struct(
            F.aggregate(block, state["carry"], move).alias("carry"),
            F.concat(state["starts"], F.array(state["carry"])).alias("starts"),
        )

    def step(state: Column, item: Column) -> Column:
        return F.struct(
            move(state["carry"], item).alias("carry"), F.concat(state["out"], give(state["carry"], item)).alias("out")
        )

    def gather(t: Column) -> Column:
        nothing = F.array().cast(f"array<{item_type}>")
        return F.flatten(F.transform(t["blocks"], lambda block, i: F.aggregate(
            block, F.struct(F.get(t["starts"], i).alias("carry"), nothing.alias("out")), step, lambda s: s["out"]
        )))

    first = F.struct(carry.alias("carry"), F.array().cast("array<int>").alias("starts"))
    return bound(in_blocks(items), lambda blocks: bound(
        F.struct(blocks.alias("blocks"), F.aggregate(blocks, first, block_start, lambda s: s["starts"]).alias("starts")),
        gather,
    ))


def found_spans(text: Column, pattern: str, only_if: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    ``before`` and ``after`` hold up to 16 and 8 characters beside a match, back to
    the start of the match before it and on to the end of the next.  ``only_if`` is
    a cheap condition that every text with a match meets; other texts skip the search.
    """

    def described(t: Column) -> Column:
        return F.transform(t["m"], lambda m, i: F.struct(
            F.length(F.get(t["g"], i)).alias("gap"),
            F.length(m).alias("size"),
            m.alias("match"),
            F.right(F.concat(F.coalesce(F.get(t["m"], i - 1), F.lit("")), F.get(t["g"], i)), F.lit(16)).alias("before"),
            F.left(
                F.concat(F.get(t["g"], i + 1), F.coalesce(F.get(t["m"], i + 1), F.lit(""))), F.lit(8)
            ).alias("after"),
        ))

    def place(at: Column, part: Column) -> Column:
        begin = at + part["gap"]
        return F.array(F.struct(
            begin.alias("start"), (begin + part["size"]).alias("end"), part["match"].alias("match"),
            part["before"].alias("before"), part["after"].alias("after"),
        ))

    matched = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    located = bound(matched, lambda m: F.when(F.size(m) > 0, gathered(
        bound(F.struct(m.alias("m"), F.split(text, pattern, -1).alias("g")), described),
        SPAN, F.lit(0), lambda at, part: at + part["gap"] + part["size"], place,
    )))
    out = located if only_if is None else F.when(only_if, located)
    return F.coalesce(out, F.array().cast(f"array<{SPAN}>"))


def clear_of(spans: Column, taken: Column, span_type: str) -> Column:
    """The spans that overlap none of ``taken``, by place.

    One pass in order drops spans that start inside a taken one, one pass back those
    that reach into the next.
    """
    item = f"struct<start:int,end:int,span:{span_type}>"

    def marked(array: Column, value: Callable[[Column], Column]) -> Column:
        return F.transform(array, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), value(s).cast(span_type).alias("span")
        ))

    def keep(good: Column, x: Column) -> Column:
        return F.when(x["span"].isNull() | good, F.array(x)).otherwise(F.array().cast(f"array<{item}>"))

    both = F.array_sort(F.concat(marked(spans, lambda s: s), marked(taken, lambda s: F.lit(None))))
    onward = gathered(
        both, item, F.lit(0),
        lambda until, x: F.when(x["span"].isNull(), F.greatest(until, x["end"])).otherwise(until),
        lambda until, x: keep(x["start"] >= until, x),
    )
    back = gathered(
        F.reverse(onward), item, F.lit(2**31 - 1),
        lambda first, x: F.when(x["span"].isNull(), F.least(first, x["start"])).otherwise(first),
        lambda first, x: keep(x["end"] <= first, x),
    )
    free = F.transform(F.filter(F.reverse(back), lambda x: x["span"].isNotNull()), lambda x: x["span"])
    return F.when(F.size(spans) > 0, free).otherwise(F.array().cast(f"array<{span_type}>"))


def leftmost(spans: Column, span_type: str) -> Column:
    """Of spans in order of place, those that start after the last one kept."""
    return gathered(
        spans, span_type, F.lit(0),
        lambda until, s: F.when(s["start"] >= until, s["end"]).otherwise(until),
        lambda until, s: F.when(s["start"] >= until, F.array(s)).otherwise(F.array().cast(f"array<{span_type}>")),
    )


def labelled(kind: str, spans: Column) -> Column:
    """``kind:start:end`` of each span."""
    return F.transform(
        spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))
    )
