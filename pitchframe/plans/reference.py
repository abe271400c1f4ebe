"""Statistics-site page tools: script JSON, header reconciliation, column types and season tables.

These work on the long cell form produced by :mod:`pitchframe.sources.html`,
so header names, types and totals are decided with Spark aggregates over all
pages at once instead of page by page.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pitchframe.plans.pages import report_parts
from pitchframe.sources.tables import Landing

# Ship this module's code to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``var name = JSON.parse('...')`` and ``var name = <literal>;`` in page scripts.
PARSED_ASSIGNMENT = r"""(?:var|let|const)\s+([A-Za-z_$][\w$]*)\s*=\s*JSON\.parse\(\s*'((?:[^'\\]|\\.)*+)'\s*\)"""
# A literal ends at the first semicolon outside its quoted strings.
PLAIN_ASSIGNMENT = (
    r"""(?:var|let|const)\s+([A-Za-z_$][\w$]*)\s*=\s*(?=[\[{0-9"\-tfn])"""
    r"""((?:"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|(?!</script)[^;"'])*+);"""
)


@pandas_udf(StringType())
def _undo_js_escapes(values: pd.Series) -> pd.Series:
    def undo(v):
        if not isinstance(v, str) or "\\" not in v:
            return v
        try:
            plain = v.encode("latin-1", "backslashreplace").decode("unicode_escape")
            # Characters beyond 16 bits are escaped as two halves; join them.
            return plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        except UnicodeDecodeError:
            return v
    return values.map(undo)


def undo_js_escapes(text: Column) -> Column:
    """Undo backslash escapes (``\\x22``, ``\\'``, ``\\u00e9``) of a JavaScript string literal."""
    return F.when(text.contains("\\"), _undo_js_escapes(text)).otherwise(text)


def script_json_extract(html_pages: DataFrame, names: list[str] | None = None) -> DataFrame:
    """JSON values assigned to script variables, one row per page and assignment.

    ``value`` is the JSON text with escapes undone; ``is_json`` tells whether
    it parses.  With ``names`` only those variables are kept.  The scan of the
    page text is a JVM regular expression; only escaped strings visit Python.
    """
    pages = html_pages.select("page_id", "path", "html")
    parsed = pages.select(
        "page_id", "path",
        F.posexplode(F.regexp_extract_all("html", F.lit(PARSED_ASSIGNMENT), 0)).alias("pos", "m"),
    ).select(
        "page_id", "path", "pos",
        F.regexp_extract("m", PARSED_ASSIGNMENT, 1).alias("name"),
        undo_js_escapes(F.regexp_extract("m", PARSED_ASSIGNMENT, 2)).alias("value"),
        F.lit("json_parse").alias("form"),
    )
    plain = pages.select(
        "page_id", "path",
        F.posexplode(F.regexp_extract_all("html", F.lit(PLAIN_ASSIGNMENT), 0)).alias("pos", "m"),
    ).select(
        "page_id", "path", "pos",
        F.regexp_extract("m", PLAIN_ASSIGNMENT, 1).alias("name"),
        F.regexp_replace(F.regexp_extract("m", PLAIN_ASSIGNMENT, 2), r"\s+$", "").alias("value"),
        F.lit("literal").alias("form"),
    )
    out = parsed.unionByName(plain)
    if names is not None:
        out = out.filter(F.col("name").isin(list(names)))
    return out.select(
        "page_id", "path", "name", "form", "pos", "value",
        F.try_parse_json("value").isNotNull().alias("is_json"),
    )


def script_json_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return script_json_extract(Landing(spark, root).html_pages)


def table_cells(html_pages: DataFrame) -> DataFrame:
    """Every cell of every id'd table on the newest usable pages, long form."""
    parts = report_parts(html_pages)
    return parts.select("page_id", "game_id", F.explode("cells").alias("c")).select("page_id", "game_id", "c.*")


def with_headers(cells: DataFrame) -> DataFrame:
    """``cells`` with the two-level header of their column: ``grp`` and ``stat``, blanks as null.

    ``Unnamed`` labels and empty text count as blank; a table with a single
    header row has no group.  Cells of columns without a header are left out.
    Headers are found among the cells of their own table, so cells move once
    and no table of headers is sent to every task.
    """
    table, column = Window.partitionBy("page_id", "table_id"), Window.partitionBy("page_id", "table_id", "col")
    head = F.col("section") == "thead"

    def label(row: Column) -> Column:
        text = F.col("text")
        return F.max(F.when(head & row & ~(F.trim(text) == "") & ~text.startswith("Unnamed"), text)).over(column)

    return (
        cells.withColumn("_last", F.max(F.when(head, F.col("row"))).over(table))
        .withColumns({
            "grp": label((F.col("row") == 0) & (F.col("_last") > 0)), "stat": label(F.col("row") == F.col("_last")),
            "_headed": F.max(head).over(column),
        })
        .filter("_headed").drop("_last", "_headed")
    )


def table_headers(cells: DataFrame) -> DataFrame:
    """Two-level header per (page, table, column), as in :func:`with_headers`."""
    return with_headers(cells.filter(F.col("section") == "thead")).select(
        "page_id", "game_id", "table_id", "col", "grp", "stat"
    ).distinct()


def table_kind(table_id: Column) -> Column:
    """Table id without the team id: ``stats_00348843_summary`` gives ``stats_summary``."""
    return F.regexp_replace(table_id, r"_[0-9a-f]{8}_", "_")


def header_reconcile_report(html_pages: DataFrame) -> DataFrame:
    """Merged two-level header per table kind, and which pages' headers differ from it.

    For each (table kind, stat, occurrence of the stat) the group label is
    taken from the widest table that names one; blank groups elsewhere are
    filled from it.  One row per page, table and column, with ``differs``
    true where the page's own group is not the merged one.
    """
    headers = table_headers(table_cells(html_pages)).withColumn("kind", table_kind(F.col("table_id")))
    table = Window.partitionBy("page_id", "table_id")
    occ = Window.partitionBy("page_id", "table_id", "stat").orderBy("col")
    h = headers.withColumn("width", F.count(F.lit(1)).over(table)).withColumn("occurrence", F.row_number().over(occ))
    merged = h.filter(F.col("grp").isNotNull()).groupBy("kind", "stat", "occurrence").agg(
        F.max_by("grp", F.struct("width", "grp")).alias("merged_group")
    )
    out = h.join(merged, ["kind", "stat", "occurrence"], "left")
    return out.select(
        "page_id", "game_id", "table_id", "kind", "col", "stat", "occurrence",
        F.col("grp").alias("page_group"), "merged_group",
        (~F.col("grp").eqNullSafe(F.col("merged_group"))).alias("differs"),
        F.when(F.col("merged_group").isNull(), F.col("stat"))
        .otherwise(F.concat_ws("_", F.col("merged_group"), F.col("stat"))).alias("column_name"),
    )


def header_reconcile_report_job(spark: SparkSession, root: str) -> DataFrame:
    return header_reconcile_report(Landing(spark, root).html_pages)


def inferred_types(long: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Type per column of scraped text: ``int`` if every non-blank value is an integer,
    else ``double`` if every one is a number, else ``string``.

    Thousands separators are removed first.  One aggregate over all values.
    """
    v = F.regexp_replace(F.trim(F.col(value_col)), ",", "")
    present = F.col(value_col).isNotNull() & (F.trim(F.col(value_col)) != "")
    return long.groupBy(name_col).agg(
        F.sum(present.cast("int")).alias("n_values"),
        F.sum((~present).cast("int")).alias("n_blank"),
        F.bool_and(~present | v.try_cast("bigint").isNotNull()).alias("_int"),
        F.bool_and(~present | v.try_cast("double").isNotNull()).alias("_num"),
    ).select(
        name_col, "n_values", "n_blank",
        F.when(F.col("n_values") == 0, "string").when(F.col("_int"), "int").when(F.col("_num"), "double")
        .otherwise("string").alias("inferred_type"),
    )


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their inferred types; values that do not parse become null."""
    out = []
    for c in df.columns:
        t = types.get(c)
        if t in ("int", "double"):
            target = "bigint" if t == "int" else "double"
            out.append(F.regexp_replace(F.trim(F.col(c)), ",", "").try_cast(target).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def typed_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the named text columns of ``df`` to the types that all their values fit."""
    if not columns:
        return df
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns
    ])).alias("c")).select("c.*")
    types = {r["name"]: r["inferred_type"] for r in inferred_types(long, "name", "value").collect()}
    return apply_types(df, types)


def column_type_inference(html_pages: DataFrame) -> DataFrame:
    """Inferred type of every column of the pages' id'd tables, per table kind and column name."""
    cells = with_headers(table_cells(html_pages)).filter(
        (F.col("section") == "tbody") & ~F.coalesce(F.col("row_class").contains("thead"), F.lit(False))
    )
    column = F.lower(F.when(F.col("grp").isNull(), F.col("stat")).otherwise(F.concat_ws("_", "grp", "stat")))
    long = cells.select(F.concat_ws(".", table_kind(F.col("table_id")), column).alias("column"), "text")
    return inferred_types(long, "column", "text")


def column_type_inference_job(spark: SparkSession, root: str) -> DataFrame:
    return column_type_inference(Landing(spark, root).html_pages)

