"""Lenient casts for numbers that land as text.

A value that is not a number becomes null instead of failing the job (ANSI
mode would raise on a plain ``cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_int(text: Column) -> Column:
    """Integer value of a text, null if it is not an integer."""
    return F.trim(text).try_cast("int")


def as_long(text: Column) -> Column:
    return F.trim(text).try_cast("bigint")


def as_double(text: Column) -> Column:
    """Floating value of a text, null if it is not a number."""
    return F.trim(text).try_cast("double")


def leading_int(text: Column) -> Column:
    """Integer before any ``+`` or ``-`` adjustment: ``78+2`` gives 78."""
    return F.trim(F.split(text, r"\+").getItem(0)).try_cast("int")


def as_flag(value: Column) -> Column:
    """A nullable boolean where null counts as false."""
    return F.coalesce(value, F.lit(False))
