"""Keep one row per key by an explicit order.

``dropDuplicates`` keeps an arbitrary row; these helpers keep the first or
last row by named columns.  They aggregate with ``max`` over a struct, which
Spark combines map-side before the shuffle, so a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    earliest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (least with ``earliest``).

    Remaining ties go to the row greatest (or least) in all its columns, so the
    result does not depend on partitioning or file order.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [_as_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    payload = F.struct(*order_cols, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    agg = F.min(payload) if earliest else F.max(payload)
    picked = df.groupBy(*keys).agg(agg.alias("_w"))
    return picked.select(*keys, *[F.col("_w._row").getField(c).alias(c) for c in rest])
