"""Pick one row per key by an ordering, without a window.

`groupBy(key).agg(max(struct(...)))` aggregates partially on the map side,
so repeated copies of a row and very hot keys collapse before the shuffle;
a window would send every row of a hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keep_greatest: bool = True,
) -> DataFrame:
    """One row per `key`: the row whose `order` columns compare greatest.

    Comparison is field by field in `order`, NULL lowest; remaining columns
    break any tie that is left, so the result does not depend on input order.
    With `keep_greatest=False` the smallest row wins instead.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*order, *rest)
    pick = F.max(packed) if keep_greatest else F.min(packed)
    out = df.groupBy(*key).agg(pick.alias("_win"))
    return out.select(*key, *[F.col(f"_win.{c}").alias(c) for c in order + rest]).select(*df.columns)
