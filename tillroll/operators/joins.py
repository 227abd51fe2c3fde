"""Joins that treat NULL keys as ordinary values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on `keys` with NULL matching NULL, keeping one copy of each key column (the left's)."""
    keys = list(keys)
    renamed = right.select(*[right[k].alias(f"_r_{k}") for k in keys], *[right[c] for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
