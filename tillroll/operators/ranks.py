"""Exact global row numbers and n-tiles without a single-partition window.

`row_number().over(Window.orderBy(...))` moves the whole table into one task.
Here the rows are range-partitioned on the ordering (whose last column must
make it total, e.g. an id), numbered inside each partition by
`monotonically_increasing_id`, and shifted by the sizes of the partitions
before them. The offsets table has one row per partition, a proven bound,
so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.session import checkpointed

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Append `name`, the 1-based position of each row in the total `order`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) + 1)
    )
    # Range bounds are sampled on every evaluation. Sizes and rows must come from the same one.
    ranged = checkpointed(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = W.orderBy("_pid").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_pid", "_local", "_offset")
    )


def ntile_from_rank(rank: Column, total: Column, buckets: int) -> Column:
    """The n-tile (1..buckets) of a 1-based rank among `total` rows; earlier tiles take the extra rows."""
    q = F.floor(total / buckets)
    extra = total % buckets
    big = extra * (q + 1)
    tile = F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(extra + F.floor((rank - big - 1) / q) + 1)
    return tile.cast("int")
