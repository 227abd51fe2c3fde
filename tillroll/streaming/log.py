"""An append-only table of micro-batch outputs with commit records.

Each `write` puts the batch's rows into a folder of their own, then commits
the folder. Readers see, for every batch, only its latest committed folder.
A micro-batch that Spark replays after a failure therefore replaces its
earlier output logically, so restarts neither lose nor double rows.

A stream that runs for months would leave a folder for each batch. So every
16 batches are merged into one folder, every 16 of these into a larger one,
and so on: readers open few folders, and a row is rewritten only when its
folder grows sixteenfold. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGED = 16

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("first_batch", T.LongType()),
        T.StructField("last_batch", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class BatchLog:
    """A log of rows of the given schema at `path`.

    `fold` may shorten rows when batches are merged, for instance by adding up counts. Readers must get the same result
    from folded rows as from the original ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = [*partition_by, *sort_by]
        self.fold = fold

    @property
    def data_path(self) -> str:
        return os.path.join(self.path, "data")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store the output of a batch. All batches before it must be complete; those whose turn it is are merged first."""
        span = 1
        while batch_id and batch_id % (span * MERGED) == 0:
            span *= MERGED
        first = batch_id - span
        if span > 1 and len(self.folders(first, batch_id)) > 1:
            merged = self._open(self.folders(first, batch_id))
            merged = self.fold(merged) if self.fold else merged
            self._store(merged.hint("rebalance", *map(F.col, self.partition_by)), first, batch_id - 1)
        self._store(df, batch_id, batch_id)

    def _store(self, df: DataFrame, first: int, last: int) -> None:
        folder = f"{first}-{last}-{uuid.uuid4().hex}"
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows = rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows
        rows.write.partitionBy(*self.partition_by).parquet(os.path.join(self.data_path, f"folder={folder}"))
        commit = self.spark.createDataFrame([(first, last, folder, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(os.path.join(self.path, "commits"))

    def folders(self, first_batch: int = 0, before_batch: int | None = None) -> list[str]:
        """The fewest committed folders that hold the batches from the first one up to, but without, `before_batch`."""
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(self.path, "commits"))
        except AnalysisException:
            return []
        commits = commits.where(F.col("first_batch") >= first_batch)
        if before_batch is not None:
            commits = commits.where(F.col("last_batch") < before_batch)
        # Of two spans of batches, one holds the other or they have none in common. A commit is a few bytes for each batch.
        widest_first = commits.orderBy(F.col("first_batch"), F.desc("last_batch"), F.desc("committed_at")).collect()
        found, end = [], -1
        for commit in widest_first:
            if commit.first_batch > end:
                found.append(os.path.join(self.data_path, f"folder={commit.folder}"))
                end = commit.last_batch
        return found

    def _open(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.data_path).parquet(*folders)
        return rows.select(*self.schema.fieldNames())

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Committed rows, optionally only of batches before `before_batch`."""
        return self._open(self.folders(before_batch=before_batch))

    def read_batch(self, batch_id: int) -> DataFrame:
        """The committed rows of the batch written last."""
        return self._open(self.folders(batch_id, batch_id + 1))
