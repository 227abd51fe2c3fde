"""Tables stored in parts, of which a job replaces only those that change.

A part is a date or a bucket of keys. Every write puts the new parts into a folder of its own and then commits which
parts they replace, in one small file. Readers open the newest committed folder of each part, so a job that fails half-way
changes nothing, and one that is repeated after a failure only commits the same parts again. Nothing is deleted.

One job at a time writes to a table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import checkpointed

PART = "part"
NO_DATE = "none"
BUCKETS = 64

_COMMITS = T.StructType(
    [
        T.StructField(PART, T.StringType()),
        T.StructField("version", T.StringType()),  # NULL when the part has no rows any more
        T.StructField("content", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class PartTable:
    """A table of the given schema at `path`. Its parts number at most a few thousand, so their list fits the driver."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def parts(self) -> dict[str, tuple[str, str | None]]:
        """The folder and the content digest of every part that has rows."""
        try:
            commits = self.spark.read.schema(_COMMITS).parquet(os.path.join(self.path, "commits"))
        except AnalysisException:
            return {}
        newest = commits.groupBy(PART).agg(F.max_by(F.struct("version", "content"), "committed_at").alias("last"))
        return {r.part: (r.last.version, r.last.content) for r in newest.collect() if r.last.version}

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """The current rows, of all parts or of some."""
        found = self.parts()
        wanted = found if only is None else [p for p in only if p in found]
        folders = [os.path.join(self.path, "data", found[p][0], f"{PART}={p}") for p in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def newest_dates(self, days: int) -> list[str]:
        """Of a table in parts by date: its newest date, and those up to so many days before it."""
        dates = [dt.date.fromisoformat(p) for p in self.parts() if p != NO_DATE]
        return [d.isoformat() for d in dates if d >= max(dates) - dt.timedelta(days=days)]

    def _replace(self, rows: DataFrame, contents: dict[str, str | None], gone: Iterable[str] = ()) -> None:
        """Write the rows, whose column `part` names their part, in place of the parts listed in contents."""
        now = dt.datetime.now(dt.timezone.utc)
        version = f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        if contents:
            typed = rows.select(PART, *[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            typed.write.partitionBy(PART).parquet(os.path.join(self.path, "data", version))
        records = [(part, version, content, now) for part, content in contents.items()] + [(part, None, None, now) for part in gone]
        if records:
            self.spark.createDataFrame(records, _COMMITS).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "commits"))

    def merge(self, rows: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> list[str]:
        """Merge rows into a table kept in buckets by `key`, and return the buckets that were rewritten.

        `combine` gets the stored rows of these buckets together with the new ones and returns what to store. It must not
        depend on their order, nor on rows that it sees twice. The other buckets aren't read. A table keeps the number of
        buckets that it began with; choose it so that one bucket is some hundred megabytes.
        """
        bucket = F.format_string("%05d", F.pmod(F.xxhash64(key), F.lit(buckets)))
        rows = checkpointed(rows.select(*self.schema.fieldNames()))
        touched = sorted(r[0] for r in rows.select(bucket).distinct().collect())
        if touched:
            merged = combine(self.read(touched).unionByName(rows)).withColumn(PART, bucket)
            self._replace(merged.repartition(len(touched), PART), dict.fromkeys(touched))
        return touched

    def replace_changed(self, rows: DataFrame, date: Column) -> tuple[list[str], list[str]]:
        """Store rows as the whole table, in parts by date. Returns the dates written and those that now have no rows.

        Dates whose rows are the same as before, whatever their order, are left alone. Rows without a date are one part.
        """
        named = rows.select(F.coalesce(date.cast("string"), F.lit(NO_DATE)).alias(PART), *self.schema.fieldNames())
        rows = checkpointed(named)
        digest = F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*self.schema.fieldNames()).cast("decimal(38,0)")))
        contents = {r.part: r.content for r in rows.groupBy(PART).agg(digest.alias("content")).collect()}
        stored = {part: content for part, (_, content) in self.parts().items()}
        changed = {part: content for part, content in contents.items() if stored.get(part) != content}
        gone = sorted(stored.keys() - contents.keys())
        fresh = rows.where(F.col(PART).isin(*changed)) if changed else rows
        self._replace(fresh.repartition(PART, F.pmod(F.xxhash64(*self.schema.fieldNames()), F.lit(4))), changed, gone)
        return sorted(changed), gone
