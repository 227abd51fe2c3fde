"""Tables replaced atomically by publishing versions.

`publish` writes a complete new version of a table into its own folder and
only then appends a commit record; `read_published` returns the latest
committed version. A rebuild that fails part-way leaves the previous version
in place, a rerun simply publishes again, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType([T.StructField("version", T.StringType()), T.StructField("committed_at", T.TimestampType())])


def publish(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write `df` as a new version of the table at `path` and commit it; returns the version."""
    spark = df.sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, "versions", version))
    record = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], COMMITS)
    record.coalesce(1).write.mode("append").parquet(os.path.join(path, "commits"))
    return version


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """One-row DataFrame naming the latest committed version (empty if none)."""
    try:
        commits = spark.read.schema(COMMITS).parquet(os.path.join(path, "commits"))
    except AnalysisException:
        return spark.createDataFrame([], COMMITS).select("version")
    return commits.agg(F.max_by("version", "committed_at").alias("version"))


def read_published(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Read one committed version of the table at `path`."""
    return spark.read.parquet(os.path.join(path, "versions", version))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path` as last published; its name is all a reader needs."""
    found = latest_version(spark, path).first()
    if found is None or found.version is None:
        raise FileNotFoundError(f"no published table at {path}")
    return read_published(spark, path, found.version)
