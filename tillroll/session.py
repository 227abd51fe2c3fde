"""Session settings for running the jobs.

Library functions never create a session; command-line runs and tests do,
through `build_session`, with adaptive execution on so Spark coalesces small
shuffles, splits skewed join partitions and picks broadcast joins from
measured sizes rather than guesses.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables and checkpoints under the session's checkpoint directory.

    On a cluster `spark.checkpoint.dir` must name shared storage and is
    required. Only a local-mode session without one gets a fresh temporary
    folder, since there the driver's disk is the executors' disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        base = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job's tables for one source folder. It is the same on every run, so a rerun replaces them."""
    return work_dir(spark, "tillroll-jobs", job, hashlib.sha256(source.encode()).hexdigest()[:16])


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows stored once in the checkpoint folder, so that every later use reads the same ones."""
    work_dir(df.sparkSession)  # sets a folder for local sessions without one
    return df.checkpoint()


def numbered(docs: DataFrame, column: str) -> DataFrame:
    """The rows with a column of unique numbers, written once to the checkpoint folder and read from there.

    Numbers made anew by each pass depend on how the source is split, which can change while a job runs.
    """
    spark = docs.sparkSession
    rows = docs.withColumn(column, F.monotonically_increasing_id())
    path = work_dir(spark, f"rows-{uuid4().hex}")
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
