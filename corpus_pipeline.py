"""From raw documents to training sequences: quality filter, copies, near-copies, secrets, packing.

Each stage takes the session, the documents left so far and the folder of the source tables, and returns the documents
that it keeps, with their columns; the last one returns packed pieces. `run` writes each stage and reads it again, so a
job that stops can go on from the last table. The first stage adds a column of row numbers, so that they are stored with
its documents and the stages after it all mean the same rows by them.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import credentials, dedup, packing, quality, similarity
from tillroll.session import numbered, work_dir

ROW = "_corpus_pipeline_row"


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the others."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    return scored.where(F.col("quality_score") >= 0.5).select(docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    rows = _numbered(docs)
    found = dedup.deduplicate(rows, f"text_digests_{uuid4().hex}", "first", row_col=ROW)
    return _kept(rows, found.where("kept")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and all without words."""
    rows = _numbered(docs)
    groups = similarity.near_duplicates(rows, row_col=ROW)
    first = groups.where("group_id is not null").groupBy("group_id").agg(F.min("row").alias("row"))
    alone = groups.where("group_id is null").select("row")
    return _kept(rows, first.select("row").union(alone)).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark; documents without secrets pass unchanged."""
    return credentials.mask_secrets(docs, row_col=ROW if ROW in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _numbered(docs: DataFrame) -> DataFrame:
    return docs if ROW in docs.columns else numbered(docs, ROW)


def _kept(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return docs.join(rows.select(F.col("row").alias(ROW)).hint("shuffle_hash"), ROW, "left_semi")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; the tables between go to the session's checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = work_dir(spark, f"corpus-{uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
