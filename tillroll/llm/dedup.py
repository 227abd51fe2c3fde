"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each new batch of documents is reduced to one winner per digest,
anti-joined with the index and appended to it, so the cost of a batch follows the batch and one ordered read of the
index, not the texts stored earlier.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpointed

WHITE_SPACE = " \t\n\x0b\f\r"
BUCKETS = 64
# Texts of so many characters go into the index before all others.
LONG_TEXT = 1000


def text_digests(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None
) -> DataFrame:
    """row (unique), doc_id, n_chars and the SHA-256 digest of each text without its white space. Null is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        F.col(id_col).alias("doc_id"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
    )


def deduplicate(
    docs: DataFrame,
    index: str,
    batch: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = BUCKETS,
    row_col: str | None = None,
) -> DataFrame:
    """Decide which documents of a batch stay, and add their digests to the index table.

    A text already in the index from another batch drops all its copies. Otherwise the longest original stays, then the
    smallest id (null last), then the first row. Returns one row per document: row, doc_id, keep_id (id of the document
    that stays), group_size (equal texts in this batch), kept, text_sha256. Running a batch again under its name gives
    the same decisions and adds nothing, so a job that failed half-way can be repeated. row_col names a stored column of
    unique numbers to use as row.
    """
    rows = text_digests(docs, id_col, text_col, row_col).transform(checkpointed)
    _add_new(rows, index, batch, buckets)
    return _decided(rows, index, [batch])


def _add_new(rows: DataFrame, index: str, batch: str, buckets: int = BUCKETS) -> None:
    """Append the best row of every digest that the index doesn't hold yet."""
    spark = rows.sparkSession
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    best = rows.groupBy("digest").agg(F.min(order).alias("best"))
    fresh = best.select("digest", "best.doc_id", "best.row", F.lit(batch).alias("batch"))
    if spark.catalog.tableExists(index):
        fresh = fresh.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    fresh.repartition(buckets, "digest").write.mode("append").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(
        index
    )


def _decided(rows: DataFrame, index: str, batches: Sequence[str]) -> DataFrame:
    """What the index says about the rows, which it got in these batches."""
    winners = rows.sparkSession.table(index).select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("batch").alias("keep_batch")
    )
    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    return rows.join(sizes.join(winners, "digest"), "digest").select(
        "row",
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("keep_batch").isin(*batches) & (F.col("keep_row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents: of each group, the longest original stays, then the smallest id.

    Long texts enter the index first. What is in it stays, so the short ones need only the anti-join with it, and none of
    them can take the place of a longer original.
    """
    rows = text_digests(spark.read.parquet(f"{folder}/documents.parquet")).transform(checkpointed)
    index = f"text_digests_{uuid4().hex}"
    long = F.col("n_chars") >= LONG_TEXT
    _add_new(rows.where(long), index, "long")
    _add_new(rows.where(~long), index, "short")
    return _decided(rows, index, ["long", "short"]).drop("row")
