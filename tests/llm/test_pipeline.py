"""The corpus pipeline on small documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string"


@pytest.fixture
def renumbered(spark, monkeypatch):
    """Row numbers that differ in each pass, as when a table is split anew between two of them."""
    place = F.monotonically_increasing_id
    monkeypatch.setattr(F, "monotonically_increasing_id", lambda: place() + F.unix_micros(F.now()))


def test_different_texts_stay_whatever_their_ids(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = ["one text of its own", "another text, without an id", long, long + " end", "", None]
    rows = [(doc_id, text) for doc_id in (None, 7) for text in texts[:2]] + [(None, text) for text in texts[2:]]
    rows += [(7, "a third text under the same id")]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    expected = [*texts[:3], *texts[4:], "a third text under the same id"]
    assert sorted(r.text or "" for r in kept) == sorted(t or "" for t in expected)
