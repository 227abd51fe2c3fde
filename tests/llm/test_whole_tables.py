"""What the ready-made jobs say of a whole table of documents, against plain counts over the same rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.llm import credentials, dedup, language_model, licenses, quality


@pytest.fixture(scope="module")
def texts(odd):
    table = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"])
    return {i: text or "" for i, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_license_phrases(spark, odd, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in licenses.document_licenses(spark, odd).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected
        assert labels <= set(r.labels.split(","))


def test_strong_secrets(spark, odd, texts):
    assigned = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    total = 0
    for r in credentials.document_secrets(spark, odd).collect():
        text = texts[r.doc_id]
        found = [(m.start(), 0, "assign", m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        kinds = Counter(kind for _, _, kind, _ in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(","))
        total += len(spans)
    assert total


def test_copies(spark, odd, texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(doc_id)
    expected = set()
    for text, own in groups.items():
        keep = min(own, key=lambda i: (-len(texts[i]), i))
        expected |= {(i, keep, len(own), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in own}
    assert {tuple(r) for r in dedup.exact_copies(spark, odd).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == expected


def test_a_short_copy_never_replaces_a_long_original(spark, tmp_path):
    # Made up for the test: copies that differ in white space only, on both sides of the length that parts the batches.
    size = dedup.LONG_TEXT
    texts = {5: "a" * (size - 1), 6: "a" * (size - 1) + " ", 7: " " + "a" * (size - 1), 3: "b", 4: " b", 8: None, 9: " "}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = dedup.exact_copies(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        5: (6, 3, False), 6: (6, 3, True), 7: (6, 3, False), 3: (4, 2, False), 4: (4, 2, True), 8: (9, 2, False), 9: (9, 2, True),
    }


def test_word_frequencies(spark, odd, texts):
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None] for i, text in texts.items()}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total, distinct = counts.total(), len(counts)
    for r in language_model.document_scores(spark, odd).collect():
        own = tokens[r.doc_id]
        expected = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9)


def test_held_out_texts_score_better_than_by_word_frequencies(spark):
    found = language_model.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out")
    base, score = found.agg(F.avg("base_score"), F.avg("score")).first()
    assert score > base


def test_quality_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = quality.document_quality(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right")
    by_label = found.join(labels, "doc_id").groupBy("quality").agg(right).collect()
    assert len(by_label) == 2
    assert min(r.right for r in by_label) > 0.95
