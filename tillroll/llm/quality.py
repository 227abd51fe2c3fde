"""Text quality classifier: random-indexing word vectors, pooled per document, and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import WHITE_SPACE, Words, hashed_words, mix

WORDS = 1 << 16
DIMENSIONS = 32
HIDDEN = 32
POOLED = 3 * DIMENSIONS + 1
TRAINING_DOCUMENTS = 6000
_NONZERO = 4
_WORDS_AT_ONCE = 1 << 16


def _terms(part: Words) -> np.ndarray:
    """Two vocabulary numbers for each word: its own, and that of its last two bytes, which unseen words share."""
    data = part.data.astype(np.uint64)
    last = data[part.ends - 1]
    before = np.where(part.ends - part.starts > 1, data[np.maximum(part.ends, 2) - 2], 0)
    endings = mix((before << np.uint64(8)) + last + np.uint64(1))
    half = np.uint64(WORDS // 2)
    return np.stack([part.hashes % half, endings % half + half]).astype(np.int64)


def context_sums(texts: pa.Array, index: np.ndarray) -> np.ndarray:
    """For each term, the sum of the index vectors of the two words on each side, over all its places. Whole numbers."""
    sums = np.zeros(index.shape, np.int64)
    # One more term, without a vector, parts the texts by two places, so that no word has neighbours in another text.
    index = np.vstack([index, np.zeros_like(index[:1])])
    for part in hashed_words(texts, WHITE_SPACE, lower=False):
        places = np.arange(len(part.hashes)) + 2 * part.text_of_word() + 2
        for own in _terms(part):
            line = np.full(len(own) + 2 * len(part.bounds) + 2, WORDS)
            line[places] = own
            for start in range(0, len(line) - 4, _WORDS_AT_ONCE):
                terms = line[start : start + _WORDS_AT_ONCE + 4]
                near = index[terms]
                context = near[:-4] + near[1:-3] + near[3:-1] + near[4:]
                words = np.flatnonzero(terms[2:-2] < WORDS)
                terms = terms[2:-2][words].astype(np.uint16)
                order = np.argsort(terms, kind="stable")
                first = np.flatnonzero(np.diff(terms[order].astype(np.int64), prepend=-1))
                if len(first):
                    sums[terms[order[first]]] += np.add.reduceat(context[words[order]], first, dtype=np.int32)
    return sums


def index_vectors(seed: int = 7) -> np.ndarray:
    """A sparse random vector for each term, with components from -4 to 4."""
    rng = np.random.default_rng(seed)
    index = np.zeros((WORDS, DIMENSIONS), np.int8)
    for _ in range(_NONZERO):
        index[np.arange(WORDS), rng.integers(0, DIMENSIONS, WORDS)] += rng.choice(np.array([-1, 1], np.int8), WORDS)
    return index


def word_vectors(docs: DataFrame, text_col: str = "text", seed: int = 7) -> np.ndarray:
    """Random indexing over all documents: each term learns the sum of its neighbours' index vectors, scaled to length 1.

    Every task adds up its own texts. What is shuffled and comes back has one row for each of the 65,536 terms, however
    many documents there are. The sums are whole numbers, so the split into tasks doesn't change them.
    """
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = index_vectors(seed), np.zeros((WORDS, DIMENSIONS), np.int64)
        for batch in batches:
            sums += context_sums(batch.column(0), index)
        used = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[used].T.copy())], ["term", *names])

    parts = docs.select(text_col).mapInArrow(run, "term long, " + ", ".join(f"{name} long" for name in names))
    found = parts.groupBy("term").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    vectors = np.zeros((WORDS, DIMENSIONS), np.float32)
    vectors[found["term"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pools of the word vectors of each text: mean, spread, mean change from word to word, and the number of words.

    Spread and change are small where words repeat. A text without words has zeros.
    """
    out = np.zeros((len(texts), POOLED), np.float32)
    for part in hashed_words(texts, WHITE_SPACE, lower=False):
        full = np.flatnonzero(part.counts)
        if not len(full):
            continue
        words, endings = _terms(part)
        values = vectors[words] + vectors[endings]
        n = part.counts[full][:, None]
        mean = np.add.reduceat(values, part.bounds[full]) / n
        square = np.add.reduceat(values * values, part.bounds[full]) / n
        change = np.abs(np.diff(values, axis=0, append=values[-1:]))
        change[part.bounds[full + 1] - 1] = 0  # from the last word of a text to the next text
        change = np.add.reduceat(change, part.bounds[full]) / np.maximum(n - 1, 1)
        out[part.first + full] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), change, np.log1p(n)])
    return out


@dataclass
class QualityModel:
    """A two-layer network over pooled vectors. Its logits are divided by a temperature fitted on rows set aside."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = (pooled(texts, self.vectors) - self.center) / self.scale
        return _sigmoid(_forward(x, self.layers)[1] / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, (hidden @ w2 + b2)[:, 0]


def fit(x: np.ndarray, labels: np.ndarray, vectors: np.ndarray, seed: int = 7, epochs: int = 60) -> QualityModel:
    """Fit on the pooled vectors x of labelled texts.

    Labels of one kind only, or none, give a constant score: their mean, or 0.5.
    """
    x = x if len(labels) else np.zeros((1, POOLED), np.float32)
    center, scale = x.mean(0), x.std(0) + 1e-3
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, np.sqrt(2 / HIDDEN), (HIDDEN, 1)),
        np.zeros(1),
    ]
    if len(np.unique(labels)) < 2:
        odds = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        layers = [np.zeros_like(w) for w in layers[:3]] + [np.array([np.log(odds / (1 - odds))])]
        return QualityModel(vectors, center, scale, layers, 1.0)

    x = (x - center) / scale
    order = rng.permutation(len(x))
    aside, train = order[: len(x) // 5], order[len(x) // 5 :]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            hidden, z = _forward(x[rows], layers)
            error = ((_sigmoid(z) - labels[rows]) / len(rows))[:, None]
            back = (error @ layers[2].T) * (hidden > 0)
            gradients = [x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, g, (m, v) in zip(layers, gradients, moments, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 3e-3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    z = _forward(x[aside], layers)[1]
    loss = {t: np.logaddexp(0, np.where(labels[aside] == 1, -z, z) / t).sum() for t in np.geomspace(0.25, 8, 41)}
    return QualityModel(vectors, center, scale, layers, float(min(loss, key=loss.get)) if len(aside) else 1.0)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Learn word vectors from all documents, and the network from at most max_documents labelled ones.

    These are chosen by a hash of their id. Labels are (doc_id, quality 0 or 1); other values and null ids are left out.
    """
    ids = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vectors = word_vectors(texts)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def pool(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pooled(texts, shared.value).ravel(), POOLED).cast(pa.list_(pa.float32()))

    # The texts stay where they are; the driver gets a hundred numbers for each.
    chosen = texts.join(F.broadcast(ids), "doc_id").limit(max_documents).select("doc_id", "quality", pool("text").alias("x"))
    rows = chosen.toArrow().combine_chunks().sort_by("doc_id")
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, POOLED)
    return fit(x, rows["quality"].to_numpy().astype(np.int64), vectors)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents with a column quality_score, 0 to 1, in place of any they had. A null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts).astype(float))

    # Only the texts go to Python and only the scores come back.
    return docs.withColumn("quality_score", score(F.col(text_col)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labels; held_out marks the other third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = score_quality(docs, train_quality_model(docs, labels))
    score = F.col("quality_score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
