"""Language-model scores: context-tree weighting over bytes, beside a smoothed word-frequency baseline.

Each byte is eight binary decisions. A decision has a count of zeros and ones in every context of none to five bytes
before it, a Krichevsky-Trofimov estimate from each count, and a weighted mix of all depths, as context-tree weighting
gives after reading the whole training text. The counts are one row for each context and byte, so they grow with the
corpus. Spark mixes them for each two-byte context on its own. Scoring looks frequent rows up and joins the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import LOWER, WHITE_SPACE, hashed_words, mix, text_slices
from tillroll.session import checkpointed

DEPTH = 5
# Contexts of so many bytes make a first tree; below each of them hangs a tree of the longer contexts.
TOP = 2
# A context holds whole bytes.
CONTEXT_BITS = 8
# A byte that UTF-8 never uses ends each text, and stands before it.
END = 0xFF
# At most so many of the most frequent words, and of bytes in context, are at hand while scoring; the others are joined.
FREQUENT_WORDS = 1 << 19
FREQUENT_STEPS = 1 << 21
_FLUSH = 1 << 23
END_WORD = 0


def _steps(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, context * 256 + byte for each byte and end, bounds of each text in them).

    The newest byte of a context is in its highest bits.
    """
    for first, data, bounds in text_slices(texts):
        n = len(bounds) - 1
        padded = np.full(len(data) + DEPTH * (n + 1), END, np.uint8)
        inside = np.ones(len(padded), bool)
        starts = bounds + DEPTH * np.arange(1, n + 2)
        for k in range(DEPTH):
            inside[starts - DEPTH + k] = False
        padded[inside] = LOWER[data]
        inside[starts[1:] - DEPTH] = True  # the end counts, the rest of the padding doesn't
        key = padded.astype(np.int64)
        newest = key.copy()
        for k in range(1, DEPTH + 1):
            key[k:] |= newest[:-k] << (8 + CONTEXT_BITS * (DEPTH - k))
        yield first, key[inside], bounds + np.arange(n + 1)


class _Tally:
    """Keys held until there are enough of them to count."""

    def __init__(self, of_word: bool, trained: bool = True):
        self.of_word, self.trained, self.held, self.size = of_word, trained, [], 0

    def add(self, keys: np.ndarray, limit: int = _FLUSH) -> Iterator[pa.RecordBatch]:
        self.held.append(keys)
        self.size += len(keys)
        if self.size >= limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            keys, n = np.unique(np.concatenate(self.held), return_counts=True)
            self.held, self.size = [], 0
            columns = [np.full(len(keys), self.of_word), keys.view(np.int64), n * self.trained]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "key", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of words (by hash) and of bytes in context, as far as each task has read.

    Bytes in context of other texts have rows too, with a count of 0, since they need a probability.
    """
    words, steps, others = _Tally(True), _Tally(False), _Tally(False, trained=False)
    for batch in batches:
        training = batch["training"]
        texts = batch["text"].filter(training)
        for part in hashed_words(texts, WHITE_SPACE):
            yield from words.add(part.hashes)
        yield from words.add(np.full(len(texts), END_WORD, np.uint64))
        for _, keys, _ in _steps(texts):
            yield from steps.add(keys)
        for _, keys, _ in _steps(batch["text"].filter(pc.invert(training))):
            yield from others.add(keys)
    for tally in (words, steps, others):
        yield from tally.flush()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0: Stirling's series, eight steps further on."""
    product = np.ones_like(x)
    for k in range(8):
        product *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def context_tree(keys: np.ndarray, n: np.ndarray, depth: int, root: np.ndarray | None = None) -> np.ndarray:
    """Chance of each of the eight bits of each byte in its context, shape (8, keys).

    keys are distinct, context * 256 + byte, and n their counts. Contexts are shortened depth times. The shortest ones
    predict by their own counts, or as root says, which has the shape of the result. A context without counts leaves the
    decision to the next shorter one.
    """
    chances = np.empty((8, len(keys)))
    for bit in range(8):
        one = (keys >> (7 - bit) & 1).astype(bool)
        nodes, first, at = np.unique(keys >> (8 - bit), return_index=True, return_inverse=True)
        total, ones = np.bincount(at, n, len(nodes)), np.bincount(at, n * one, len(nodes))
        path = np.arange(len(nodes))
        weighted = chance = seen = None
        for level in range(depth + 1):
            if level:  # forget the oldest byte
                shorter = nodes >> (CONTEXT_BITS + bit) << bit | nodes & ((1 << bit) - 1)
                nodes, up = np.unique(shorter, return_inverse=True)
                total, ones, split = (np.bincount(up, v, len(nodes)) for v in (total, ones, weighted))
                path = up[path]
            estimate = _log_gamma(total - ones + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(total + 1)
            own = ((ones + 0.5) / (total + 1))[path]
            if level == depth and root is not None:
                own = np.where(one, root[bit], 1 - root[bit])[first]
            if level:
                weighted = np.logaddexp(estimate, split) - np.log(2)
                stay = np.exp(estimate - np.log(2) - weighted)[path]
                chance = np.where(seen, stay * own + (1 - stay) * chance, own)
            else:
                weighted, chance = estimate, own
            seen = (total > 0)[path]
        chances[bit] = np.where(one, chance[at], 1 - chance[at])
    return chances


def _step_model(steps: DataFrame) -> DataFrame:
    """log10 probability (value) of each byte in its context, from their counts (key, n)."""
    deeper = CONTEXT_BITS * (DEPTH - TOP)
    top = F.shiftright("key", 8 + deeper)
    # One row for each three bytes in a row that any text has: 2**24 at the very most, and a small part of that in UTF-8.
    short = steps.groupBy((top * 256 + F.col("key").bitwiseAND(255)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = short.sort_by("key")
    short_keys = short["key"].to_numpy()
    tree = context_tree(short_keys, short["n"].to_numpy(), TOP).astype(np.float32)
    roots = steps.sparkSession.sparkContext.broadcast((short_keys, tree))

    def weigh(rows: pa.Table) -> pa.Table:
        keys, n = rows["key"].to_numpy(), rows["n"].to_numpy()
        known, chances = roots.value
        root = chances[:, np.searchsorted(known, (keys >> (8 + deeper)) << 8 | keys & 255)].astype(float)
        value = np.log10(context_tree(keys, n, DEPTH - TOP, root)).sum(0)
        return pa.table({"key": keys, "n": n, "value": value})

    # A group has one row for each byte after each run of five that ends in the same two, however often they occur.
    return steps.groupBy(top.alias("top")).applyInArrow(weigh, "key long, n long, value double")


def _frequent(model: DataFrame, limit: int) -> tuple[tuple[np.ndarray, np.ndarray], DataFrame]:
    """The most frequent rows, at most limit, as arrays of sorted keys and their values; and all other rows."""
    sizes = model.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).toArrow()
    reach = np.flatnonzero(np.cumsum(sizes["rows"].to_numpy()) <= limit)
    least = sizes["n"][int(reach[-1])].as_py() if len(reach) else 1 << 62
    rows = model.where(F.col("n") >= least).select("key", "value").toArrow()
    keys = rows["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return (keys[order], rows["value"].to_numpy()[order]), model.where(F.col("n") < least)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each key is in the table, its value or 0)."""
    own, values = table
    if not len(own):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    distinct, at = np.unique(keys, return_inverse=True)  # sorted keys are found several times faster
    place = np.minimum(np.searchsorted(own, distinct), len(own) - 1)
    known = own[place] == distinct
    return known[at], np.where(known, values[place], 0.0)[at]


_SUMS = {"n_tokens": pa.int64(), "n_known": pa.int64(), "frequent": pa.float64(), "n_bytes": pa.int64(), "score": pa.float64()}


def _score(words: tuple, steps: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text a row with its sums so far, and a row for each distinct key whose value is still to be joined."""
    names = ["row", "doc_id", "word", "key", "times", *_SUMS]

    def missing(of_word: bool, rows: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(keys):
            order = np.lexsort((keys, rows))
            rows, keys = rows[order], keys[order]
            first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])])
            times = np.diff(np.r_[first, len(keys)])
            columns = [pa.array(rows[first]), pa.nulls(len(first), batch["doc_id"].type), pa.array(np.full(len(first), of_word))]
            columns += [pa.array(keys[first].view(np.int64)), pa.array(times), *(pa.nulls(len(first), t) for t in _SUMS.values())]
            yield pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        rows = batch["row"].to_numpy()
        n = len(rows)
        n_tokens, n_known, frequent, n_bytes, score = (np.zeros(n, t.to_pandas_dtype()) for t in _SUMS.values())
        for part in hashed_words(batch["text"], WHITE_SPACE):
            own = slice(part.first, part.first + len(part.counts))
            text = part.text_of_word()
            known, values = _look_up(words, part.hashes)
            n_tokens[own] = part.counts + 1
            n_known[own] = np.bincount(text[known], minlength=len(part.counts))
            frequent[own] = np.bincount(text, values, len(part.counts))
            yield from missing(True, rows[part.first + text[~known]], part.hashes[~known])
        for first, keys, bounds in _steps(batch["text"]):
            own = slice(first, first + len(bounds) - 1)
            known, values = _look_up(steps, keys.view(np.uint64))
            score[own] = np.add.reduceat(values, bounds[:-1])
            n_bytes[own] = np.diff(bounds)
            if not known.all():
                yield from missing(False, np.repeat(rows[own], n_bytes[own])[~known], keys[~known])
        # The key of such a row only spreads the rows evenly.
        columns = [batch["row"], batch["doc_id"], pa.nulls(n, pa.bool_()), pa.array(mix(rows.astype(np.uint64)).view(np.int64))]
        columns += [pa.nulls(n, pa.int64()), *map(pa.array, (n_tokens, n_known, frequent, n_bytes, score))]
        yield pa.RecordBatch.from_arrays(columns, names)


def score_texts(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_words: int = FREQUENT_WORDS,
    frequent_steps: int = FREQUENT_STEPS,
) -> DataFrame:
    """Score every text with models learned from the rows where training is true.

    Texts are read with A-Z in lower case. Returns row (unique), doc_id, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (log10 probability by add-one word frequencies), score (log10 probability
    of the bytes and the end by context-tree weighting) and bits_per_byte. A null text is empty: it has only its end.
    Without training rows every byte has a chance of 1/256. Rows that repeat an id are scored on their own.
    """
    text = F.col(text_col).alias("text")
    counts = (
        docs.select(text, F.coalesce(training, F.lit(False)).alias("training"))
        .mapInArrow(_count, "word boolean, key long, n long")
        .groupBy("word", "key")
        .agg(F.sum("n").alias("n"))
        .transform(checkpointed)
    )
    words = counts.where("word").select("key", "n", F.log10(F.col("n") + 1).alias("value"))
    is_end = F.col("key") == END_WORD
    total, distinct, end = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(is_end, F.col("n"))), F.lit(0))
    ).first()
    steps = _step_model(counts.where(~F.col("word")).select("key", "n")).transform(checkpointed)
    (known_words, rare_words), (known_steps, rare_steps) = _frequent(words, frequent_words), _frequent(steps, frequent_steps)
    model = docs.sparkSession.sparkContext.broadcast((known_words, known_steps))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    sums = "times long, n_tokens long, n_known long, frequent double, n_bytes long, score double"
    scored = rows.mapInArrow(lambda batches: _score(*model.value, batches), f"row long, doc_id {kind}, word boolean, key long, {sums}")
    rare = rare_words.withColumn("word", F.lit(True)).unionByName(rare_steps.withColumn("word", F.lit(False))).drop("n")
    joined = scored.join(rare, ["word", "key"], "left")

    def late(of_word: bool, what: Column) -> Column:
        found = F.col("value").isNotNull() & (F.col("word") == of_word)
        return F.coalesce(F.sum(F.when(found, what)), F.lit(0))

    value = F.col("times") * F.col("value")
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            (F.max("n_known") + late(True, F.col("times")) + int(end > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.max("frequent") + late(True, value)).alias("logs"),
            F.max("n_bytes").alias("n_bytes"),
            (F.max("score") + late(False, value)).alias("score"),
        )
        .select(
            "row",
            "doc_id",
            "n_tokens",
            "n_known",
            "train_tokens",
            (F.col("logs") + float(np.log10(end + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
            "score",
            (-F.col("score") / np.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them; held_out marks the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, ~held_out).drop("row").withColumn("held_out", held_out)
