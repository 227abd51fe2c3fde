"""Packing of tokenised documents into sequences of equal length and similar training cost."""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 1 << 21
END_ID = 1
_CACHED_WORDS = 500_000
_ENDING = b".,;:!?%$&*#|"


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, encoded on first use.

    White space always parts tokens in the word vocabulary, and so does the place between an ASCII letter or digit and
    the punctuation after it; so a text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.encode = tokenizer.encode
        self.model = tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_ENDING)
        if word.isalpha() and word.islower():  # bytes: ASCII letters only
            ids = array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        elif core and core != word and core[-1:].isalnum():
            ids = self[core] + self[word[len(core) :]]
        else:
            ids = array("I", self.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > _CACHED_WORDS:
            self.clear()
        data = text.encode()
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split()))


@lru_cache(1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The words that this Python process has met so far; tasks that it runs later use them again."""
    return WordIds(tokenizer_json)


def cost(tokens: int) -> float:
    """Training cost of a piece: a part linear in its tokens and attention, which grows with their square."""
    return tokens + tokens * tokens / SEQUENCE_TOKENS


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of the pieces of a block of documents.

    Whole sequences are cut off long documents first. What is left goes, longest first, to the sequence of lowest cost
    that has room, and is cut where the room ends. The sequences hold exactly all tokens: full ones, and at the end one
    for each power of two that makes up the rest, so none needs padding.
    """
    rest = []
    sequence = 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):
            yield doc, start, size, sequence, 0
            sequence += 1
        if n % size:
            rest.append((n % size, doc))
    total = sum(n for n, _ in rest)
    rooms = [size] * (total // size) + [1 << b for b in reversed(range(size.bit_length())) if total % size >> b & 1]
    # A short sequence starts with the cost of the tokens that it can't take.
    open_ = [(cost(size - room), sequence + k, room) for k, room in enumerate(rooms)]
    used = dict.fromkeys(range(sequence, sequence + len(rooms)), 0)
    heapq.heapify(open_)
    for n, doc in sorted(rest, key=lambda x: (-x[0], x[1])):
        start = lengths[doc] - n
        while n:
            spent, k, room = heapq.heappop(open_)
            part = min(n, room)
            yield doc, start, part, k, used[k]
            used[k] += part
            start, n = start + part, n - part
            if room > part:
                heapq.heappush(open_, (spent + cost(part), k, room - part))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens.

    Each partition packs its documents in blocks of about block_tokens (a longer document is a block of its own), so no
    data is shuffled and memory stays bounded. A document's tokens are its ids and an end id; a null or empty text has
    the end id alone. Rows that repeat an id are packed one by one.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        end = array("I", [END_ID]).tobytes()
        first = TaskContext.get().partitionId() << 40

        def block(doc_ids: list, tokens: list[bytes]) -> pa.RecordBatch:
            nonlocal first
            found, last = [], 0
            for doc, start, n, sequence, offset in pack([len(x) // 4 for x in tokens]):
                crc = zlib.crc32(memoryview(tokens[doc])[4 * start : 4 * (start + n)])
                found.append((doc, start, n, crc, len(tokens[doc]) // 4, first + sequence, offset))
                last = max(last, sequence)
            first += last + 1
            doc, *columns = zip(*found, strict=True)
            taken = pa.array(doc_ids, id_type).take(pa.array(doc))
            return pa.RecordBatch.from_arrays([taken, *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *names])

        doc_ids, tokens, held = [], [], 0
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id.as_py())
                tokens.append(words.of(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= block_tokens:
                    yield block(doc_ids, tokens)
                    doc_ids, tokens, held = [], [], 0
        if tokens:
            yield block(doc_ids, tokens)

    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with the word vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
