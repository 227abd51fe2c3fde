"""SentencePiece encoding and decoding, with giant texts encoded in parallel.

The model merges byte pairs, so a text has exactly one valid segmentation: the one in which every two neighbouring pieces
would also come out side by side if they were encoded alone. That makes encoding a shortest-path problem whose steps score
0 if valid and minus infinity if not. A giant text is cut into chunks anywhere. Each chunk yields a matrix of scores from
the pieces that may cross its left edge to those that may cross its right edge; the matrices combine by the max-plus
product, which is associative; the product's path gives the piece at every edge, and then each chunk is traced on its own.

White space starts a new piece, so only the text between an edge and the nearest white space needs the search. The
library encodes all that lies between.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.session import checkpointed

CHUNK_CHARS = 1 << 15
SPACE = "▁"


class Pieces:
    """A byte-pair model whose pieces hold white space only at their start or alone."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        usual = [i for i in range(len(self.model)) if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))]
        self.ids = {self.model.id_to_piece(i): i for i in usual}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.merged = lru_cache(1 << 16)(self._merged)

    def _merged(self, text: str) -> tuple[str, ...]:
        """Merge the pair of best score, leftmost first, until no pair is a piece."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return tuple(parts)
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, left: str, right: str) -> bool:
        return self.merged(left + right) == ((left, right) if left else (right,))

    def next_pieces(self, text: str, at: int, left: str) -> Iterator[str]:
        """Pieces that may stand at a place after another one. A character without a piece stands alone."""
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            piece = text[at:end]
            if (end == at + 1 or piece in self.ids) and self.follows(left, piece):
                yield piece

    def encode_piece(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def trace(self, text: str, start: int, left: str, stop: int) -> dict[tuple[str, int], list[str]]:
        """Valid pieces from start, after the piece left, until stop is reached or crossed.

        Returns the pieces by (last piece, its end).
        """
        if start >= stop:
            return {(left, start): []}
        back: dict[tuple[str, int], tuple[str, int] | None] = {(left, start): None}
        queue: dict[int, list[tuple[str, int]]] = {start: [(left, start)]}
        done = []
        for at in range(start, stop):
            for state in queue.pop(at, ()):
                for piece in self.next_pieces(text, at, state[0]):
                    after = (piece, at + len(piece))
                    if after not in back:
                        back[after] = state
                        (done if after[1] >= stop else queue.setdefault(after[1], [])).append(after)
        out = {}
        for end in done:
            path, state = [], end
            while (before := back[state]) is not None:
                path.append(state[0])
                state = before
            out[end] = path[::-1]
        return out

    def between(self, text: str) -> list[int]:
        """Ids of a text that starts and ends where white space parts pieces."""
        if not text:
            return []
        ids = self.model.encode(text[1:].replace(SPACE, " ") if text[0] == SPACE else text)
        return ids if text[0] == SPACE else ids[1:]

    def breaks(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """First and last place in (start, stop) where white space follows something else."""
        first = start
        while (first := text.find(SPACE, first + 1, stop)) > 0 and text[first - 1] == SPACE:
            pass
        if first < 0:
            return None
        last = stop
        while text[last := text.rfind(SPACE, first, last)] and last > first and text[last - 1] == SPACE:
            pass
        return first, last

    def edge_scores(self, text: str, start: int, stop: int, end: bool) -> dict[tuple, set[tuple]]:
        """The matrix of a chunk text[start:stop]: for each piece across its left edge, those it allows at the right one.

        A state is (piece, characters of it beyond the edge). Scores of minus infinity are left out.
        """
        edges = self._across(text, start) if start else [("", 0)]
        inner = self.breaks(text, start, stop)
        right = None
        if inner:
            right = self._ends(self.trace(text, inner[1], "", stop), stop, end)
        matrix = {}
        for piece, beyond in edges:
            if inner:
                reached = beyond <= inner[0] - start and self.trace(text, start + beyond, piece, inner[0])
                matrix[piece, beyond] = right if reached else set()
            elif start + beyond > stop:
                matrix[piece, beyond] = {(piece, start + beyond - stop)}
            else:
                matrix[piece, beyond] = self._ends(self.trace(text, start + beyond, piece, stop), stop, end)
        return {state: after for state, after in matrix.items() if after}

    def _across(self, text: str, edge: int) -> list[tuple[str, int]]:
        found = []
        for start in range(max(0, edge - self.longest), edge):
            for stop in range(edge, min(start + self.longest, len(text)) + 1):
                piece = text[start:stop]
                if (stop == start + 1 or piece in self.ids) and self.follows("", piece):
                    found.append((piece, stop - edge))
        return found

    @staticmethod
    def _ends(paths: dict, stop: int, end: bool) -> set[tuple]:
        return {(piece, at - stop) for piece, at in paths if not end or at == stop}

    def encode_chunk(self, text: str, start: int, stop: int, left: tuple, right: tuple) -> list[int]:
        """Ids of the pieces that start in text[start:stop], between the pieces known at its edges."""
        at = start + left[1]
        inner = self.breaks(text, start, stop)
        goal = (right[0], stop + right[1])
        if not inner:
            pieces = self.trace(text, at, left[0], stop)[goal] if at < stop else []
            return [i for piece in pieces for i in self.encode_piece(piece)]
        head = next(iter(self.trace(text, at, left[0], inner[0]).values()))
        tail = self.trace(text, inner[1], "", stop)[goal]
        return [
            *(i for piece in head for i in self.encode_piece(piece)),
            *self.between(text[inner[0] : inner[1]]),
            *(i for piece in tail for i in self.encode_piece(piece)),
        ]


def combine(a: dict, b: dict) -> dict:
    """Max-plus product of two chunks' matrices, whose scores are 0 where an entry stands."""
    return {state: after for state, middle in a.items() if (after := set().union(*(b.get(m, ()) for m in middle)))}


def edge_path(matrices: list[dict]) -> list[tuple]:
    """The state at every edge of a text, from the matrices of its chunks."""
    suffixes = [matrices[-1]]
    for matrix in reversed(matrices[:-1]):
        suffixes.append(combine(matrix, suffixes[-1]))
    suffixes.reverse()
    path = [("", 0)]
    for matrix, rest in zip(matrices, [*suffixes[1:], None], strict=True):
        path.append(next(state for state in sorted(matrix[path[-1]]) if rest is None or state in rest))
    return path


_CHUNK = "row long, chunk int, text string, start int, stop int, last boolean"
_CHUNK_TYPES = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]


def _encode_chunks(chunks: DataFrame, model: bytes) -> DataFrame:
    """(row, ids, chunks) of giant texts, from their chunks with some text around each."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            matrices = []
            for x in batch.to_pylist():
                matrix = pieces.edge_scores(x["text"], x["start"], x["stop"], x["last"])
                matrices.append(json.dumps([[state, sorted(after)] for state, after in matrix.items()]))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["chunk"], pa.array(matrices, pa.string())], ["row", "chunk", "matrix"])

    def path(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        matrices = [{tuple(s): {tuple(a) for a in after} for s, after in json.loads(m)} for m in table["matrix"].to_pylist()]
        edges = pa.array([json.dumps(edge) for edge in edge_path(matrices)])
        return table.select(["row", "chunk"]).append_column("left", edges[:-1]).append_column("right", edges[1:])

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            own = [
                pieces.encode_chunk(x["text"], x["start"], x["stop"], tuple(json.loads(x["left"])), tuple(json.loads(x["right"])))
                for x in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["chunk"], pa.array(own, pa.list_(pa.int32()))], ["row", "chunk", "ids"])

    edges = (
        chunks.mapInArrow(scores, "row long, chunk int, matrix string")
        .groupBy("row")
        .applyInArrow(path, "row long, chunk int, left string, right string")
    )
    parts = chunks.join(edges, ["row", "chunk"]).mapInArrow(ids, "row long, chunk int, ids array<int>")
    joined = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return parts.groupBy("row").agg(F.flatten(F.transform(joined, lambda x: x["ids"])).alias("ids"), F.count("*").cast("int").alias("chunks"))


def encode_texts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Piece ids of every text: row (unique), doc_id, ids and the number of chunks it was encoded in.

    Texts of more than chunk_chars characters are encoded in chunks on several machines. The ids are those that the
    library gives for the whole text. A null or empty text has no ids. Rows that repeat an id are encoded one by one.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    giant = F.char_length("text") > chunk_chars
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text)
    # Giant and other texts are read in separate passes, which may number them differently: odd and even never meet.
    rows = rows.withColumn("row", 2 * F.col("row") + giant.cast("long"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = SentencePieceProcessor(model_proto=model).encode
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                ids = pa.array(encode(part["text"].to_pylist(), num_threads=1), pa.list_(pa.int32()))
                one = pa.array(np.ones(part.num_rows, np.int32))
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], ids, one], ["row", "doc_id", "ids", "chunks"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            for place, (row, text) in enumerate(zip(batch["row"].to_pylist(), batch["text"], strict=True)):
                text = pieces.model.normalize(text.as_py())
                chunks = []
                for k, at in enumerate(range(0, len(text), chunk_chars)):
                    first, stop = max(0, at - pieces.longest), min(at + chunk_chars, len(text))
                    around = text[first : stop + pieces.longest]
                    chunks.append((row, k, around, at - first, stop - first, stop == len(text)))
                columns = [pa.array(c, t) for c, t in zip(zip(*chunks, strict=True), _CHUNK_TYPES, strict=True)]
                doc_id = batch["doc_id"].take(pa.array([place] * len(chunks)))
                yield pa.RecordBatch.from_arrays([*columns, doc_id], ["row", "chunk", "text", "start", "stop", "last", "doc_id"])

    short = rows.where(~giant).mapInArrow(whole, f"row long, doc_id {kind}, ids array<int>, chunks int")
    giants = rows.where(giant)
    chunks = giants.mapInArrow(cut, f"{_CHUNK}, doc_id {kind}").repartition("row", "chunk").transform(checkpointed)
    return short.union(chunks.where("chunk = 0").select("row", "doc_id").join(_encode_chunks(chunks, model), "row"))


def decode_ids(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """The rows with a column text in place of the ids. Null or no ids give an empty text.

    White space and all characters come back as they were, but for the character U+2581, which the model uses for a space.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    kept = [f for f in encoded.schema if f.name not in (ids_col, "text")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = SentencePieceProcessor(model_proto=model).decode
        for batch in batches:
            texts = []
            for k in range(0, batch.num_rows, 256):  # lists of numbers are large in Python
                lists = batch[ids_col].slice(k, 256).fill_null([])
                ids = lists.flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
                texts += [decode(ids[a:b]) if b > a else "" for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(texts, pa.string())], [*names, "text"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string"])
    return encoded.select(*names, ids_col).mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded with the model in TOKENIZER_DIR and decoded again.

    ids_hash identifies the ids; text_crc32 is that of the decoded text, to be held against the original's.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path)
    sized = encoded.select("doc_id", "chunks", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "ids")
    return decode_ids(sized, path).withColumn("text_crc32", F.crc32("text")).drop("text")
