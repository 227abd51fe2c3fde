"""Line-first cleaning: rules judge every line of a text, failing lines go, and texts that lose too much go whole.

A page saved as text mixes sentences with menus and notices. Judging lines keeps the sentences of such a page, where a
rule for whole documents would keep or drop both. Texts that consist of noise lose most of their lines and are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LOST = 0.5
# Limits for whole texts: fewest words, and the largest percentage of words in repeated runs of so many words.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
RUN_WORDS = 8

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# A line may have one mark for so many other characters. Prose has one for twenty to thirty, Chinese one for ten.
CHARS_PER_MARK = 6
# Separators between the entries of a menu or a path of links.
MENU_MARKS = 3

_SENTENCE_END = re.compile(r"""[.!?…。！？؟।]["'”’»)\]]*(?:\s|$)""")
_MARK = re.compile(r"""[!-/:-@\[-`{-~…。，、！？]""")
_MENU = re.compile(r"(?:^|\s)[|›»•·>/](?=\s|$)")
# Phrases of notices and buttons, in lower case.
NOTICES = (
    "all rights reserved",
    "©",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "privacy policy",
    "use cookies",
    "uses cookies",
    "accept cookies",
    "enable javascript",
    "requires javascript",
    "lorem ipsum",
    "click here",
    "read more",
    "sign up",
    "log in to",
    "newsletter",
    "skip to content",
    "page not found",
)


def keeps_line(line: str) -> bool:
    """Whether a line passes the rules on menus, notices and punctuation."""
    folded = line.lower()
    if any(map(folded.__contains__, NOTICES)) or len(_MENU.findall(line)) >= MENU_MARKS:
        return False
    return bool(_SENTENCE_END.search(line)) and len(_MARK.findall(line)) * CHARS_PER_MARK <= len(line)


def clean_lines(lines: list[str]) -> list[str]:
    """The lines that pass, each the first time it occurs. Empty lines stay where they part others."""
    seen: set[str] = set()
    kept = []
    for line in lines:
        if not line.strip(WHITE_SPACE):
            if kept and kept[-1]:
                kept.append("")
        elif line not in seen:
            seen.add(line)
            if keeps_line(line):
                kept.append(line)
    return kept[:-1] if kept and not kept[-1] else kept


def repeated_words(words: list[bytes], run: int = RUN_WORDS) -> int:
    """Words that lie in a run of `run` words (a power of two) which the text has twice or more, the first one included.

    Runs get numbers by doubling: equal numbers of both halves make equal numbers of the whole.
    """
    if len(words) <= run:
        return 0
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    if len(numbers) == len(words):
        return 0
    runs = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    size = 1
    while size < run:
        runs = np.unique(runs[:-size] * len(words) + runs[size:], return_inverse=True)[1]
        size *= 2
    again = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(again)] += again
    edges[run : run + len(again)] -= again
    return int((np.cumsum(edges) > 0).sum())


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_chars"]


def _judge(text: str) -> tuple[list[int], str]:
    words = text.encode().split()  # bytes part at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    clean = "\n".join(clean_lines(text.split("\n")))
    visible, clean_visible = (len(t) - sum(map(t.count, WHITE_SPACE)) for t in (text, clean))
    counts = [len(words), visible, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)]
    return [*counts, clean_visible], clean


def apply_line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Clean every text line by line and judge what is left.

    Returns one row per document: doc_id, n_words, word_chars (characters outside white space), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in repeated runs of eight), clean_chars (as word_chars, of the
    lines that pass), clean_text (these lines), base_failed (too few words, or too many in repeated runs) and kept, which
    also asks that at most max_lost of the characters went with the removed lines.

    A null or empty text has no words and fails. Rows that repeat an id are judged on their own. No row needs another, so
    nothing is shuffled, and memory follows the longest text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_judge(text.as_py() or "") for text in batch["text"]]
            counts = np.fromiter(chain.from_iterable(c for c, _ in found), np.int64).reshape(-1, len(_COUNTS))
            columns = [batch["doc_id"], *map(pa.array, counts.T.copy()), pa.array([t for _, t in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_COUNTS, "clean_text"])

    judged = rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in _COUNTS) + ", clean_text string")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    whole = F.col("clean_chars") >= (1 - max_lost) * F.col("word_chars")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & whole)


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the line rules find in all documents, and which of them stay."""
    return apply_line_rules(spark.read.parquet(f"{folder}/documents.parquet")).drop("clean_text")
