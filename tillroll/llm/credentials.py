"""Secrets in texts: single strings that betray themselves, and parts that only mean something together.

An access identifier, a random-looking string or a service address is harmless alone. When an identifier or an address
stands near a random-looking string, the parts make a usable credential and all of them are reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpointed, numbered

SCOPE_CHARS = 400

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts: 32 or more characters in one run; a named account; an address of a service.
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{32,}")
# Words and numbers in a row, as in the path of a file or a headline made into one.
_WORDS = re.compile(r"[+/_-]*(?:(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]*|[0-9]+)(?:[+/_-]+|\Z))+")
_ACCOUNT = re.compile(r"""(?:client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]{4,})""", re.I | re.A)
_ADDRESS = re.compile(r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s\"'<>]+", re.A)

KINDS = ["assign", "access", "hex", "secret", "account", "address"]
BASE_KINDS = 3
PARTS = "array<struct<start:long,kind:int,end:long,apart:boolean>>"


def _spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all single secrets and weak parts of a text, in code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _RANDOM.finditer(text):
        kinds = [any(c.isupper() for c in m[0]), any(c.islower() for c in m[0]), any(c.isdigit() for c in m[0])]
        if all(kinds) and len(set(m[0])) >= 12 and not _WORDS.fullmatch(m[0]):
            found.append((m.start(), 3, m.end()))
    found += [(m.start(), 4, m.end()) for m in _ACCOUNT.finditer(text)]
    found += [(m.start(), 5, m.end()) for m in _ADDRESS.finditer(text)]
    return sorted(found)


def _apart(spans: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each span, in text order, lies outside of all addresses but itself. A part of an address completes nothing."""
    end, apart = 0, []
    for start, kind, stop in spans:
        apart.append(start >= end)
        if KINDS[kind] == "address":
            end = max(end, stop)
    return apart


def _described(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


# A cheap test that holds for every text with any span above.
_HINT = r"(?i)password|passwd|secret|token|api_?key|akia|://|client_?id|account_?id|user_?name|login|[0-9a-f]{24}"
_LONG_RUN = r"[A-Za-z0-9+/_-]{32}"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch["text"], "")
        hints = pc.or_(pc.match_substring_regex(texts, _HINT), pc.match_substring_regex(texts, _LONG_RUN))
        spans = [_spans(text.as_py()) if hint else [] for text, hint in zip(texts, hints.to_pylist(), strict=True)]
        base = [[x for x in own if x[1] < BASE_KINDS] for own in spans]
        columns = {"row": batch["row"], "doc_id": batch["doc_id"]}
        for kind in range(BASE_KINDS):
            columns[f"n_{KINDS[kind]}"] = pa.array([sum(x[1] == kind for x in own) for own in base], pa.int64())
        columns["base_sha256"] = pa.array([hashlib.sha256(_described(own).encode()).hexdigest() for own in base])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("apart", pa.bool_())]))
        names = ("start", "kind", "end", "apart")
        parts = [[dict(zip(names, (*x, apart), strict=True)) for x, apart in zip(own, _apart(own), strict=True)] for own in spans]
        columns["parts"] = pa.array(parts, kind)
        yield pa.RecordBatch.from_pydict(columns)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    scope_chars: int = SCOPE_CHARS,
    row_col: str | None = None,
) -> DataFrame:
    """Secret spans of every document.

    Strong spans (assign, access, hex) always count. Weak ones count when a complementary part starts within scope_chars
    of them in the same text: a random-looking secret beside an account, access key or address, and the reverse. A part of
    an address completes neither this address nor another part. Each
    part looks only at its nearest neighbours in text order, so a text full of parts costs no more than sorting them.

    Returns row (unique), doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the strong spans) and secrets, an
    array of (start, kind number in KINDS, end) in code points, in text order. A null text is empty. Rows that repeat an
    id are scanned on their own. row_col names a stored column of unique numbers to use as row.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = docs.select(row.alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS[:BASE_KINDS])
    scanned = rows.mapInArrow(_scan, f"row long, doc_id {kind}, {counts}, base_sha256 string, parts {PARTS}")
    scanned = scanned.transform(checkpointed)

    parts = scanned.where(F.exists("parts", lambda p: p["kind"] >= BASE_KINDS)).select("row", F.inline("parts"))
    # What a part can complete: a key (assigned, hexadecimal or random) and a place to use it.
    key = F.when(F.col("apart") & F.col("kind").isin(0, 2, 3), F.col("start"))
    place = F.when(F.col("apart") & F.col("kind").isin(1, 4, 5), F.col("start"))
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    other = {
        name: F.coalesce(F.col("start") - F.last(part, True).over(before) <= scope_chars, F.lit(False))
        | F.coalesce(F.last(part, True).over(after) - F.col("start") <= scope_chars, F.lit(False))
        for name, part in (("near_key", key), ("near_place", place))
    }
    linked = (
        parts.withColumns(other)
        .where(
            (F.col("kind") < BASE_KINDS)
            | F.col("apart") & F.when(F.col("kind") == 3, F.col("near_place")).otherwise(F.col("near_key"))
        )
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("linked"))
    )
    strong = F.transform(
        F.filter("parts", lambda p: p["kind"] < BASE_KINDS),
        lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")),
    )
    return scanned.join(linked, "row", "left").select(
        *[c for c in scanned.columns if c != "parts"], F.coalesce("linked", strong).alias("secrets")
    )


def described(spans: str) -> F.Column:
    """kind:start:end of each span of an array column, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda p: F.concat_ws(":", F.get(names, p["kind"]), p["start"], p["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, as kind:start:end."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("spans", described("secrets")).drop("row", "secrets")


def _masked(text: str, spans: list[dict], mark: str) -> str:
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def mask_secrets(
    docs: DataFrame, text_col: str = "text", mark: str = "[secret]", row_col: str | None = None
) -> DataFrame:
    """The documents with each secret span of their texts replaced by a mark, and n_chars, if there, counted again.

    Overlapping spans are replaced as one. Texts without secrets, null ones included, stay as they are. row_col names a
    stored column of unique numbers; without one, the documents are numbered and stored first.
    """
    # Names that no column has, whatever the documents bring along.
    place, spans = (f"_{name}_{uuid4().hex}" for name in ("place", "spans"))
    rows = docs.withColumn(place, F.col(row_col)) if row_col else numbered(docs, place)
    found = find_secrets(rows.select(F.lit(0).alias("doc_id"), text_col, place), text_col=text_col, row_col=place)
    found = found.where(F.size("secrets") > 0).select(F.col("row").alias(place), F.col("secrets").alias(spans))
    joined = rows.join(found.hint("shuffle_hash"), place, "left")

    @F.arrow_udf("string")
    def masked_text(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array([text and _masked(text, own, mark) for text, own in zip(texts.to_pylist(), secrets.to_pylist(), strict=True)], pa.string())

    # Only texts with secrets go to Python.
    secret = F.col(spans).isNotNull()
    masked = joined.withColumn(
        text_col, F.when(secret, masked_text(F.when(secret, F.col(text_col)), F.col(spans))).otherwise(F.col(text_col))
    ).select(docs.columns)
    if "n_chars" in docs.columns:
        length = F.char_length(text_col).cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.col(text_col).isNull(), F.col("n_chars")).otherwise(length))
    return masked
