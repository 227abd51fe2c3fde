"""License notices in texts, found by diagonal voting.

Every run of three words in every text is joined, by hash, to the places where it stands in a set of template notices.
All runs of one copied passage have the same offset between text and template: they lie on one diagonal. Votes are
counted per diagonal, neighbouring diagonals are merged, since a word added or left out moves the rest of a notice to the
next one. A merged span that covers enough of its template is then verified: it must have the words that name the
license, and none that make it another one. Where verified spans overlap, the best one counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import NOT_ALPHANUMERIC, gram_hashes, hashed_words
from tillroll.session import checkpointed

GRAM = 3
MAX_DRIFT = 8
MIN_COVER = 0.6

# Words that tell licenses apart, spellings of one meaning together. A notice must have those of its template.
MARKS = [
    ("noncommercial", "commercial"),
    ("sharealike", "alike"),
    ("noderivatives", "noderivs", "derivatives", "derivs"),
    ("affero",),
    ("lesser", "library"),
    ("gnu",),
    ("creative",),
    ("apache",),
    ("mozilla",),
    ("2",),
]
# Marks that make another license of a template without them, if it has the word on the left; the first does so always.
_CHANGES = {"": MARKS[:1], "creative": MARKS[1:3], "gnu": MARKS[3:5]}
# A word put in or changed stands at most so many words from a run that is as in the template.
_NEAR = 2

# Phrases that name a license wherever they stand, whole and in this order.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or characteristic sentences of public licenses and of the notices that refer to them.
NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
}


def template_grams(phrases: dict[str, str], notices: dict[str, list[str]], k: int = GRAM) -> list[tuple]:
    """(gram hash, template number, position, grams, label, whether a phrase, marks needed, marks to check) of all."""
    texts = [(text, label, True) for text, label in phrases.items()]
    texts += [(text, label, False) for label, own in notices.items() for text in own]
    found = []
    for number, (text, label, phrase) in enumerate(texts):
        words = set(re.findall(r"[0-9a-z]+", text.lower()))
        needed = sum(1 << bit for bit, mark in enumerate(MARKS) if words & set(mark))
        changes = [mark for word, marks in _CHANGES.items() if not word or word in words for mark in marks]
        checked = needed | sum(1 << MARKS.index(mark) for mark in changes)
        for part in hashed_words(pa.array([text]), NOT_ALPHANUMERIC):
            grams = gram_hashes(part.hashes, k).view(np.int64).tolist()
            if not grams:
                raise ValueError(f"a template needs {k} words or more: {text}")
            found += [(gram, number, place, len(grams), label, phrase, needed, checked) for place, gram in enumerate(grams)]
    return found


def _marks_near(hashes: np.ndarray, text: np.ndarray, marks: dict[int, int]) -> np.ndarray:
    """For the run of words from each place, the marks in it, and those of each of _NEAR words on both sides in the same text.

    The marks of one word are len(MARKS) bits: first those of the run, then of the words before it, then of those after it.
    """
    near = np.zeros(len(hashes), np.int64)
    at = np.flatnonzero(np.isin(hashes, np.array(list(marks), np.uint64)))
    bits = np.array([marks[h] for h in hashes[at].tolist()], np.int64)
    for shift in range(-_NEAR, GRAM + _NEAR):
        place = at - shift
        inside = (place >= 0) & (place < len(near))
        inside[inside] = text[place[inside]] == text[at[inside]]
        word = -shift if shift < 0 else 0 if shift < GRAM else _NEAR + shift - GRAM + 1
        near[place[inside]] |= bits[inside] << len(MARKS) * word
    return near


def _marks_that_count() -> Column:
    """The marks of a run, and of words beside it as far as its template goes on there; what stands outside doesn't count."""
    word = [F.shiftright("marks", len(MARKS) * i).bitwiseAND((1 << len(MARKS)) - 1) for i in range(2 * _NEAR + 1)]
    found = word[0]
    for i in range(1, _NEAR + 1):
        found = found.bitwiseOR(F.when(F.col("at") >= i, word[i]).otherwise(0))
        found = found.bitwiseOR(F.when(F.col("at") + i < F.col("grams"), word[_NEAR + i]).otherwise(0))
    return found


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text a row with its number of words, and a row for each run of words with its place and hash."""
    names = ["row", "doc_id", "n_words", "place", "gram", "marks"]
    spellings = [(word, 1 << bit) for bit, mark in enumerate(MARKS) for word in mark]
    marks = {}
    for word, bit in spellings:
        for part in hashed_words(pa.array([word]), NOT_ALPHANUMERIC):
            marks[int(part.hashes[0])] = bit
    for batch in batches:
        rows = batch["row"].to_numpy()
        none = pa.nulls(len(rows), pa.int64())
        n_words = np.zeros(len(rows), np.int64)
        for part in hashed_words(batch["text"], NOT_ALPHANUMERIC):
            n_words[part.first : part.first + len(part.counts)] = part.counts
            text = part.text_of_word()
            last = len(text) - GRAM + 1
            if last <= 0:
                continue
            place = np.flatnonzero(text[:last] == text[GRAM - 1 :])  # runs within one text
            near = pa.array(_marks_near(part.hashes, text, marks)[place])
            text = text[place]
            columns = [rows[part.first + text], place - part.bounds[text], gram_hashes(part.hashes, GRAM)[place].view(np.int64)]
            row, place, gram = map(pa.array, columns)
            empty = pa.nulls(len(row), batch["doc_id"].type)
            yield pa.RecordBatch.from_arrays([row, empty, pa.nulls(len(row), pa.int64()), place, gram, near], names)
        yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(n_words), none, none, none], names)


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, list[str]] = NOTICES,
    max_drift: int = MAX_DRIFT,
    min_cover: float = MIN_COVER,
) -> DataFrame:
    """License phrases and notices of every document.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. A phrase counts at each place where
    its words stand in a row. A notice counts where runs of its words, on diagonals at most max_drift apart from one to
    the next, cover min_cover of it, with the template's words of MARKS and none that make it another license; of notices
    that overlap, the one with the largest cover counts. The templates are few and bounded by the arguments, so they are
    broadcast.

    Returns row (unique), doc_id, n_words, n_phrases (places), first_word and last_word (start of the first and last
    phrase), phrase_labels and labels (sorted arrays) and score (largest cover of a template, 0 to 1). A null or empty
    text has no words. Rows that repeat an id are scanned on their own.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(
        template_grams(phrases, notices),
        "gram long, template int, at int, grams int, label string, phrase boolean, needed long, checked long",
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    grams = rows.mapInArrow(_text_grams, f"row long, doc_id {kind}, n_words long, place long, gram long, marks long")
    hits = (
        grams.join(F.broadcast(templates), "gram", "left")
        .where(F.col("template").isNotNull() | F.col("n_words").isNotNull())
        .select("*", (F.col("place") - F.col("at")).alias("diagonal"), _marks_that_count().alias("near"))
        .transform(checkpointed)
    )
    texts = hits.where(F.col("n_words").isNotNull()).select("row", "doc_id", "n_words")

    votes = (
        hits.where(F.col("template").isNotNull())
        .groupBy("row", "template", "diagonal", "label", "phrase", "grams", "needed", "checked")
        .agg(F.count("*").alias("votes"), F.min("at").alias("from"), F.max("at").alias("to"), F.bit_or("near").alias("marks"))
    )
    # A phrase is whole on one diagonal or not there; the diagonals of a notice join their neighbours.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > max_drift, F.lit(True)) | F.col("phrase")
    spans = (
        votes.withColumn("span", F.sum(gap.cast("int")).over(along))
        .groupBy("row", "template", "span", "label", "phrase", "grams", "needed", "checked")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("start"),
            F.min("from").alias("from"),
            F.max("to").alias("to"),
            F.min(F.col("diagonal") + F.col("from")).alias("first"),
            F.max(F.col("diagonal") + F.col("to") + GRAM - 1).alias("last"),
            F.bit_or("marks").alias("marks"),
        )
        # Votes beyond the part of the template they span repeat a place, and prove nothing.
        .withColumn("cover", F.least("votes", F.col("to") - F.col("from") + 1) / F.col("grams"))
        .where(F.when(F.col("phrase"), F.col("votes") == F.col("grams")).otherwise(F.col("cover") >= min_cover))
        .where(F.col("phrase") | (F.col("marks").bitwiseAND(F.col("checked")) == F.col("needed")))
    )
    # Spans that overlap form one place, and its best span counts; phrases count on their own.
    order = Window.partitionBy("row", "phrase").orderBy("first", "last", "template")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    best = Window.partitionBy("row", "phrase", "passage").orderBy(F.desc("cover"), F.desc("votes"), "template")
    spans = (
        spans.withColumn("apart", F.col("phrase") | F.coalesce(F.col("first") > reached, F.lit(True)))
        .withColumn("passage", F.sum(F.col("apart").cast("int")).over(order))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("phrase") | (F.col("place") == 1))
    )
    phrase = F.when(F.col("phrase"), F.col("start"))
    found = spans.groupBy("row").agg(
        F.count(phrase).alias("n_phrases"),
        F.min(phrase).alias("first_word"),
        F.max(phrase).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("cover").alias("score"),
    )
    none = F.array().cast("array<string>")
    return texts.join(found, "row", "left").select(
        "row",
        "doc_id",
        "n_words",
        F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses of all documents, labels comma-joined."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
