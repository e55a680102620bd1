"""License notices in documents: exact phrases, and short notices with errors.

A notice with at most k errors, split into k + 1 pieces, keeps one piece
whole.  Those pieces are looked up exactly; around each place found, the
regex library matches the notice with a bounded number of errors and reports
where it lies.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.llm.words import ALPHANUMERIC, hash_words, row_blocks, text_buffers
from glimmer.sources.tables import read_table

#: Words that name a license when they follow one another, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Short notices as they are usually written, in lower case, and their labels.
NOTICES = {
    "licensed under the apache license, version 2.0": "apache-2",
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "licensed under cc by-nc 4.0": "cc-by-nc",
    "this work is licensed under the gnu general public license, version 3": "gpl-3",
    "this program is free software: you can redistribute it and/or modify": "gpl-3",
    "redistribution and use in source and binary forms, with or without modification": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
}

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@dataclass(frozen=True)
class Notice:
    """A notice, the errors it may have, and the pieces of which one must be whole."""

    text: str
    label: str
    errors: int

    @property
    def seeds(self) -> list[tuple[int, bytes]]:
        text = self.text.encode()
        cuts = [len(text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


#: What a line break within a notice looks like: white space with the marks that begin a comment's next line.
_BREAK = re.compile(rb"[ \t\r]*\n[\s*#/;%>-]*|[ \t\r]{2,}")


def unbroken(text: bytes) -> tuple[bytes, list[int], list[int]]:
    """The text with one space for each break, where the breaks end in it, and how much was left out up to there."""
    parts, ends, lost, at, size = [], [], [], 0, 0
    for match in _BREAK.finditer(text):
        parts += text[at : match.start()], b" "
        size += match.start() - at + 1
        at = match.end()
        ends.append(size)
        lost.append(at - size)
    return b"".join([*parts, text[at:]]), ends, lost


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def find_notices(text: bytes, notices: list[Notice], patterns: list) -> list[tuple[int, int, str, int]]:
    """(start, end, label, errors) of each notice in lower-case UTF-8, by byte; the best match around each seed."""
    found = {}
    for notice, pattern in zip(notices, patterns):
        done = 0
        for at, lo in sorted({(at, max(0, at - skip - notice.errors)) for skip, piece in notice.seeds for at in _places(text, piece)}):
            if at >= done and (match := pattern.search(text, max(lo, done), lo + len(notice.text) + 3 * notice.errors)):
                found[match.start(), match.end(), notice.label] = sum(match.fuzzy_counts)
                done = match.end()
    return sorted((a, b, label, errors) for (a, b, label), errors in found.items())


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, chars_per_error: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License phrases and notices of each row's whole text.

    Returns (doc_id, n_words, places, notices): ``places`` holds (word,
    label) of each exact phrase, words counted from 0; ``notices`` holds
    (start, end, label, similarity) in characters of each short notice, with
    one error allowed for every ``chars_per_error`` characters.  Case is
    ignored for A to Z, and a notice may run over several lines of a comment.
    A null or empty text has no words and no notices.
    Rows are scanned each by itself; other columns are ignored.
    """
    known = [Notice(text, label, len(text) // chars_per_error) for text, label in notices.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        patterns = [regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(n.text.encode()), n.errors)) for n in known]
        wanted = [(hash_words(*text_buffers(pa.array([phrase])), ALPHANUMERIC)[0], label) for phrase, label in phrases.items()]
        seeds = [piece for n in known for _, piece in n.seeds]
        for batch in batches:
            data, starts = text_buffers(batch.column(1))
            n_words, places, spans = np.zeros(len(batch), np.int64), [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for lo, hi in row_blocks(starts):
                words, first = hash_words(data, starts[lo : hi + 1], ALPHANUMERIC)
                n_words[lo:hi] = np.diff(first)
                for phrase, label in wanted:
                    at = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else []
                    for k, word in enumerate(phrase):
                        at = at[words[at + k] == word] if len(at) else at
                    for a in at:
                        row = int(np.searchsorted(first, a, "right")) - 1
                        if a + len(phrase) <= first[row + 1]:
                            places[lo + row].append({"word": int(a - first[row]), "label": label})
                block = data[starts[lo] : starts[hi]].tobytes().translate(_LOWER)
                for row, (a, b) in enumerate(zip(starts[lo:hi] - starts[lo], starts[lo + 1 : hi + 1] - starts[lo]), lo):
                    text = block[a:b]
                    whole, ends, lost = unbroken(text)
                    if not any(piece in whole for piece in seeds):
                        continue
                    chars = lambda at: len(text[: at + ([0, *lost][bisect_right(ends, at)])].decode("utf-8", "ignore"))
                    for a, b, label, errors in find_notices(whole, known, patterns):
                        spans[row].append({"start": chars(a), "end": chars(b - 1) + 1, "label": label, "similarity": 1 - errors / max(errors, b - a)})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(places, kinds[0]), pa.array(spans, kinds[1])], ["doc_id", "n_words", "places", "notices"])

    kinds = (
        pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())])),
        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("similarity", pa.float64())])),
    )
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, places array<struct<word:long,label:string>>, notices array<struct<start:long,end:long,label:string,similarity:double>>")


def document_licenses(spark: SparkSession, table_root: str) -> DataFrame:
    """The licenses that every document names, and how surely."""
    found = scan_licenses(read_table(spark, table_root, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        listed(F.col("places.label")).alias("base_labels"), listed(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))).alias("score"),
    )
