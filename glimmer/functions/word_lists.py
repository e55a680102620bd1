"""The words of whole columns of review text, by short functions over Arrow batches.

They give the words that the column expressions in ``text`` give, in a
fraction of the time.  The expressions serve single steps of the cleaning and
texts within arrays.  ASCII texts, which are most, are cut into words a whole
batch at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from glimmer.functions.text import MARKUP_PATTERN, NAMED_ENTITIES

_MARKUP = re.compile(MARKUP_PATTERN, re.ASCII)
_NUMERIC_ENTITY = re.compile("&#(?:([0-9]{1,7})|[xX]([0-9a-fA-F]{1,6}));")
_NO_LETTER_OR_SPACE = re.compile(r"[^a-z\s]+")
_CLOUD_WORD = re.compile(r"\w[\w']*")


def _character(entity: re.Match) -> str:
    code = int(entity[1]) if entity[1] else int(entity[2], 16)
    if code == 0xFEFF:  # a byte order mark stands for nothing
        return ""
    return chr(code) if 0 < code < 0xD800 or 0xDFFF < code <= 0x10FFFF else "\ufffd"


def plain(text: str) -> str:
    """``text.strip_html`` of one text."""
    if "<" in text:
        text = _MARKUP.sub("", text)
    if "&" in text:
        for entity, char in NAMED_ENTITIES:
            text = text.replace(entity, char)
        text = _NUMERIC_ENTITY.sub(_character, text).replace("&amp;", "&")
    return text


def ascii_table(kept: str, others: str = "") -> np.ndarray:
    """What each ASCII character becomes in ``ascii_words``: ``kept`` ones their lower case, white space a space, ``others`` nothing (-1) or the given one."""
    other = ord(others) if others else -1
    return np.array([32 if chr(c).isspace() else ord(chr(c).lower()) if chr(c).lower() in kept else other for c in range(128)], np.int16)


def ascii_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The text of each word, by its place, and the words of ASCII texts, whose characters ``table`` replaces first."""
    texts = texts.cast(pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = table[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    if (table < 0).any():
        ends, data = np.r_[0, np.cumsum(data >= 0)][ends], data[data >= 0]
    changed = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.astype(np.uint8)))
    lists = pc.ascii_split_whitespace(changed)
    words, row = lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    some = pc.not_equal(words, "")  # white space at an end of a text leaves an empty word
    return row[some.to_numpy(zero_copy_only=False)], words.filter(some)


def by_script(texts: pa.Array, ascii_texts: Callable[[pa.Array], pa.Array], others: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """A value for each text, from one function for ASCII texts and one for all others."""
    plain_ones = pc.string_is_ascii(texts)
    place = np.argsort(np.argsort(~plain_ones.to_numpy(zero_copy_only=False), kind="stable"))
    return pa.concat_arrays([ascii_texts(texts.filter(plain_ones)), others(texts.filter(pc.invert(plain_ones)))]).take(pa.array(place))


def _lists(row: np.ndarray, words: pa.Array, texts: int) -> pa.ListArray:
    """The words as one list for each text."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(texts + 1)).astype(np.int32)), words)


def _words(column: Column | str, words: Callable[[str], list[str]], table: np.ndarray, stop_words: Iterable[str],
           finish: Callable[[pa.Array], pa.Array] = lambda found: found) -> Column:
    """The ``words`` of each text of a column; null has none.

    ASCII texts are cut by ``table``; ``finish`` trims their words, and empty
    ones and ``stop_words`` drop out.
    """
    stop = ["", *stop_words]

    def in_ascii(texts: pa.Array) -> pa.Array:
        row, found = ascii_words(texts, table)
        found = finish(found)
        kept = pc.invert(pc.is_in(found, value_set=pa.array(stop, pa.string())))
        return _lists(row[kept.to_numpy(zero_copy_only=False)], found.filter(kept), len(texts))

    def in_others(texts: pa.Array) -> pa.Array:
        return pa.array([words(text) for text in texts.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("array<string>")
    def lists(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "").cast(pa.string())
        marked = pc.or_(pc.match_substring(texts, "<"), pc.match_substring(texts, "&"))
        cleaned = pa.array([plain(text) for text in texts.filter(marked).to_pylist()], pa.string())
        return by_script(pc.replace_with_mask(texts, marked, cleaned), in_ascii, in_others)

    return lists(F.col(column) if isinstance(column, str) else column)


def report_terms(column: Column | str, stop_words: Iterable[str]) -> Column:
    """``text.letter_terms`` of ``text.clean_text``."""
    stop = frozenset(stop_words).union(ascii_lowercase)

    def words(text: str) -> list[str]:
        return [word for word in _NO_LETTER_OR_SPACE.sub("", text.lower()).split() if word not in stop]

    return _words(column, words, ascii_table(ascii_lowercase), stop)


def topic_tokens(column: Column | str, stop_words: Iterable[str]) -> Column:
    """``text.tokenize`` without the stop words."""
    stop = frozenset(stop_words)
    table = ascii_table("".join(map(chr, range(128))))
    return _words(column, lambda text: [word for word in text.lower().split() if word not in stop], table, stop)


def cloud_words(column: Column | str, stop_words: Iterable[str]) -> Column:
    """``text.cloud_words`` of ``text.strip_html``."""
    stop = frozenset(stop_words)

    def words(text: str) -> list[str]:
        found = [word.removesuffix("'s") for word in _CLOUD_WORD.findall(text.lower())]
        return [word for word in found if word not in stop and not word.isdecimal()]

    def finish(found: pa.Array) -> pa.Array:
        found = pc.ascii_ltrim(found, characters="'")
        owned = pc.ends_with(found, "'s")
        found = pc.replace_with_mask(found, owned, pc.utf8_slice_codeunits(found.filter(owned), 0, -2))
        return pc.if_else(pc.ascii_is_decimal(found), "", found)

    return _words(column, words, ascii_table(ascii_lowercase + digits + "_'", " "), stop, finish)
