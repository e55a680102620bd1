"""Benchmark decontamination with a BM25 index of the test items.

Every passage of every document is a query against an inverted index of the
items.  Block-max WAND skips items that cannot reach the threshold and still
finds all that do.  An item counts as leaked where most of it occurs in the
passage, and of a question with an answer, most of each.
"""

from __future__ import annotations

import itertools
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.llm.graph import saved
from glimmer.llm.words import ALPHANUMERIC, distinct, hash_words, row_blocks, shingle_hashes, text_buffers
from glimmer.sources.tables import read_table

#: Items in one index; more are split over several, each with its own pass over the documents.  Word weights come from all items.
ITEMS_PER_INDEX = 20_000
#: Postings in a block, each with its largest weight, and groups of items that a whole passage is first held against.
BLOCK, GROUPS = 32, 32
K1, B = 1.2, 0.75


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's question and its answer, which follows the last question mark; an item without one is a whole."""
    ends = [m.end() for m in re.finditer(r"\?(?:\s+|$)", text)]
    return (text[: ends[-1]], text[ends[-1] :]) if ends else (text, "")


@dataclass(frozen=True)
class ItemCounts:
    """What BM25 weights and passages are made of: the number of items with words, their mean and largest length, and how many hold each term."""

    items: int
    mean: float
    longest: int
    df: dict[int, int]


def _words(text: str) -> np.ndarray:
    return hash_words(*text_buffers(pa.array([text], pa.string())), ALPHANUMERIC)[0]


def _item_terms(items: DataFrame) -> DataFrame:
    """(part, length, terms): each item's number of words and distinct terms; items without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffers(batch.column(1))
            words, first = hash_words(data, starts, ALPHANUMERIC)
            terms = [distinct(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first), pa.int64()), pa.array(terms, pa.list_(pa.int64()))], ["part", "length", "terms"])

    return items.select("part", "text").mapInArrow(run, "part long, length long, terms array<long>").where("length > 0")


def counts_by_part(items: DataFrame) -> Iterator[ItemCounts]:
    """For each ``part`` of the items (part, text), numbered from 0, the counts over all of them, with the terms of that part alone."""
    terms = saved(_item_terms(items))
    count, mean, longest = terms.agg(F.count(F.lit(1)), F.avg("length"), F.max("length")).first()
    held = terms.select("part", F.explode("terms").alias("term")).groupBy("part", "term").agg(F.count(F.lit(1)).alias("n"))
    df = saved(held.join(held.groupBy("term").agg(F.sum("n").alias("df")), "term").select("part", "term", "df"))
    for part in itertools.count():
        own = df.where(F.col("part") == part).select("term", "df").toPandas()
        yield ItemCounts(count, mean or 0.0, longest or 1, dict(zip(own["term"].to_numpy(np.int64).view(np.uint64).tolist(), own["df"].tolist())))


@dataclass
class ItemIndex:
    """Postings by term: items in order, their weights, and the largest weight of each block.

    An item's weights are its BM25 term scores as shares of its score against
    itself, so one threshold between 0 and 1 suits items of every length.
    """

    ids: list = field(default_factory=list)
    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    items: list[list[int]] = field(default_factory=list)
    weights: list[list[float]] = field(default_factory=list)
    blocks: list[list[float]] = field(default_factory=list)
    most: np.ndarray = field(default_factory=lambda: np.zeros(0))
    groups: np.ndarray = field(default_factory=lambda: np.zeros((0, GROUPS), np.float32))
    parts: list[list[tuple[int, np.ndarray]]] = field(default_factory=list)
    longest: int = 1

    @classmethod
    def build(cls, rows: list[tuple], counts: ItemCounts | None = None) -> ItemIndex:
        """Index (id, text) rows; items without words are left out.  ``counts`` are those of all items, if these are a part."""
        # Items of like length stand together, as their terms weigh alike.
        found = sorted(((key, text, w) for key, text in rows if text and len(w := _words(text))), key=lambda x: len(x[2]))
        if not found:
            return cls()
        postings, held = defaultdict(list), [np.unique(w, return_counts=True) for *_, w in found]
        if counts is None:
            lengths = [len(w) for *_, w in found]
            counts = ItemCounts(len(found), sum(lengths) / len(found), max(lengths), Counter(t for terms, _ in held for t in terms.tolist()))
        total, mean, longest, df = counts.items, counts.mean, counts.longest, counts.df
        for item, ((terms, counts), (*_, w)) in enumerate(zip(held, found)):
            scores = [math.log(1 + (total - df[t] + 0.5) / (df[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(w) / mean)) for t, n in zip(terms.tolist(), counts.tolist())]
            for t, s in zip(terms.tolist(), scores):
                postings[t].append((item, s / sum(scores)))
        terms = sorted(postings)
        items, weights = ([[p[k] for p in postings[t]] for t in terms] for k in (0, 1))
        parts = [[_runs(_words(part)) for part in question_and_answer(text)] for _, text, _ in found]
        groups = np.zeros((len(terms), GROUPS), np.float32)
        for t, (held, shares) in enumerate(zip(items, weights)):
            np.maximum.at(groups[t], np.array(held) * GROUPS // len(found), shares)
        blocks = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in weights]
        return cls([key for key, *_ in found], np.array(terms, np.uint64), items, weights, blocks, np.array([max(w) for w in weights]), groups, parts, longest)

    def search(self, terms: list[int], floor: float, low: int = 0, high: int = 1 << 62) -> list[tuple[int, float]]:
        """All items from ``low`` to before ``high`` whose weights for ``terms`` sum to ``floor`` or more, by block-max WAND."""
        places = [(t, bisect_left(self.items[t], low)) for t in terms]
        # the next item, its place in the postings, the term
        lists = [[self.items[t][at], at, t] for t, at in places if at < len(self.items[t]) and self.items[t][at] < high]
        found = []
        while lists:
            lists.sort()
            bound, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(lists):
                bound += self.most[t]
                if bound >= floor:
                    pivot = i
                    break
            if pivot < 0:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            near = lists[: pivot + 1]
            places = [bisect_left(self.items[t], item, at) for _, at, t in near]
            if sum(self.blocks[t][p // BLOCK] for (_, _, t), p in zip(near, places) if p < len(self.items[t])) >= floor:
                score = sum(self.weights[t][p] for (_, _, t), p in zip(near, places) if p < len(self.items[t]) and self.items[t][p] == item)
                if score >= floor:
                    found.append((item, score))
                target = item + 1
            else:  # no item before the end of the shortest of these blocks can do better
                ends = [self.items[t][min(len(self.items[t]), (p // BLOCK + 1) * BLOCK) - 1] + 1 for (_, _, t), p in zip(near, places) if p < len(self.items[t])]
                target = max(item + 1, min([*ends, *(x[0] for x in lists[pivot + 1 : pivot + 2])]))
            for entry in near:
                held = self.items[entry[2]]
                entry[1] = bisect_left(held, target, entry[1])
                entry[0] = held[entry[1]] if entry[1] < len(held) else high
            lists = [x for x in lists if x[0] < high]
        return found


def _runs(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Three-word runs, or the whole of fewer words, with their width."""
    width = min(3, len(words))
    return width, distinct(shingle_hashes(words, width))


def _overlap(part: tuple[int, np.ndarray], passage: np.ndarray) -> float:
    width, runs = part
    return float(np.isin(runs, shingle_hashes(passage, width)).mean()) if len(runs) else 1.0


def _leaks(index: ItemIndex, words: np.ndarray, first: np.ndarray, floor: float, overlap: float) -> Iterator[tuple]:
    """(row, item, score, question overlap, answer overlap, first word) of all leaks in a block of rows."""
    stride = index.longest  # passages are twice as long, so that one holds every occurrence whole
    place = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    at = np.flatnonzero(index.terms[place] == words)
    row = np.searchsorted(first, at, "right") - 1
    count = np.maximum(1, -(-np.diff(first) // stride) - 1)
    base = np.r_[0, np.cumsum(count)]
    chunk = (at - first[row]) // stride
    pairs = distinct(np.concatenate([(base[row] + p)[ok] * len(index.terms) + place[at][ok] for p in (chunk - 1, chunk) for ok in [(p >= 0) & (p < count[row])]]))
    passage, term = pairs // len(index.terms), pairs % len(index.terms)
    if not len(passage):
        return
    cuts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    bound = np.add.reduceat(index.groups[term], cuts)  # no item of a group can score more
    for k, group in np.argwhere(bound >= floor - 1e-4):
        p, a, b = passage[cuts[k]], cuts[k], cuts[k + 1] if k + 1 < len(cuts) else len(passage)
        low, high = (-(-g * len(index.ids) // GROUPS) for g in (int(group), int(group) + 1))
        hits = index.search(term[a:b].tolist(), floor, low, high)
        if hits:
            r = int(np.searchsorted(base, p, "right")) - 1
            start = int(p - base[r]) * stride
            held = words[first[r] + start : min(first[r] + start + 2 * stride, first[r + 1])]
            for item, score in hits:
                question, answer = (_overlap(part, held) for part in index.parts[item])
                if min(question, answer) >= overlap:
                    yield r, item, score, question, answer, start


def find_leaks(docs: DataFrame, items: DataFrame, floor: float = 0.6, overlap: float = 0.6, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Benchmark items that documents hold: (doc_id, item_id, score, question_overlap, answer_overlap, first_word).

    A row for each pair of a row of ``docs`` and an item, for the item's best
    passage, which begins at ``first_word``.  ``score`` is the share of the
    item's own BM25 score that the passage reaches; it is at least ``floor``.
    ``overlap`` is the share of the question's and of the answer's three-word
    runs that must occur.  An item without an answer is held against it as a
    whole, and its ``answer_overlap`` is 1.

    Null and empty texts hold nothing and leak nothing.  Equal items are each
    reported.  Repeated rows each report their leaks.  Other columns are
    ignored, and without documents or items the result is empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    known = items.select(F.col(item_column).cast("long").alias("id"), F.lower(F.col(item_text_column).cast("string")).alias("text"))
    shards = known.count() // ITEMS_PER_INDEX + 1
    known = known.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(shards)))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"
    found = spark.createDataFrame([], schema)
    # A single index holds all items and counts them itself.
    for shard, counts in zip(range(shards), counts_by_part(known) if shards > 1 else [None]):
        part = known.where(F.col("part") == shard).select("id", "text").orderBy("id", "text")
        sent = spark.sparkContext.broadcast(ItemIndex.build([tuple(r) for r in part.collect()], counts))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = sent.value
            for batch in batches:
                data, starts = text_buffers(batch.column(1))
                best: dict[tuple[int, int], tuple] = {}
                for lo, hi in row_blocks(starts) if index.ids else ():
                    words, first = hash_words(data, starts[lo : hi + 1], ALPHANUMERIC)
                    if len(words):
                        for r, item, *rest in _leaks(index, words, first, floor, overlap):
                            best[lo + r, item] = max(best.get((lo + r, item), (0,)), tuple(rest))
                ids = batch.column(0).take(pa.array([r for r, _ in best], pa.int64()))
                kinds = (pa.float64(), pa.float64(), pa.float64(), pa.int64())
                rest = [pa.array([v[k] for v in best.values()], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([ids, pa.array([index.ids[i] for _, i in best], pa.int64()), *rest], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

        found = found.union(rows.mapInArrow(run, schema))
    return found


def document_leaks(spark: SparkSession, table_root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, table_root, "documents"), read_table(spark, table_root, "benchmark"))
