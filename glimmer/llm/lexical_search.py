"""Ranked search of whole documents for the words of many queries.

A document is a vector of impacts, one for each query term it holds, and its
score is the inner product with a query's term weights.  Within a task the
vectors stand in buckets by length, the longest first.  A query skips a
bucket if its length times the bucket's cannot reach the query's best scores
so far.  In the others, bounds on the query's heaviest coordinates leave few
candidates, which are scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glimmer.llm.words import ALPHANUMERIC, hash_words, row_blocks, text_buffers
from glimmer.sources.tables import read_table

#: Queries searched in one pass over the documents; more take several.
QUERIES_PER_PASS = 20_000
#: Documents in a bucket, and a query's heaviest terms that bound its candidates.
BUCKET, FOCUS = 512, 3


@dataclass
class Vocabulary:
    """The terms of all queries, by hash."""

    terms: np.ndarray
    leads: np.ndarray

    @classmethod
    def of(cls, hashes: list[np.ndarray]) -> Vocabulary:
        terms = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        leads = np.zeros(1 << 20, bool)
        leads[terms >> np.uint64(44)] = True
        return cls(terms, leads)

    def counts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of rows: the first row, each row's number of words, and (row, term, occurrences) of the terms it holds."""
        data, starts = text_buffers(texts)
        for lo, hi in row_blocks(starts):
            words, first = hash_words(data, starts[lo : hi + 1], ALPHANUMERIC)
            at = np.flatnonzero(self.leads[words >> np.uint64(44)])
            term = np.minimum(np.searchsorted(self.terms, words[at]), max(0, len(self.terms) - 1))
            held = self.terms[term] == words[at] if len(self.terms) else np.zeros(0, bool)
            row = np.searchsorted(first, at[held], "right") - 1
            pairs, times = np.unique(row * len(self.terms) + term[held], return_counts=True)
            yield lo, np.diff(first), pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms)), times


@dataclass
class Query:
    """Terms, heaviest first, with integer weights; their length, and each one's share of it."""

    terms: np.ndarray
    weights: np.ndarray
    length: float
    shares: np.ndarray

    @classmethod
    def weighted(cls, terms: np.ndarray, weights: np.ndarray) -> Query:
        order = np.argsort(-weights, kind="stable")
        length = math.sqrt(float((weights.astype(float) ** 2).sum()))
        return cls(terms[order], weights[order], length, weights[order] / max(length, 1e-300))


class Bucket:
    """Documents with impact vectors of like length, by row and by term."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.first, self.terms, self.impacts, self.lengths = ids, first, terms, impacts, lengths
        self.longest = float(lengths.max())
        row = np.repeat(np.arange(len(ids)), np.diff(first))
        order = np.argsort(terms, kind="stable")
        self.by_term, self.rows, self.shares = terms[order], row[order], (impacts / lengths[row])[order]

    def candidates(self, query: Query, floor: float) -> np.ndarray:
        """Rows that may score ``floor`` or more.

        For two unit vectors with cosine c, a coordinate q of one leaves the
        other's at least q * c - sqrt((1 - q * q) * (1 - c * c)).
        """
        cosine = min(1.0, floor / (query.length * self.longest))
        rows = None
        for term, share in zip(query.terms[:FOCUS].tolist(), query.shares[:FOCUS].tolist()):
            least = share * cosine - math.sqrt(max(0.0, (1 - share * share) * (1 - cosine * cosine))) - 1e-9
            if least > 0:
                a, b = np.searchsorted(self.by_term, (term, term + 1))
                found = self.rows[a:b][self.shares[a:b] >= least]
                rows = found if rows is None else np.intersect1d(rows, found, assume_unique=True)
        return np.arange(len(self.ids)) if rows is None else rows

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows`` (each holds a term) under a query's weight for every term."""
        sizes = self.first[rows + 1] - self.first[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.first[rows] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[at]] * self.impacts[at], ends - sizes)


class Search:
    """The best documents of each query among those read so far."""

    def __init__(self, queries: list[Query], n_terms: int, top: int) -> None:
        self.queries, self.top = queries, top
        self.lengths = np.array([q.length for q in queries])
        self.floors = np.zeros(len(queries))  # the lowest score that still counts
        self.scores = [np.zeros(0, np.int64)] * len(queries)
        self.ids = [np.zeros(0, np.int64)] * len(queries)
        self.weights = np.zeros(n_terms, np.int64)

    def add(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Search documents given as (row, term, impact), sorted by row; ``ids`` by row."""
        first = np.r_[np.flatnonzero(np.r_[True, row[1:] != row[:-1]]), len(row)] if len(row) else np.zeros(1, np.int64)
        sizes = np.diff(first)
        lengths = np.sqrt(np.add.reduceat(impact.astype(float) ** 2, first[:-1])) if len(sizes) else np.zeros(0)
        order = np.argsort(-lengths, kind="stable")
        for lo in range(0, len(order), BUCKET):
            own = order[lo : lo + BUCKET]
            starts = np.r_[0, np.cumsum(sizes[own])]
            at = np.arange(starts[-1]) + np.repeat(first[own] - starts[:-1], sizes[own])
            bucket = Bucket(ids[row[first[own]]], starts, term[at], impact[at], lengths[own])
            for k in np.flatnonzero(self.lengths * bucket.longest * (1 + 1e-9) >= np.maximum(self.floors, 1)):
                self._search(int(k), bucket)

    def _search(self, k: int, bucket: Bucket) -> None:
        query = self.queries[k]
        rows = bucket.candidates(query, self.floors[k])
        if not len(rows):
            return
        self.weights[query.terms] = query.weights
        scores = bucket.scores(rows, self.weights)
        self.weights[query.terms] = 0
        good = scores >= max(self.floors[k], 1)
        if good.any():
            scores, ids = np.r_[self.scores[k], scores[good]], np.r_[self.ids[k], bucket.ids[rows[good]]]
            best = np.lexsort((ids, -scores))[: self.top]
            self.scores[k], self.ids[k] = scores[best], ids[best]
            if len(best) == self.top:
                self.floors[k] = scores[best[-1]]


def corpus_counts(texts: DataFrame, vocabulary: Vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with a word, all their words, and the documents that hold each term, over the column ``text``."""
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sent.value
        total = np.zeros(len(terms.terms) + 2, np.int64)
        for batch in batches:
            for _, n, _, term, _ in terms.counts(batch.column(0)):
                total[:2] += (n > 0).sum(), n.sum()
                total[2:] += np.bincount(term, minlength=len(terms.terms))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["place", "n"])

    # As many rows as the queries have terms, whatever the corpus.
    total = np.zeros(len(vocabulary.terms) + 2, np.int64)
    for place, n in texts.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    return int(total[0]), int(total[1]), total[2:]


def search_documents(docs: DataFrame, items: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``top`` best documents for each item: (item_id, rank, doc_id, score), rank 1 the best, equal scores by doc_id.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, A to Z as a to z.  A term's weight falls with the share of
    documents that hold it, and its impact on a document rises with its
    occurrences and falls with the document's length; both are integers.

    Repeated documents each take a rank, and repeated items count once.
    Documents and items that are null or have no term are left out, as are
    documents that share no term with an item; ids that are null rank first
    among equals.  Other columns are ignored, and without documents or items
    the result is empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    known = items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).cast("string").alias("text")).where("text IS NOT NULL").distinct()
    found = spark.createDataFrame([], "item_id long, item int, doc_id long, score long")
    passes = known.count() // QUERIES_PER_PASS + 1
    for part in range(passes):
        own = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == part).orderBy("id", "text").collect()
        found = found.union(_search_pass(rows, [tuple(r) for r in own], top))
    order = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _search_pass(rows: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """Each task's best documents of each item."""
    words = [hash_words(*text_buffers(pa.array([text], pa.string())), ALPHANUMERIC)[0] for _, text in items]
    vocabulary = Vocabulary.of(words)
    n_docs, n_words, held = corpus_counts(rows, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    queries = []
    for own in words:
        terms, times = np.unique(own, return_counts=True)
        place = np.searchsorted(vocabulary.terms, terms)
        queries.append(Query.weighted(place, weight[place] * times))
    ids = [key for key, _ in items]
    sent = rows.sparkSession.sparkContext.broadcast((vocabulary, queries, ids))
    none = np.iinfo(np.int64).min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, queries, items = sent.value
        search = Search(queries, len(vocabulary.terms), top)
        for batch in batches:
            docs = batch.column(0).fill_null(none).to_numpy()
            parts = []
            for lo, n, row, term, times in vocabulary.counts(batch.column(1)):
                size = np.array([75 + 25 * x * n_docs // max(1, n_words) for x in n.tolist()], np.int64)
                parts.append((row + lo, term, 1_000_000_000 * times // (1000 * times + 12 * size[row])))
            if parts:
                search.add(docs, *(np.concatenate(p) for p in zip(*parts)))
        sizes = [len(s) for s in search.scores]
        item = np.repeat(np.arange(len(items), dtype=np.int32), sizes)
        found, scores = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (search.ids, search.scores))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()).take(pa.array(item)), pa.array(item), pa.array(found, mask=found == none), pa.array(scores)], ["item_id", "item", "doc_id", "score"])

    return rows.mapInArrow(run, "item_id long, item int, doc_id long, score long")


def item_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search_documents(read_table(spark, table_root, "documents"), read_table(spark, table_root, "benchmark"))
