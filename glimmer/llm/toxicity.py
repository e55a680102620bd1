"""Toxicity with a linear classifier over character n-grams.

Each n-gram's feature is scaled by its naive Bayes log-count ratio between
toxic and other texts, and logistic regression then weighs the scaled
features.  N-grams whose ratio is within chance are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.llm.words import distinct, row_blocks, text_buffers
from glimmer.sources.tables import read_table

#: Labelled texts of each class to learn from.
TEXTS_PER_CLASS = 2500
WIDTH, BITS = 5, 20

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def ngrams(data: np.ndarray) -> np.ndarray:
    """The hash of the ``WIDTH`` bytes from each byte on, case and kind of white space aside."""
    low = _LOWER[data]
    total = low[: max(0, len(low) - WIDTH + 1)].copy()
    for i in range(1, WIDTH):
        total <<= np.uint64(8)
        total |= low[i : i + len(total)]
    total *= np.uint64(0x9E3779B97F4A7C15)
    return (total >> np.uint64(64 - BITS)).astype(np.int64)


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and the distinct n-grams each holds, in blocks; only those marked in ``wanted`` if it is given."""
    data, starts = text_buffers(texts)
    for lo, hi in row_blocks(starts):
        first, last = int(starts[lo]), int(starts[hi])
        step = 1 << 20
        pairs = []
        for a in range(first, last, step):
            found = ngrams(data[a : min(a + step + WIDTH - 1, last)])
            at = np.arange(len(found)) if wanted is None else np.flatnonzero(wanted[found])
            row = np.searchsorted(starts, at + a, "right") - 1
            whole = at + a + WIDTH <= starts[row + 1]
            pairs.append(distinct(row[whole] << BITS | found[at[whole]]))
        pairs = distinct(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        yield pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        total = np.full(len(texts), self.bias)
        for row, feature in _features(texts, self.weights != 0):
            total += np.bincount(row, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(texts: list[str], toxic: list[int], sigmas: float = 4.0, rounds: int = 300) -> ToxicityModel:
    """Fit the classifier; ``sigmas`` is how far from chance an n-gram's log-count ratio must be."""
    labels = np.array(toxic, bool)
    column = pa.array(texts, pa.string())
    held = np.ones((2, 1 << BITS))
    for row, feature in _features(column):
        for side in (0, 1):
            held[side] += np.bincount(feature[labels[row] == side], minlength=1 << BITS)
    ratio = np.log(held[1] / (labels.sum() + 2)) - np.log(held[0] / ((~labels).sum() + 2))
    ratio[np.abs(ratio) < sigmas * np.sqrt((1 / held).sum(0))] = 0
    row, feature = (np.concatenate(x) for x in zip(*_features(column, ratio != 0)))
    own, column = np.unique(feature, return_inverse=True)
    value, weight, bias = ratio[own][column], np.ones(len(own)) * 0.1, 0.0
    mean, square = np.zeros(len(own) + 1), np.zeros(len(own) + 1)
    for step in range(1, rounds + 1):  # Adam on the whole sample, with a small penalty on the weights
        total = np.bincount(row, value * weight[column], len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) / len(texts)
        slope = np.append(np.bincount(column, value * error[row], len(own)) + 1e-5 * weight, error.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weight, bias = weight - move[:-1], bias - move[-1]
    weights = np.zeros(1 << BITS)
    weights[own] = weight * ratio[own]
    return ToxicityModel(weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Train on the whole texts of at most ``TEXTS_PER_CLASS`` documents of each label, picked by a hash of the id.

    Documents without text, id or label are left out.  If a label has none,
    the model scores every text 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    known = texts.select("id").join(labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")), "id")
    first, second = (known.where(F.col("toxic") == side).orderBy(F.xxhash64("id"), "id").limit(TEXTS_PER_CLASS) for side in (0, 1))
    # The picked ids are few by that limit, so the texts need no shuffle.
    rows = texts.join(F.broadcast(first.union(second).distinct()), "id").orderBy("id", "text").select("text", "toxic").toArrow()
    toxic = rows.column("toxic").to_pylist()
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BITS), -30.0)
    return train(rows.column("text").to_pylist(), toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic; null and empty texts get the bias alone.

    A column named score is replaced; the others stay as they are.
    """
    used = np.flatnonzero(model.weights)
    sent = docs.sparkSession.sparkContext.broadcast((used, model.weights[used], model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, weights, bias = sent.value
        whole = ToxicityModel(np.zeros(1 << BITS), bias)
        whole.weights[used] = weights
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(whole.score(batch.column("_text")))], names=[*columns, "score"])

    others = docs.drop("score")
    columns = others.columns
    return others.withColumn("_text", F.col(text_column).cast("string")).mapInArrow(run, others.schema.add("score", "double"))


def document_toxicity(spark: SparkSession, table_root: str) -> DataFrame:
    """A toxicity score for every document; a fixed fifth of them is held out from training."""
    docs = read_table(spark, table_root, "documents").select("doc_id", "text").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    labels = read_table(spark, table_root, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.where("NOT held_out"), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
