"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes from both ends, gives every byte
a probability for each language, and a text's probabilities are the mean over
its letters.  It is trained here, with numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glimmer.llm.words import row_blocks, text_buffers
from glimmer.sources.tables import read_table

#: Bytes of a window when texts are labelled, and windows labelled together.
WINDOW, TOGETHER = 128, 2048
#: Texts of each language to learn from, the hash buckets they are drawn from in
#: equal numbers, and the characters taken of each.
TEXTS_PER_LANGUAGE, BUCKETS, TRAINING_CHARS = 400, 50, 400

_LETTER = np.zeros(256, np.float32)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass
class Gru:
    """One direction: inputs by byte (3h, 256), states (3h, h) and a bias (3h, 1); rows are reset, update, candidate."""

    table: np.ndarray
    state: np.ndarray
    bias: np.ndarray

    def run(self, bytes_: np.ndarray) -> np.ndarray:
        """States after each byte of windows given as (time, window): (time, h, window)."""
        h, (steps, n) = self.state.shape[1], bytes_.shape
        half = np.array([[0.5]] * (2 * h) + [[1.0]] * h, np.float32)  # sigmoid(x) = (1 + tanh(x / 2)) / 2
        table, state, bias = self.table * half, self.state * half, self.bias[2 * h :]
        table[: 2 * h] += self.bias[: 2 * h] / 2
        now = np.zeros((h, n), np.float32)
        out = np.empty((steps, h, n), np.float32)
        read, sent = np.empty((3 * h, n), np.float32), np.empty((3 * h, n), np.float32)
        gates, reset, update, new = read[: 2 * h], read[:h], read[h : 2 * h], sent[2 * h :]
        for t, x in enumerate(bytes_):
            np.take(table, x, axis=1, out=read, mode="clip")
            np.matmul(state, now, out=sent)
            gates += sent[: 2 * h]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            new += bias
            new *= reset
            new += read[2 * h :]
            np.tanh(new, out=new)
            now = np.subtract(now, new, out=out[t])
            now *= update
            now += new
        return out

    def learn(self, bytes_: np.ndarray, states: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of table, state and bias from the error at every state, backwards through time."""
        h, (steps, n) = self.state.shape[1], bytes_.shape
        carried = np.zeros((h, n), np.float32)
        inputs = np.empty((3 * h, steps, n), np.float32)
        d_state, d_bias = np.zeros_like(self.state), np.zeros_like(self.bias)
        for t in range(steps - 1, -1, -1):
            before = states[t - 1] if t else np.zeros((h, n), np.float32)
            read, sent = self.table[:, bytes_[t]], self.state @ before + self.bias
            gates = 1 / (1 + np.exp(-(read[: 2 * h] + sent[: 2 * h])))
            reset, update = gates[:h], gates[h:]
            new = np.tanh(read[2 * h :] + reset * sent[2 * h :])
            total = error[t] + carried
            d_new = total * (1 - update) * (1 - new * new)
            d_gates = np.concatenate([d_new * sent[2 * h :], total * (before - new)]) * gates * (1 - gates)
            inputs[:, t] = np.concatenate([d_gates, d_new])
            d_sent = np.concatenate([d_gates, d_new * reset])
            d_state += d_sent @ before.T
            d_bias += d_sent.sum(1, keepdims=True)
            carried = total * update + self.state.T @ d_sent
        seen = np.zeros((steps * n, 256), np.float32)
        seen[np.arange(steps * n), bytes_.ravel()] = 1
        return [inputs.reshape(3 * h, -1) @ seen, d_state, d_bias]


@dataclass
class LanguageModel:
    """Both directions and the layer that turns their states into language scores."""

    languages: list[str]
    forward: Gru
    backward: Gru
    out: np.ndarray
    out_bias: np.ndarray

    def states(self, bytes_: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward.run(bytes_), self.backward.run(bytes_[::-1])[::-1]], 1)

    def label(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (time, language, window)."""
        scores = self.out @ states
        scores += self.out_bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores


def windows(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of windows that cover each row, and the rows they belong to."""
    counts = -(-np.diff(starts) // size)
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[row] + within * size, row


def cut(data: np.ndarray, at: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows as (time, window), filled with spaces beyond their row's end, and where they hold letters."""
    places = at[None, :] + np.arange(size)[:, None]
    inside = places < ends[None, :]
    found = np.where(inside, data[np.minimum(places, len(data) - 1)], 32)
    return found, _LETTER[found]


def train(texts: list[str], labels: list[str], hidden: int = 8, steps: int = 400, batch: int = 96, size: int = 64, rate: float = 0.02) -> LanguageModel:
    """Fit the network to label every letter of each text with the text's language (Adam, fixed seed)."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(7)
    data, starts = text_buffers(pa.array(texts, pa.string()))
    at, row = windows(data, starts, size)
    target = np.searchsorted(languages, labels)[row]
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    gru = lambda: Gru(draw(3 * hidden, 256), draw(3 * hidden, hidden), np.zeros((3 * hidden, 1), np.float32))
    model = LanguageModel(languages, gru(), gru(), draw(len(languages), 2 * hidden), np.zeros((len(languages), 1), np.float32))
    values = [model.forward.table, model.forward.state, model.forward.bias, model.backward.table, model.backward.state, model.backward.bias, model.out, model.out_bias]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    # Languages are drawn evenly, whatever their share of the sample.
    share = 1 / np.bincount(target, minlength=len(languages))[target]
    order = rng.choice(len(at), steps * batch, p=share / share.sum())
    for step in range(steps):
        chosen = order[step * batch : (step + 1) * batch]
        bytes_, letters = cut(data, at[chosen], starts[row[chosen] + 1], size)
        states = model.states(bytes_)
        error = model.label(states)
        error[:, target[chosen], np.arange(batch)] -= 1
        error *= letters[:, None, :] / max(1.0, letters.sum())
        back = model.out.T @ error
        slopes = [
            *model.forward.learn(bytes_, states[:, :hidden], back[:, :hidden]),
            *model.backward.learn(bytes_[::-1], states[::-1, hidden:], back[::-1, hidden:]),
            np.einsum("tln,thn->lh", error, states, optimize=True), error.sum((0, 2))[:, None],
        ]
        norm = max(1.0, float(np.sqrt(sum((s * s).sum() for s in slopes))))
        pace = rate * (1 - step / steps) * np.sqrt(1 - 0.999 ** (step + 1)) / (1 - 0.9 ** (step + 1))
        for v, s, m, q in zip(values, slopes, mean, square):
            s = s / norm
            m += 0.1 * (s - m)
            q += 0.001 * (s * s - q)
            v -= (pace * m / (np.sqrt(q) + 1e-8)).astype(np.float32)
    return model


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel | None:
    """Train on a bounded sample: ``TEXTS_PER_LANGUAGE`` texts of each language, ``TRAINING_CHARS`` characters from within each.

    The sample is drawn by hash bucket, so no task sees all texts of a
    language, and copies of one text take few places.  Rows without text or language are left out; without any others the
    result is None.
    """
    text = F.col(text_column).cast("string")
    mixed = F.xxhash64(text)
    piece = F.substring(text, (F.pmod(mixed, F.greatest(F.length(text) - TRAINING_CHARS, F.lit(1))) + 1).cast("int"), F.lit(TRAINING_CHARS))
    rows = (
        labelled.where(text.isNotNull() & F.col(language_column).isNotNull() & text.rlike(r"\p{L}"))
        .select(F.col(language_column).cast("string").alias("lang"), piece.alias("piece"), mixed.alias("order"))
        .withColumn("n", F.row_number().over(Window.partitionBy("lang", F.pmod("order", F.lit(BUCKETS))).orderBy("order", "piece")))
        .where(F.col("n") <= TEXTS_PER_LANGUAGE // BUCKETS)
        .select("lang", "piece").orderBy("lang", "piece").collect()
    )
    return train([r.piece for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred, the likeliest language of the whole text, and score, its probability.

    A null text, or one without a letter, gets ``und`` with score 0, and so
    does every text without a model.  Other columns stay as they are; of
    theirs, lang_pred and score are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        model = sent.value
        data, starts = text_buffers(texts)
        total = np.zeros((len(texts), len(model.languages)))
        for lo, hi in row_blocks(starts):
            at, row = windows(data, starts[lo : hi + 1], WINDOW)
            row += lo
            for k in range(0, len(at), TOGETHER):
                own = row[k : k + TOGETHER]
                bytes_, letters = cut(data, at[k : k + TOGETHER], starts[own + 1], WINDOW)
                found = (model.label(model.states(bytes_)) * letters[:, None, :]).sum(0)
                for language in range(total.shape[1]):
                    total[:, language] += np.bincount(own, found[language], len(total))
        sums = total.sum(1)
        return total.argmax(1), np.divide(total.max(1), sums, out=np.zeros(len(total)), where=sums > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, probability = score(batch.column("_text"))
            known = np.array(batch.column("_letters").fill_null(False).to_pylist(), bool)
            languages = np.array([*sent.value.languages, "und"], object)
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(languages[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, probability, 0.0))], names=[*columns, "lang_pred", "score"])

    others = docs.drop("lang_pred", "score")
    columns = others.columns
    text = F.col(text_column).cast("string")
    schema = others.schema.add("lang_pred", "string").add("score", "double")
    return others.withColumns({"_text": text, "_letters": text.rlike(r"\p{L}")}).mapInArrow(run, schema)


def document_languages(spark: SparkSession, table_root: str) -> DataFrame:
    """The predicted language of every document; a fixed quarter of them is held out from training."""
    docs = read_table(spark, table_root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_languages(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
