"""Lexicon sentiment: a polarity in [-1, 1] per review and a three-way label.

The lexicon table (word, pos, polarity, subjectivity, intensity) is reduced
per word to a mean polarity and, for adverbs (pos RB) with intensity other
than 1, a mean intensifier factor.  That summary is shipped to every task inside one map literal, so scoring a review is a
single projection over its own word array:

- the text (null is empty) is lower-cased, the curly apostrophe read as
  ASCII, and cut into maximal runs of letters, digits and apostrophes;
- each lexicon word scores its polarity, except an intensifier directly
  followed by a lexicon word, which is not scored but multiplies that next
  word's score by its factor;
- the score is multiplied by -0.5 when the word before it (or before its
  intensifier) is no, not, never or ends in n't, and by 1.25 when '!'
  directly follows the word; each score is clamped to [-1, 1];
- polarity is the mean score (0 with none), rounded to 6 places.

Whole tables are scored by a short function over Arrow batches of texts, which
takes a fraction of the time of the same rules as a column expression; that
expression serves texts within arrays.  No shuffle is needed.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glimmer.functions.exprs import let, sql_double, sql_string
from glimmer.functions.word_lists import ascii_table, ascii_words, by_script
from glimmer.defaults import (EXCLAMATION_FACTOR, NEGATION_FACTOR, NEGATION_WORDS,
                              NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD)

_WORD_RUN = r"[\p{L}\p{Nd}']+!?"


def summarize_lexicon(lexicon: DataFrame) -> DataFrame:
    """Per word: mean polarity and, for intensifiers, the mean intensity."""
    is_intensifier = (F.col("pos") == "RB") & (F.col("intensity") != 1.0)
    return (lexicon.dropna(subset=["word"])
            .groupBy("word")
            .agg(F.avg("polarity").alias("p"),
                 F.avg(F.when(is_intensifier, F.col("intensity"))).alias("f")))


def lexicon_entries(lexicon: DataFrame) -> list[tuple[str, float, float | None]]:
    """The summarised lexicon as (word, p, f) tuples: a language's opinion words, whatever the number of reviews."""
    rows = summarize_lexicon(lexicon).collect()
    return sorted((r.word, float(r.p), None if r.f is None else float(r.f)) for r in rows)


class Lexicon:
    """A summarised lexicon as one map literal word -> struct(p, f).

    The literal is written as a single SQL expression, so building it costs
    one call to the JVM whatever the lexicon size, and the optimizer folds
    it to a constant.
    """

    def __init__(self, entries: list[tuple[str, float, float | None]]):
        self.words, self.entries = [w for w, _, _ in entries], entries
        if not entries:
            self.map = F.expr("map_from_arrays(CAST(array() AS ARRAY<STRING>), "
                              "CAST(array() AS ARRAY<STRUCT<p: DOUBLE, f: DOUBLE>>))")
            return
        keys = ", ".join(sql_string(w) for w, _, _ in entries)
        values = ", ".join(f"named_struct('p', {sql_double(p)}, 'f', {sql_double(f)})" for _, p, f in entries)
        self.map = F.expr(f"map_from_arrays(array({keys}), array({values}))")

    def lookup(self, word: Column) -> Column:
        """The word's struct(p, f), or null when it is not in the lexicon."""
        # Most words are not in it; a set test tells so without a search of the map.
        return F.when(word.isin(self.words), F.try_element_at(self.map, word))


def lexicon_map(lexicon: DataFrame) -> Lexicon:
    """The lexicon table compiled into column expressions."""
    return Lexicon(lexicon_entries(lexicon))


def _neg(word: Column) -> Column:
    return F.coalesce(word.isin(*NEGATION_WORDS) | word.endswith("n't"), F.lit(False))


def _lowered(text: Column) -> Column:
    return F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("’"), F.lit("'"))


def text_words(text: Column | str) -> Column:
    """The words of a text: (w, b), the lower-cased word and whether '!' follows it directly."""
    text = F.col(text) if isinstance(text, str) else text
    norm = _lowered(text)

    def element(run: Column) -> Column:
        bang = run.endswith("!")
        return F.struct(F.when(bang, F.left(run, F.length(run) - 1)).otherwise(run).alias("w"), bang.alias("b"))

    return F.transform(F.regexp_extract_all(norm, F.lit(_WORD_RUN), 0), element)


def mean_score(words: Column) -> Column:
    """Mean score of a text's words (w, b, i), rounded to 6 places; i is a word's lexicon entry (p, f) or null.

    The word array is bound once as a lambda variable and every look-around
    reads that variable, so the expression stays linear in the text length
    even when Catalyst copies it into a pushed-down filter.
    """
    def scored(el: Column) -> Column:
        def score(x: Column, k: Column) -> Column:
            nxt = F.get(el, k + 1)["i"]
            prev = F.get(el, k - 1)["i"]
            modifies_next = x["i"]["f"].isNotNull() & nxt.isNotNull()
            intensified = prev["f"].isNotNull()
            factor = F.when(intensified, prev["f"]).otherwise(F.lit(1.0))
            negated = _neg(F.get(el, k - 1)["w"]) | (intensified & _neg(F.get(el, k - 2)["w"]))
            s = (x["i"]["p"] * factor
                 * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
                 * F.when(x["b"], F.lit(EXCLAMATION_FACTOR)).otherwise(F.lit(1.0)))
            clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s))
            return F.when(x["i"].isNull() | modifies_next, F.lit(None).cast("double")).otherwise(clamped)

        def mean(scores: Column) -> Column:
            n = F.size(scores)
            total = F.aggregate(scores, F.lit(0.0), lambda acc, v: acc + v)
            return F.when(n > 0, total / n).otherwise(F.lit(0.0))

        return let(F.filter(F.transform(el, score), lambda v: v.isNotNull()), mean)

    return F.round(let(words, scored), 6)


def polarity(text: Column | str, lex: Lexicon) -> Column:
    """Mean lexicon score of a text, rounded to 6 places (0 if no word scores)."""
    return mean_score(F.transform(text_words(text), lambda x: F.struct(x["w"].alias("w"), x["b"].alias("b"), lex.lookup(x["w"]).alias("i"))))


@cache
def _word_run() -> str:
    """``_WORD_RUN`` for Python's regular expressions, which know no letters and digits by category."""
    of_words = [unicodedata.category(chr(c)) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd") for c in range(sys.maxunicode + 1)] + [False]
    edges = [c for c in range(1, len(of_words)) if of_words[c] != of_words[c - 1]]
    return "['" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2])) + "]+!?"


def _known_runs(entries: list[tuple[str, float, float | None]]) -> dict[str, tuple[float, float | None, float]]:
    """Polarity, intensifier factor and exclamation factor of each lexicon word, without and with '!'."""
    return {word + bang: (p * 1.0, f, EXCLAMATION_FACTOR if bang else 1.0) for word, p, f in entries for bang in ("", "!")}


def text_scorer(entries: list[tuple[str, float, float | None]]):
    """A function from a lower-cased text to its mean score, by the rules of ``mean_score``."""
    known = _known_runs(entries)
    any_run = re.compile(_word_run())
    negates = lambda run: run.removesuffix("!") in NEGATION_WORDS or run.removesuffix("!").endswith("n't")

    def score(text: str) -> float:
        runs = any_run.findall(text)
        total, n = 0.0, 0
        for i in [i for i, run in enumerate(runs) if run in known]:
            p, f, bang = known[runs[i]]
            if f is not None and i + 1 < len(runs) and runs[i + 1] in known:
                continue  # it modifies the next word
            factor = known.get(runs[i - 1], (0, None))[1] if i else None
            negated = i > 0 and negates(runs[i - 1]) or factor is not None and i > 1 and negates(runs[i - 2])
            value = p * (1.0 if factor is None else factor) * (NEGATION_FACTOR if negated else 1.0) * bang
            total += max(-1.0, min(1.0, value))
            n += 1
        return total / n if n else 0.0

    return score


def ascii_scorer(entries: list[tuple[str, float, float | None]]):
    """``text_scorer`` for a whole array of ASCII texts at once."""
    known = _known_runs(entries)
    runs_known = pa.array(list(known), pa.string())
    # The last row stands for runs that are not in the lexicon.
    p, f, bang = np.array([*known.values(), (0.0, None, 1.0)], float).T
    # Runs are what white space parts, once all other characters are spaces.
    table = ascii_table(ascii_lowercase + digits + "'!", " ")
    negations = pa.array([word + bang for word in NEGATION_WORDS for bang in ("", "!")], pa.string())

    def scores(texts: pa.Array) -> pa.Array:
        row, runs = ascii_words(pc.replace_substring(texts, "!", "! "), table)
        words = pc.not_equal(runs, "!")
        row, runs = row[words.to_numpy(zero_copy_only=False)], runs.filter(words)
        # Two places without a run before all others and one behind them, so that every run has neighbours.
        row = np.r_[-1, -1, row, -1]
        entry = np.r_[-1, -1, pc.fill_null(pc.index_in(runs, value_set=runs_known), -1).to_numpy(zero_copy_only=False), -1]

        def negates(at: np.ndarray, of: np.ndarray) -> np.ndarray:
            found = np.zeros(len(at), bool)
            held = np.flatnonzero(row[at] == of)
            near = runs.take(pa.array(at[held] - 2))
            found[held] = pc.or_(pc.is_in(near, value_set=negations), pc.or_(pc.ends_with(near, "n't"), pc.ends_with(near, "n't!"))).to_numpy(zero_copy_only=False)
            return found

        at = np.flatnonzero(entry >= 0)
        modifies = ~np.isnan(f[entry[at]]) & (row[at + 1] == row[at]) & (entry[at + 1] >= 0)
        at = at[~modifies]
        own, of = entry[at], row[at]
        factor = np.where(row[at - 1] == of, f[entry[at - 1]], np.nan)
        intensified = ~np.isnan(factor)
        negated = negates(at - 1, of)
        negated[intensified] |= negates(at[intensified] - 2, of[intensified])
        value = p[own] * np.where(intensified, factor, 1.0) * np.where(negated, NEGATION_FACTOR, 1.0) * bang[own]
        value = np.where(value < 1.0, value, 1.0)
        total, n = np.bincount(of, np.where(value > -1.0, value, -1.0), len(texts)), np.bincount(of, minlength=len(texts))
        return pa.array(total / np.maximum(n, 1))

    return scores


def with_polarity(df: DataFrame, lex: Lexicon | list[tuple[str, float, float | None]], text_column: str = "text",
                  out: str = "polarity") -> DataFrame:
    """Add the polarity of each row's text by a lexicon or its entries, which every task holds."""
    entries = lex.entries if isinstance(lex, Lexicon) else lex
    score, in_ascii = text_scorer(entries), ascii_scorer(entries)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return by_script(texts, in_ascii, lambda others: pa.array([score(text) for text in others.to_pylist()], pa.float64()))

    return df.withColumn(out, F.round(scores(_lowered(F.col(text_column))), 6))


def label(p: Column | str, positive: float = POSITIVE_THRESHOLD,
          negative: float = NEGATIVE_THRESHOLD) -> Column:
    """positive above ``positive``, negative below ``negative``, else neutral."""
    p = F.col(p) if isinstance(p, str) else p
    return (F.when(p > positive, F.lit("positive"))
             .when(p < negative, F.lit("negative"))
             .otherwise(F.lit("neutral")))


def score_sentiment(df: DataFrame, lexicon: DataFrame, text_column: str = "text") -> DataFrame:
    """Add polarity and sentiment columns."""
    scored = with_polarity(df, lexicon_map(lexicon), text_column)
    return scored.withColumn("sentiment", label("polarity"))
