r"""Quality rules as a short-circuit cascade.

A document is dropped by the first rule that rejects it, so the order of the
rules decides the work and not the result.  Each rule is timed on a sample
and its share of rejections counted there; the rules then run in the order of
rejections per second.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.functions.exprs import let
from glimmer.llm.graph import saved
from glimmer.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
#: Documents that the rules are timed on, and how often each is judged, so that the rules outweigh the start of a job.
SAMPLE_ROWS, JUDGED = 2000, 10


@dataclass(frozen=True)
class QualityRule:
    """A name and an SQL condition over the text and its statistics that rejects a document."""

    name: str
    rejects: str


#: Only plain junk is rejected; prose, lists and short texts pass.
RULES = (
    QualityRule("symbols", "3 * n_symbols > n_words"),
    QualityRule("word_length", "word_chars > 20 * n_words OR word_chars < 2 * n_words"),
    QualityRule("repeated_lines", "2 * n_dup_lines > size(split(text, '\n'))"),
    QualityRule("few_letters", r"2 * regexp_count(text, '\\p{L}') < word_chars"),
    # Distinct words are counted in stretches of 1000 words, so that long texts are judged like short ones.
    QualityRule("few_words_repeated", """10 * aggregate(sequence(0, cast((n_words - 1) div 1000 as int)), 0,
        (n, i) -> n + size(array_distinct(slice(words, 1000 * i + 1, 1000)))) < n_words"""),
)


def _repeated_words(words: Column, width: int) -> Column:
    """Words that lie in a run of ``width`` words which the array holds twice or more."""
    at = lambda i: [F.get(words, i + k) for k in range(width)]
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*at(i)))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(placed: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(placed, i)["h"] == F.get(placed, j)["h"], F.lit(False))
            kept = F.filter(placed, lambda x, i: same(i, i - 1) | same(i, i + 1))
            starts = F.sort_array(F.transform(kept, lambda x: x["i"]))
            begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
            return F.aggregate(starts, begin, lambda s, i: F.struct((i + width).alias("end"), (s["n"] + F.least(F.lit(width), i + width - s["end"])).alias("n")), lambda s: s["n"])

        return let(placed, twice)

    counted = let(runs, lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0))
    return F.when(F.size(words) > width, counted).otherwise(0)


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with words, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    Words lie between white space.  ``n_symbols`` counts # * $ % & | < >,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in five-word runs that occur twice or more.
    All are 0 for a null or empty text.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return docs.withColumn("words", words).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("words"), 5).cast("long"),
    })


def order_rules(sample: DataFrame, rules: tuple[QualityRule, ...]) -> list[QualityRule]:
    """The rules by rejected rows per second on ``sample``, best first; the time of a job without a rule is taken off."""
    rows = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(JUDGED))))

    def run(rejects: str) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = rows.agg(F.sum(F.expr(rejects).cast("int"))).first()[0] or 0
        return rejected, time.perf_counter() - began

    idle = min(run("size(words) < 0")[1] for _ in range(2))
    gains = {rule: rejected / max(seconds - idle, 1e-3) for rule in rules for rejected, seconds in [run(rule.rejects)]}
    return sorted(rules, key=gains.get, reverse=True)


def apply_rules(docs: DataFrame, rules: tuple[QualityRule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """``docs`` with its text statistics, base_failed and kept.

    ``base_failed`` marks texts of under 10 words and those with over a fifth
    of their words in repeated runs; the cascade judges the others.  A null
    or empty text fails.  Every row is judged by itself, so repeated rows get
    equal results; an empty table gives an empty result.  Columns named like
    the added ones are replaced; the others stay as they are.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    share = min(1.0, 2 * SAMPLE_ROWS / max(1, rows.select("text").count()))
    sample = saved(text_statistics(rows.select("text").sample(share, 11).limit(SAMPLE_ROWS)))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    cascade = F.when(F.col("base_failed"), False)
    for rule in order_rules(sample, rules):
        cascade = cascade.when(F.expr(rule.rejects), False)
    found = text_statistics(rows).withColumn("base_failed", base).withColumn("kept", cascade.otherwise(True))
    added = [c for c in found.columns if c not in ("_row", "text", "words")]
    return found.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c not in added), *added)


def document_quality(spark: SparkSession, table_root: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    found = apply_rules(read_table(spark, table_root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
