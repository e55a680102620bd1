r"""Secret detection with a trigram index.

Each rule is a regular expression.  From it follows which runs of three
characters a match must hold, as an OR of ANDs; an inverted index of those
trigrams gives the documents that can match, and only those are searched with
the expression.  Rules without such trigrams search every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.functions.exprs import let, sql_string
from glimmer.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: what it looks like, and how long the given group of a match must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("private-key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _runs(parsed) -> list[str]:
    """The literal runs of every alternative of a parsed expression, with \\0 where other characters may stand."""
    found = [""]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            more = [chr(value).lower()]
        elif name == "SUBPATTERN":
            more = _runs(value[-1])
        elif name == "BRANCH":
            more = [x for branch in value[1] for x in _runs(branch)]
        elif name == "MAX_REPEAT" and value[0]:
            more = [x + "\0" for x in _runs(value[2])]
        elif name == "MAX_REPEAT" and value[1] == 1 and "\0" not in "".join(_runs(value[2])):
            more = ["", *_runs(value[2])]
        else:
            more = ["\0"]
        found = [a + b for a in found for b in more]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of trigrams (lower case) of which any match holds one set whole; None if a match may do without."""
    sets = {frozenset(run[i : i + 3] for run in runs.split("\0") for i in range(len(run) - 2)) for runs in _runs(re._parser.parse(pattern))}
    return None if frozenset() in sets else sorted(sets, key=sorted)


def _candidates(docs: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """(_id, _rules): the rules, by number, whose trigram query each document's postings fulfil."""
    trigrams = sorted({t for sets in queries.values() for s in sets for t in s})
    low = docs.select("_id", F.lower("_text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.col("low").contains(t), F.lit(i)) for i, t in enumerate(trigrams))))
    postings = low.select("_id", F.explode(held).alias("trigram"))
    # The postings of a document meet as bits, 62 trigrams to a number.
    words = range(len(trigrams) // 62 + 1)
    bits = postings.groupBy("_id").agg(*(F.bit_or(F.expr(f"IF(trigram div 62 = {w}, shiftleft(1L, trigram % 62), 0L)")).alias(f"w{w}") for w in words))

    def holds(wanted: frozenset[str]) -> str:
        masks = [sum(1 << trigrams.index(t) % 62 for t in wanted if trigrams.index(t) // 62 == w) for w in words]
        return "(" + " AND ".join(f"w{w} & {m}L = {m}L" for w, m in enumerate(masks) if m) + ")"

    fits = [F.when(F.expr(" OR ".join(map(holds, sets))), F.lit(rule)) for rule, sets in queries.items()]
    return bits.select("_id", F.array_compact(F.array(*fits)).alias("_rules")).where("size(_rules) > 0")


def _spans(text: Column, rule: SecretRule, number: int) -> Column:
    """Start, rule number and end of each match that is long enough, in characters."""
    at = sql_string(rule.pattern)

    def placed(found: Column) -> Column:
        # What lies between the matches gives their places.
        between = F.transform(F.split(text, rule.pattern, -1), F.length)
        none = F.expr("cast(array() AS array<struct<start:int,rule:int,end:int,match:string>>)")

        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + pair["gap"]
            end = start + F.length(pair["match"])
            span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"), pair["match"].alias("match"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(found, between, lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        return F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    spans = let(F.expr(f"regexp_extract_all(_text, {at}, 0)"), lambda found: F.when(F.size(found) > 0, placed(found)))
    value = lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least
    return F.filter(spans, value)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, rule, end) by place, in characters, end exclusive.

    ``rule`` is the rule's place in ``rules``.  Each rule finds its leftmost
    matches that do not overlap and drops those that are too short.  A null
    or empty text has none.  Rows that share an id, or have none, are
    candidates together but searched each by itself.  A column named secrets
    is replaced; the others stay as they are.
    """
    rows = docs.drop("secrets").withColumns({"_id": F.col(id_column), "_text": F.coalesce(F.col(text_column).cast("string"), F.lit(""))})
    queries = {i: q for i, rule in enumerate(rules) if (q := trigram_query(rule.pattern))}
    if queries:
        found = _candidates(rows, queries).withColumnRenamed("_id", "_found")
        rows = rows.join(found, F.col("_id").eqNullSafe(F.col("_found")), "left").drop("_found")
    else:
        rows = rows.withColumn("_rules", F.array().cast("array<int>"))
    none = F.array().cast("array<struct<start:int,rule:int,end:int,match:string>>")
    each = [F.coalesce(F.when(F.array_contains("_rules", i) if i in queries else F.lit(True), _spans(F.col("_text"), rule, i)), none) for i, rule in enumerate(rules)]
    spans = F.transform(F.array_sort(F.concat(*each)), lambda s: F.struct(s["start"], s["rule"], s["end"]))
    return rows.withColumn("secrets", spans).drop("_id", "_text", "_rules")


#: Spans that are masked together, within the stretch of text that they cover.
SPANS_TOGETHER = 100


def mask_secrets(found: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span that ``find_secrets`` reported by ``mask``; overlapping spans count as one."""
    text = F.col(text_column)
    last = lambda spans: F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))

    def block(i: Column) -> Column:
        """The text from the end of all earlier spans to the end of this block's, masked."""
        own, low = F.slice("secrets", i * SPANS_TOGETHER + 1, F.lit(SPANS_TOGETHER)), last(F.slice("secrets", F.lit(1), i * SPANS_TOGETHER))

        def masked(x: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                before = F.substring(x["part"], state["at"] - x["low"] + 1, span["start"] - state["at"])
                kept = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"])
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("out"))

            return F.aggregate(x["own"], F.struct(x["low"].alias("at"), F.lit("").alias("out")), step, lambda s: s["out"])

        part = F.substring(text, low + 1, F.greatest(last(own) - low, F.lit(0)))
        return let(F.struct(own.alias("own"), low.alias("low"), part.alias("part")), masked)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("secrets") - 1) / SPANS_TOGETHER).cast("int")), block)
    masked = F.concat(F.array_join(blocks, ""), F.substring(text, last(F.col("secrets")) + 1, F.length(text)))
    return found.withColumn(text_column, F.when(F.size("secrets") > 0, masked).otherwise(text)).drop("secrets")


def document_secrets(spark: SparkSession, table_root: str) -> DataFrame:
    """The secrets in every document: counts of the base kinds, a digest of their places, and all places."""
    rules = BASE_RULES + MORE_RULES
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rule"] + 1), s["start"], s["end"])), ",")
    counts = [F.size(F.filter("secrets", lambda s: s["rule"] == 0)), F.size(F.filter("secrets", lambda s: s["rule"] == 1)), F.size(F.filter("secrets", lambda s: s["rule"] == 2))]
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    found = find_secrets(read_table(spark, table_root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *(c.cast("long").alias(f"n_{r.kind}") for c, r in zip(counts, BASE_RULES)),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
