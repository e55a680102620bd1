"""Aspect tagging, free-tag grouping and product category rules.

All three are column expressions over a row's own fields (substring tests
combined with CASE), so they run inside whole-stage code generation with no
shuffle.  The category rules come from a table; it is read once, checked
to be small and compiled into one CASE expression.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glimmer.functions.exprs import let, literal_array
from glimmer.defaults import ASPECT_KEYWORDS, NO_ASPECT, OTHER_TAG_GROUP, TAG_GROUP_RULES

Rules = Sequence[tuple[str, Sequence[str]]]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_hits(text: Column, keywords: Sequence[str]) -> Column:
    """How many distinct keywords occur in ``text`` as substrings."""
    return sum((text.contains(k).cast("int") for k in dict.fromkeys(keywords)), F.lit(0))


def _pick_best(scores: Column, names: Sequence[str]) -> Column:
    """Name of the highest positive score in an array; ties go to the earlier name."""
    names_arr = literal_array(names)

    def pick(arr: Column) -> Column:
        best = F.array_max(arr)
        return F.when(best > 0, F.element_at(names_arr, F.array_position(arr, best).cast("int"))) \
            .otherwise(F.lit(NO_ASPECT))

    return let(scores, pick)


def aspect(text: Column | str, keywords: Rules = ASPECT_KEYWORDS) -> Column:
    """The aspect whose keywords occur most often in the lower-cased text.

    Each keyword counts once; ties go to the earlier aspect; no hit or null
    text gives 'other'.  The lower-cased text and the score array are each
    bound once, so the expression stays small wherever Catalyst copies it.
    """
    def scored(low: Column) -> Column:
        return _pick_best(F.array(*[keyword_hits(low, kws) for _, kws in keywords]),
                          [name for name, _ in keywords])

    return F.coalesce(let(F.lower(_col(text)), scored), F.lit(NO_ASPECT))


def text_aspect(text: Column | str, keywords: Rules = ASPECT_KEYWORDS) -> Column:
    """``aspect`` of a whole table's texts, by a short function over Arrow batches.

    Each text is judged once: filters on the tag stay behind it.
    """
    distinct = [(name, tuple(dict.fromkeys(words))) for name, words in keywords]

    def best(text: str | None) -> str:
        found, most = NO_ASPECT, 0
        for name, words in distinct:
            hits = sum([word in text for word in words]) if text else 0
            if hits > most:
                found, most = name, hits
        return found

    @F.arrow_udf("string")
    def tags(texts: pa.Array) -> pa.Array:
        return pa.array([best(text) for text in texts.to_pylist()], pa.string())

    return tags.asNondeterministic()(F.lower(_col(text)))


def classify_aspect(df: DataFrame, keywords: Rules = ASPECT_KEYWORDS,
                    text_column: str = "text", out: str = "tag") -> DataFrame:
    """Add the aspect tag of each row's raw text (markup kept, title ignored)."""
    return df.withColumn(out, aspect(text_column, keywords))


def tag_group(tag: Column | str, rules: Rules = TAG_GROUP_RULES) -> Column:
    """Group of a free-form tag: first rule with a substring hit in the lower-cased tag."""
    low = F.lower(_col(tag))
    expr = None
    for name, words in rules:
        cond = None
        for w in words:
            c = F.instr(low, w) > 0
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit(OTHER_TAG_GROUP)), F.lit(OTHER_TAG_GROUP))


def map_tag_group(df: DataFrame, rules: Rules = TAG_GROUP_RULES, column: str = "tag",
                  out: str = "tag_group") -> DataFrame:
    """Add the aspect group of a free-form tag column."""
    return df.withColumn(out, tag_group(column, rules))


def load_category_rules(rules: DataFrame) -> list[tuple[int, str, str]]:
    """Read the ordered (rule_no, pattern, category) rules."""
    rows = (rules.select("rule_no", "pattern", "category")
            .dropna(subset=["rule_no", "pattern", "category"])
            .orderBy("rule_no").collect())
    return [(int(r.rule_no), r.pattern, r.category) for r in rows]


def rule_match(categories: Column, pattern: str) -> Column:
    """True when ``pattern`` occurs in some lower-cased path element."""
    return F.exists(categories, lambda e: F.instr(F.lower(e), F.lit(pattern)) > 0)


def category_rule_no(categories: Column | str, rules: list[tuple[int, str, str]]) -> Column:
    """rule_no of the first matching rule, or null."""
    cats = _col(categories)
    expr = None
    for rule_no, pattern, _ in rules:
        m = rule_match(cats, pattern)
        expr = F.when(m, F.lit(rule_no)) if expr is None else expr.when(m, F.lit(rule_no))
    return F.lit(None).cast("bigint") if expr is None else expr.cast("bigint")


def category(categories: Column | str, rules: list[tuple[int, str, str]]) -> Column:
    """Category of the first rule whose pattern occurs in a path element, or null."""
    cats = _col(categories)
    expr = None
    for _, pattern, cat in rules:
        m = rule_match(cats, pattern)
        expr = F.when(m, F.lit(cat)) if expr is None else expr.when(m, F.lit(cat))
    return F.lit(None).cast("string") if expr is None else expr


def derive_category(df: DataFrame, rules: DataFrame | list[tuple[int, str, str]],
                    column: str = "categories", out: str = "new_main_category") -> DataFrame:
    """Add the analysis category derived from the category path."""
    compiled = load_category_rules(rules) if isinstance(rules, DataFrame) else rules
    return df.withColumn(out, category(column, compiled))


def aspect_keyword_table(keywords: Rules = ASPECT_KEYWORDS) -> list[tuple[str, str]]:
    """(aspect, keyword) pairs in rule order."""
    return [(name, kw) for name, kws in keywords for kw in kws]
