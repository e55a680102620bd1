"""Sentences of reviews, each with its own aspect and sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glimmer.defaults import NO_ASPECT
from glimmer.functions import text as texts
from glimmer.functions.exprs import let
from glimmer.operators import classify, sentiment

#: Opening, closing and empty br and p tags, with or without attributes.
LINE_TAGS = r"(?i)</?(?:br|p)(?:[\s/][^>]*)?>"
#: A sentence ends at a line break, or at white space after a full stop, exclamation or question mark.
SENTENCE_END = rf"[\r\n]|(?<=[.!?]){texts.WS}"


def sentences(text: Column | str) -> Column:
    """The sentences of a review's text without markup, trimmed, none of them empty; a null text has none."""
    plain = texts.strip_html(F.regexp_replace(texts.text_or_empty(text), LINE_TAGS, "\n"))
    return F.filter(F.transform(F.split(plain, SENTENCE_END), texts.trim_space), lambda s: s != "")


def labelled_sentences(text: Column | str, lexicon: sentiment.Lexicon) -> Column:
    """The sentences that name an aspect: (sentence_no, sentence, tag, polarity, sentiment), counted from 1 over all sentences."""
    tagged = F.transform(sentences(text), lambda s, i: F.struct(
        (i + 1).cast("int").alias("sentence_no"), s.alias("sentence"), classify.aspect(s).alias("tag")))

    def scored(x: Column) -> Column:
        return let(sentiment.polarity(x["sentence"], lexicon), lambda p: F.struct(
            x["sentence_no"].alias("sentence_no"), x["sentence"].alias("sentence"), x["tag"].alias("tag"),
            p.alias("polarity"), sentiment.label(p).alias("sentiment")))

    return F.transform(F.filter(tagged, lambda x: x["tag"] != NO_ASPECT), scored)
