"""Sentences of made-up reviews and their labels."""

from __future__ import annotations

from glimmer.operators.sentences import labelled_sentences, sentences
from glimmer.operators.sentiment import Lexicon


def test_where_sentences_end(spark):
    cases = {
        "One. Two!? Three": ["One.", "Two!?", "Three"],
        "It is 1.5 oz... ok": ["It is 1.5 oz...", "ok"],
        "a<br />b</p><P class='x'>c<pre>d<b>e</b>": ["a", "b", "cde"],
        " . . \r\n\n !": [".", ".", "!"],
        "x &amp; y.&#10;z": ["x & y.", "z"],
        "": [], None: [], "<br>": [],
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", sentences("text").alias("found")).collect()
    assert {r.text: r.found for r in rows} == cases


def test_each_sentence_has_its_own_label(spark):
    text = "Good serum! Nothing here. But the box arrived damaged."
    lexicon = Lexicon([("damaged", -0.5, None), ("good", 0.7, None)])
    row = spark.createDataFrame([(text,)], "text string").select(labelled_sentences("text", lexicon).alias("found")).first()
    assert [(s.sentence_no, s.tag, s.sentiment) for s in row.found] == [(1, "Quality", "positive"), (3, "Packing", "negative")]
