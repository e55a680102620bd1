"""Hand-worked cases for the column functions and row-level operators."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glimmer.defaults import ENGLISH_STOP_WORDS, SHORT_STOP_WORDS
from glimmer.functions import text, word_lists
from glimmer.operators import classify, prepare, sentiment


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first().out


@pytest.mark.parametrize("value, expected", [
    (None, "other"), ("", "other"), ("nothing here", "other"),
    ("GOOD bottle", "Quality"),                   # tie goes to the earlier aspect
    ("good good good bottle cap", "Packaging"),   # repeats count once
    ("an escape", "Packaging"),                   # 'escape' contains 'cap'
    ("bubble wrap", "Packing"),
    ("I brought it home", "Quality"),             # 'brought' contains 'rough'
])
def test_aspect(spark, value, expected):
    assert one(spark, classify.aspect(F.col("v")), value) == expected
    assert one(spark, classify.text_aspect("v"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("box", "Packaging"), ("Packing", "Packing"), ("smooth delivery", "Quality"), (None, "Other"),
    (" QUALITY ", "Quality"), ("Shipping & Delivery", "Packing"), ("packaging/box", "Packaging"),
    ("price", "Other"), ("", "Other"),
])
def test_tag_group(spark, value, expected):
    assert one(spark, classify.tag_group(F.col("v")), value) == expected


def test_sentiment_label_thresholds(spark):
    rows = spark.createDataFrame([(0.1,), (-0.1,), (0.11,), (-0.11,)], "p double")
    got = [r.s for r in rows.select(sentiment.label("p").alias("s")).collect()]
    assert got == ["neutral", "neutral", "positive", "negative"]


def test_polarity_rules(spark):
    # A made-up lexicon for the test: 'good' 0.5, 'very' an intensifier of 1.5.
    lex = sentiment.Lexicon([("good", 0.5, None), ("very", 0.0, 1.5), ("bad", -0.6, None)])
    cases = {
        "good": 0.5, "very good": 0.75, "not good": -0.25, None: 0.0, "good!": 0.625,
        "don't very good": -0.375, "very": 0.0, "bad bad": -0.6, "no words here": 0.0,
        "It’s good": 0.5, "isn’t good": -0.25,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.p for r in rows.select("v", sentiment.polarity("v", lex).alias("p")).collect()}
    assert got == cases


def test_strip_html(spark):
    assert one(spark, text.strip_html("v"), "<p>a &amp; b</p>") == "a & b"
    assert one(spark, text.strip_html("v"), "&amp;lt;") == "&lt;"
    assert one(spark, text.strip_html("v"), "1 < 2") == "1 < 2"
    assert one(spark, text.strip_html("v"), "x<script>var a = '<b>';</script>y<!-- c -->z") == "xyz"
    assert one(spark, text.strip_html("v"), "it&#39;s &#x263A;") == "it's ☺"
    assert one(spark, text.strip_html("v"), None) == ""


def test_clean_text_short_list(spark):
    got = one(spark, text.clean_text("v", SHORT_STOP_WORDS), "It doesn't foam.<br />Nice 10oz")
    assert got == "doesnt foamnice oz"


def test_tokenize_and_stop_words(spark):
    got = one(spark, text.remove_stop_words(text.tokenize("v")), "  The pump, the PUMP\tpump ")
    assert got == ["pump,", "pump", "pump"]
    arr = spark.createDataFrame([(["the", "pump", "pump"],)], "v array<string>")
    assert arr.select(text.remove_stop_words("v").alias("o")).first().o == ["pump", "pump"]
    assert len(ENGLISH_STOP_WORDS) == 181


def test_stop_list_is_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_group_slug(spark):
    assert one(spark, text.group_slug("v"), "A & B") == "A_&_B"
    assert one(spark, text.group_slug("v", strict=True), "A & B") == "A___B"


@pytest.mark.parametrize("value, expected", [
    ("12.99", 12.99), (" 7 ", 7.0), ("12.9", 12.9), ("None", None), ("", None), ("$8.50", None),
    ("8.50 - 15.30", None), (None, None), ("7.", None),
])
def test_parse_price(spark, value, expected):
    assert one(spark, prepare.parse_price("v"), value) == expected


def test_cloud_words(spark):
    got = one(spark, text.cloud_words("v", ENGLISH_STOP_WORDS), "The pump's 2 pumps, glass; 2020 it's")
    assert got == ["pump", "pumps", "glass"]


def test_tables_and_expressions_score_alike(spark):
    """Made-up texts of odd words: numerals that are no digits, other alphabets, curly apostrophes, marks."""
    import random
    rng = random.Random(3)
    pieces = ["good", "very", "bad", "not", "don’t", "isn't", "GOOD!", "very!", "½", "²", "٣", "добро", "é", "'", "_", "!", "İ", "𝒳", "一", " ", " ", " ", " ", "-", "Ⅷ", "e\u0301"]
    texts = [("".join(rng.choices(pieces, k=rng.randrange(30))),) for _ in range(2000)] + [(None,), ("",)]
    lex = sentiment.Lexicon([("good", 0.5, None), ("very", 0.2, 1.5), ("bad", -0.7, None), ("добро", 0.9, None)])
    rows = sentiment.with_polarity(spark.createDataFrame(texts, "text string"), lex)
    assert rows.where(~sentiment.polarity("text", lex).eqNullSafe(rows["polarity"])).count() == 0
    assert rows.where("polarity <> 0").count() > 1000


def test_scores_of_tables_and_of_columns_agree(spark):
    # Made-up texts of words and marks in any order.
    rng = random.Random(5)
    pieces = ["good", "bad", "very", "not", "isn't", "!", "!!", " ", " ", " ", "-", "\u00e9", "\t", "\x1c", "7", "'", "\u2019", "\n"]
    texts = spark.createDataFrame([("".join(rng.choices(pieces, k=12)),) for _ in range(600)], "text string")
    lexicon = sentiment.Lexicon([("bad", -0.7, None), ("good", 0.7, None), ("very", 0.2, 1.3)])
    scored = sentiment.with_polarity(texts, lexicon).withColumn("expected", sentiment.polarity("text", lexicon))
    assert scored.where("polarity != expected").collect() == []
    assert scored.where("polarity != 0").count() > 200


#: Made up for the test: markup, character references, spaces and letters of many kinds.
ODD_TEXTS = [
    None, "", " ", "Good value,\tI'd buy it's 2 again!", "end.<br />Next<BR>one <script>x = 1;</SCRIPT >b<!-- no\n-->c < d > e <3",
    "&lt;b&gt; &amp;lt; &AMP; &#39;s &#X41;b &#0; &#xD800; &#1114112; &#65279; &#x1F600; &#12345678; &# &", "a\x1cb\x85c\xa0d e　f​g\x00h\x7fi",
    "Ésta CREMA está muy-bien, ΟΔΟΣ İstanbul Kelvin ½ ² ٣٤ x's 's _a_ 12's don't", "日本語 のテスト ✨️ éclair",
]


def test_word_lists_match_the_column_expressions(spark):
    table = spark.createDataFrame([(text,) for text in ODD_TEXTS], "text string")
    stop = ("the", "it", "b", "i'd")
    pairs = [
        (word_lists.report_terms("text", stop), text.letter_terms(text.clean_text("text", stop))),
        (word_lists.topic_tokens("text", stop), text.remove_stop_words(text.tokenize("text"), stop)),
        (word_lists.cloud_words("text", stop), text.cloud_words(text.strip_html("text"), stop)),
    ]
    for found, wanted in pairs:
        for row in table.select("text", found.alias("found"), wanted.alias("wanted")).collect():
            assert row.found == row.wanted, row.text


def test_ascii_texts_score_as_one_by_one():
    # Texts made up for the test, with every rule of the score.
    texts = ["", "!", "good", "not very good!", "isn't good", "very", "good very", "never very good! bad", "x good!! 'good", "very! good"]
    entries = [("good", 0.7, None), ("bad", -0.7, None), ("very", 0.2, 1.3)]
    one = sentiment.text_scorer(entries)
    assert sentiment.ascii_scorer(entries)(pa.array(texts)).to_pylist() == [one(text) for text in texts]
