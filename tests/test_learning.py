"""Ratings and lexicons learnt from reviews.  All reviews are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from glimmer.operators import lexicons, ratings, sentiment
from glimmer.plans import learning_jobs


def test_ratings_follow_the_text(spark, small_root, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(6000):
        stars = rng.choice([1, 2, 4, 5])
        text = " ".join(rng.choices(["awful", "leaks", "weak"] if stars < 3 else ["lovely", "soft", "great"], k=2) + rng.choices(["cream", "box", "day", "skin"], k=4))
        rows.append(("p", f"u{i}", None, float(stars), text))
    rows += [("p", "u", None, 3.0, None), ("p", "u", None, 3.0, ""), ("p", "u", None, 1.0, rows[0][4])]
    spark.createDataFrame(rows, "parent_asin string, user_id string, timestamp timestamp, rating double, text string").write.parquet(str(tmp_path / "reviews.parquet"))
    found = learning_jobs.predict_rating_from_text(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    by_text = {}
    for r in found:
        assert 1 <= r.predicted_rating <= 5
        held, predicted = by_text.setdefault(r.text or "", (r.held_out, r.predicted_rating))
        assert held == r.held_out and abs(predicted - r.predicted_rating) < 1e-6
    held = [r for r in found if r.held_out]
    known = [r.rating for r in found if not r.held_out]
    mean = sum(known) / len(known)
    assert 0.1 < len({r.text for r in held}) / len(by_text) < 0.3
    assert sum((r.rating - r.predicted_rating) ** 2 for r in held) < 0.4 * sum((r.rating - mean) ** 2 for r in held)


def test_joined_lexicon_scores_like_the_small_one(spark):
    texts = ["Not very good! Bad.", "good good!", None, "", "don't like it's", "very bad box, never very good", "nothing", "good good!"]
    entries = [("good", 0.7, None), ("bad", -0.6, None), ("very", 0.2, 1.3), ("like", 0.3, None)]
    many = entries + [(f"w{i}", 0.5, None) for i in range(100_000)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    got = lexicons.score_by_join(rows, spark.createDataFrame(many, "word string, p double, f double"))
    want = sentiment.with_polarity(rows, sentiment.Lexicon(entries))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_texts_are_scored_in_place_while_tasks_can_hold_the_lexicon(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "good good!"), (2, None), (3, "not bad"), (3, "not bad")], "n int, text string")
    entries = spark.createDataFrame([("good", 0.7, None), ("bad", -0.6, None)], "word string, p double, f double")
    held = lexicons.score_texts(rows, entries)
    assert "Exchange" not in held._jdf.queryExecution().toString()
    monkeypatch.setattr(lexicons, "MAX_HELD_WORDS", 1)
    joined = lexicons.score_texts(rows, entries)
    assert "Join" in joined._jdf.queryExecution().toString()
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, joined.collect()))


def test_learnt_lexicon(spark, small_root):
    reviews = spark.read.parquet(f"{small_root}/reviews.parquet").select("text", "rating")
    rows = reviews.collect()
    mean = sum(r.rating for r in rows) / len(rows)
    held = {}
    for r in rows:
        for word in set(re.findall(r"[^\W_]+(?:[^\W_]|')*|'(?:[^\W_]|')*", (r.text or "").lower().replace("’", "'"))):
            held.setdefault(word, []).append(r.rating)
    want = {}
    for word, stars in held.items():
        above = sum(stars) / len(stars) - mean
        polarity = round(above / (5 - mean) if above > 0 else above / (mean - 1), 6)
        if len(stars) >= 5 and abs(polarity) >= 0.1:
            want[word] = (polarity, len(stars))
    found = {r.word: (r.polarity, r.review_count) for r in lexicons.learn_lexicon(reviews).collect()}
    assert found.keys() == want.keys()
    assert all(n == want[w][1] and abs(p - want[w][0]) < 2e-6 for w, (p, n) in found.items())
    labelled = learning_jobs.relabel_with_learned_lexicon(spark, small_root)
    assert labelled.columns == ["parent_asin", "user_id", "text", "tag", "sentiment", "learned_polarity", "learned_sentiment"]
    assert labelled.where(F.abs("learned_polarity") > 1).isEmpty() and labelled.count() > 0


def test_training_reads_stored_features(spark, monkeypatch):
    seen, fit = [], ratings.LinearRegression.fit
    monkeypatch.setattr(ratings.LinearRegression, "fit", lambda self, rows, *more: (seen.append(rows), fit(self, rows, *more))[1])
    ratings.fit_ratings(spark.createDataFrame([("good cream", 5.0), ("bad cream", 1.0)], "text string, rating double"))
    assert "regexp_replace" not in seen[0]._jdf.queryExecution().toString()
