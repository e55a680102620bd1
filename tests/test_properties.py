"""Property tests: roll-ups, partitioning independence and value ranges."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from glimmer.operators import sentiment
from glimmer.plans import jobs

WORDS = ["soft", "scent", "pump", "glow", "jar", "lid", "not", "very", "good", "bad", "great"]
PROPERTY = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_rating_summary_rolls_up_to_group_summary(spark, small_root):
    by_rating = Counter()
    for r in jobs.tfidf_summary_by_rating(spark, small_root).collect():
        by_rating[(r.new_main_category, r.tag, r.sentiment)] += r.review_count
    groups = {(r.category, r.tag, r.sentiment): r.review_count
              for r in jobs.tfidf_group_summary(spark, small_root).collect()}
    assert dict(by_rating) == groups


@PROPERTY
@given(texts=st.lists(st.one_of(st.none(), st.lists(
    st.sampled_from(WORDS + ["!", " ", "n't", "never", "’", "so", "Really", "x"]), max_size=15).map("".join)),
    min_size=1, max_size=10))
def test_polarity_stays_in_range(spark, texts):
    # A made-up lexicon for the test with strong intensifiers.
    lex = sentiment.Lexicon([("good", 0.9, None), ("bad", -0.9, None), ("great", 1.0, None),
                             ("very", 0.2, 1.8), ("so", 0.0, 1.5), ("really", 0.1, 1.3)])
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select(sentiment.polarity("text", lex).alias("p")).collect():
        assert -1.0 <= r.p <= 1.0
