"""Sentiment lexicons of any size: learnt from star ratings, and joined to the reviews' words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.operators.sentiment import mean_score, text_words, with_polarity
from glimmer.settings import materialize

#: Reviews that a learnt word must occur in, and the least polarity it must have.
LEAST_REVIEWS, LEAST_POLARITY = 5, 0.1
#: Words of a lexicon that every task can hold.
MAX_HELD_WORDS = 200_000


def learn_lexicon(reviews: DataFrame, text_column: str = "text", rating_column: str = "rating") -> DataFrame:
    """(word, polarity, review_count): words whose reviews are rated above or below the mean.

    A word's polarity is how far the mean rating of its reviews lies from the
    mean of all, as a share of what is possible in that direction.
    """
    rated = reviews.select(F.col(rating_column).alias("rating"), F.array_distinct(F.transform(text_words(text_column), lambda x: x["w"])).alias("words"))
    mean = F.lit(reviews.agg(F.avg(rating_column)).first()[0]).cast("double")
    # A plain explode would first filter by the words, and so find them twice.
    words = rated.select("rating", F.explode_outer("words").alias("word")).where("word IS NOT NULL").groupBy("word").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("own"))
    above = F.col("own") - mean
    polarity = F.round(F.when(above > 0, above / (5 - mean)).when(above < 0, above / (mean - 1)).otherwise(0.0), 6)
    found = words.where(F.col("review_count") >= LEAST_REVIEWS).select("word", polarity.alias("polarity"), "review_count")
    return found.where(F.abs("polarity") >= LEAST_POLARITY)


def score_texts(reviews: DataFrame, entries: DataFrame, text_column: str = "text", out: str = "polarity") -> DataFrame:
    """Add the polarity of each text under a lexicon (word, p, f) of any size.

    Texts are scored where they are while every task can hold the lexicon;
    only for a larger one are their words joined to it.
    """
    held = entries.select("word", "p", "f").limit(MAX_HELD_WORDS + 1).collect()
    if len(held) <= MAX_HELD_WORDS:
        return with_polarity(reviews, [tuple(entry) for entry in held], text_column, out)
    return score_by_join(materialize(reviews), entries, text_column, out)


def score_by_join(reviews: DataFrame, entries: DataFrame, text_column: str = "text", out: str = "polarity") -> DataFrame:
    """Add the polarity of each text under a lexicon (word, p, f) too large for one task.

    Gives the scores of ``sentiment.with_polarity``.  Each distinct text is
    scored once: its words are joined to the lexicon, and put back in their
    order by their places.
    """
    texts = materialize(reviews.select(F.col(text_column).alias("_text")).where("_text IS NOT NULL").distinct()
                        .withColumn("_id", F.monotonically_increasing_id()))
    words = texts.select("_id", F.posexplode(text_words("_text")).alias("_at", "_word")).select("_id", "_at", "_word.*")
    entries = entries.select(F.col("word").alias("w"), F.struct("p", "f").alias("i"))
    placed = words.join(entries, "w", "left").groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("_at", "w", "b", "i"))).alias("_words"))
    scores = texts.join(placed.select("_id", mean_score(F.col("_words")).alias(out)), "_id").select("_text", out)
    found = reviews.join(scores, F.col(text_column) == F.col("_text"), "left")
    return found.select(*reviews.columns, F.coalesce(out, F.lit(0.0)).alias(out))
