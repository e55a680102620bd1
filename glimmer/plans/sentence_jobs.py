"""The labelling job by sentence, for reviews that praise one thing and fault another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer import settings
from glimmer.operators import prepare, sentences, sentiment
from glimmer.plans import labelling
from glimmer.sources.tables import read_tables

REVIEW_KEYS = ("parent_asin", "user_id", "new_main_category")


def reviews_with_sentences(products: DataFrame, reviews: DataFrame, lexicon: DataFrame, rules: DataFrame | list) -> DataFrame:
    """Reviews of categorised products with their labelled ``sentences``; those without any are left out.

    Sentences are labelled before the join, so a product listed twice costs
    no second labelling.
    """
    labelled = sentences.labelled_sentences("text", sentiment.lexicon_map(lexicon))
    rows = labelling.spread(reviews.select("parent_asin", "user_id", "text"))
    # Out of inline the array is computed once, however often it is used.
    rows = rows.select("parent_asin", "user_id", F.inline(F.array(F.struct(labelled.alias("sentences"))))).where(F.size("sentences") > 0)
    categorized = labelling.categorized_products(products, rules).where("new_main_category IS NOT NULL")
    return prepare.join_reviews(categorized.select("parent_asin", "new_main_category"), rows).select(*REVIEW_KEYS, "sentences")


def mention_counts(reviews: DataFrame) -> DataFrame:
    """How many reviews have a category, aspect and sentiment in at least one sentence."""
    kinds = F.array_distinct(F.transform("sentences", lambda s: F.struct(s["tag"].alias("tag"), s["sentiment"].alias("sentiment"))))
    return (reviews.select(F.col("new_main_category").alias("category"), F.inline(kinds))
            .groupBy("category", "tag", "sentiment").agg(F.count(F.lit(1)).alias("review_count")))


def label_review_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence that names an aspect, with its aspect and sentiment; the sentences and review counts are written."""
    out = settings.job_dir(spark, "label_review_sentences", root)
    reviews = settings.materialize(reviews_with_sentences(*read_tables(spark, root, "products", "reviews", "lexicon", "category_rules")))
    rows = reviews.select(*REVIEW_KEYS, F.inline("sentences")).select(
        *REVIEW_KEYS, "sentence_no", "sentence", "tag", "polarity", "sentiment")
    rows.write.mode("overwrite").parquet(out + "/sentences")
    mention_counts(reviews).write.mode("overwrite").parquet(out + "/review_counts")
    return spark.read.schema(rows.schema).parquet(out + "/sentences")
