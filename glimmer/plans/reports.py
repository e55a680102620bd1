"""The standard reports, each from the analysis table it is given.

A release holds the analysis table and all reports made from it.  It is
written to a new folder and becomes visible as a whole, so readers always
find one consistent set, the last one that was finished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer import defaults
from glimmer.defaults import GROUP_KEYS
from glimmer.functions import word_lists
from glimmer.operators import aggregates, terms
from glimmer.settings import materialize
from glimmer.sources import commits, files

REPORT_KEYS = ("category", "tag", "sentiment")
RATING_KEYS = ("new_main_category", "rating", "tag", "sentiment")
ANALYSIS = "build_analysis_table"
#: The standard reports with the columns of their files; lists are written as text.
REPORTS = {
    "group_review_counts": "category string, tag string, sentiment string, review_count bigint",
    "tfidf_terms_by_group": "category string, tag string, sentiment string, term string, score double, rank int",
    "tfidf_group_summary": "category string, tag string, sentiment string, review_count bigint, top_terms string",
    "tfidf_summary_by_rating": "new_main_category string, rating int, tag string, sentiment string, review_count bigint, top_terms string",
    "word_cloud_frequencies": "category string, tag string, sentiment string, term string, count bigint, weight double",
    "word_cloud_manifest": "category string, tag string, sentiment string, review_count bigint, wordcloud_file string",
    "lda_global_topics": "topic int, termIndices string, termWeights string, top_words string",
}


def as_category(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("new_main_category", "category")


def with_star_rating(analysis: DataFrame) -> DataFrame:
    """Rows that have a rating, cut to whole stars."""
    return analysis.filter(F.col("rating").isNotNull()).withColumn("rating", F.col("rating").cast("int"))


def group_counts(analysis: DataFrame) -> DataFrame:
    """Reviews per category, aspect and sentiment."""
    return as_category(aggregates.group_counts(analysis, GROUP_KEYS))


def term_docs(analysis: DataFrame, keys: Sequence[str], stop_words: Sequence[str] = defaults.LONG_STOP_WORDS) -> DataFrame:
    """Each review's TF-IDF terms with its group."""
    return analysis.select(*keys, word_lists.report_terms("text", stop_words).alias("tokens"))


def group_terms(docs: DataFrame) -> DataFrame:
    """The best TF-IDF terms of every group, from ``term_docs`` that are stored."""
    scores = terms.tfidf_scores(docs, list(GROUP_KEYS), defaults.TFIDF_TERMS, materialize_docs=False)
    return scores.select(*GROUP_KEYS, "term", "score", F.col("rank").cast("int"))


def term_summary(docs: DataFrame, keys: Sequence[str], scores: DataFrame | None = None) -> DataFrame:
    """Review count and five best TF-IDF terms of every group, from ``term_docs`` that are stored."""
    keys = list(keys)
    if scores is None:
        scores = terms.tfidf_scores(docs, keys, defaults.TFIDF_TERMS, materialize_docs=False)
    return terms.summarize_terms(aggregates.group_counts(docs, keys), scores, keys).select(*keys, "review_count", "top_terms")


def cloud_frequencies(analysis: DataFrame) -> DataFrame:
    """The 200 most frequent words of each group with plural folding and relative weights."""
    words = word_lists.cloud_words("text", defaults.ENGLISH_STOP_WORDS)
    counts = terms.word_frequencies(analysis.select(*GROUP_KEYS, words.alias("words")), list(GROUP_KEYS), defaults.CLOUD_WORDS)
    return as_category(counts.select(*GROUP_KEYS, "term", "count", "weight"))


def cloud_manifest(analysis: DataFrame) -> DataFrame:
    """Every group with its review count and word-cloud file name."""
    return as_category(terms.cloud_manifest(analysis, GROUP_KEYS)).select(*REPORT_KEYS, "review_count", "wordcloud_file")


def standard_reports(analysis: DataFrame) -> dict[str, DataFrame]:
    """All standard reports by name."""
    from glimmer.plans.topics_jobs import corpus_topics
    docs = materialize(term_docs(analysis, [*GROUP_KEYS, "rating"]))  # each text is cut into terms once
    scores = materialize(group_terms(docs))
    return {
        "group_review_counts": group_counts(analysis),
        "tfidf_terms_by_group": as_category(scores),
        "tfidf_group_summary": as_category(term_summary(docs, GROUP_KEYS, scores)),
        "tfidf_summary_by_rating": term_summary(with_star_rating(docs), RATING_KEYS),
        "word_cloud_frequencies": cloud_frequencies(analysis),
        "word_cloud_manifest": cloud_manifest(analysis),
        "lda_global_topics": corpus_topics(analysis),
    }


def publish(spark: SparkSession, base: str, analysis: DataFrame) -> str:
    """Write ``analysis`` and all reports from it as one release below ``base``; the release's folder.

    A run that stops leaves the releases before it as they are.
    """
    folder = commits.new_folder(spark, base)
    analysis.write.parquet(f"{folder}/{ANALYSIS}")
    reports = standard_reports(spark.read.parquet(f"{folder}/{ANALYSIS}"))
    for name in REPORTS:
        files.write_csv_report(reports[name], f"{folder}/{name}")
    commits.commit(spark, folder)
    return folder


def read_release(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The analysis table and reports of the last finished release, by name."""
    folder = commits.latest(spark, base)
    if folder is None:
        raise FileNotFoundError(f"no finished release below {base}")
    reader = lambda columns: spark.read.schema(columns).option("header", "true").option("escape", '"').option("multiLine", "true")
    reports = {name: reader(columns).csv(f"{folder}/{name}") for name, columns in REPORTS.items()}
    return {ANALYSIS: spark.read.parquet(f"{folder}/{ANALYSIS}")} | reports
