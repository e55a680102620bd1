"""The labelling job: raw products and reviews to the analysis table.

One lazy plan instead of stage files:

    products -> repair key, allow-list, project, category rules --+
                                                                   +-> join -> analysis table
    reviews  -> project, aspect tag, drop 'other', sentiment ------+

Everything that depends only on a review (aspect, sentiment) is computed on
the review side before the join, so a review of a product listed twice is
scored once, and reviews tagged 'other' never enter the shuffle.  Products
without a category are dropped before the join for the same reason.  The
join itself is left to AQE: a broadcast when the product side measures
small, otherwise a sort-merge join whose skewed partitions (heavily
reviewed products) are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer import settings
from glimmer.defaults import NO_ASPECT
from glimmer.operators import classify, prepare, sentiment
from glimmer.sources import commits, files
from glimmer.sources.tables import read_tables, table_path

ANALYSIS_COLUMNS = ("helpful_vote", "main_category", "parent_asin", "price", "product_name",
                    "rating", "sentiment", "tag", "text", "title", "user_id",
                    "verified_purchase", "new_main_category", "polarity")

SCORED_COLUMNS = prepare.JOINED_COLUMNS + ("tag", "polarity", "sentiment")


def categorized_products(products: DataFrame, rules: DataFrame | list) -> DataFrame:
    """Cleaned product rows with their derived category (null when no rule matches)."""
    return classify.derive_category(prepare.clean_products(products), rules)


def joined_reviews(products: DataFrame, reviews: DataFrame,
                   extra_review_columns: Sequence[str] = ()) -> DataFrame:
    """Cleaned products joined to reviews, in the joined-table column order."""
    joined = prepare.join_reviews(prepare.clean_products(products),
                                  prepare.project_reviews(reviews, extra_review_columns))
    return joined.select(*prepare.JOINED_COLUMNS, *extra_review_columns)


def tagged_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Joined reviews with their aspect tag (computed once per review, before the join)."""
    tagged = classify.classify_aspect(prepare.project_reviews(reviews))
    joined = prepare.join_reviews(prepare.clean_products(products), tagged)
    return joined.select(*prepare.JOINED_COLUMNS, "tag")


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows out to all cores if their files give fewer tasks than that; else as they are."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.isStreaming or rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


def label_reviews(reviews: DataFrame, lexicon: DataFrame,
                  extra_review_columns: Sequence[str] = ()) -> DataFrame:
    """Review-side labelling: aspect tag, 'other' dropped, sentiment.

    The free-tag grouping rules map the three aspect names onto themselves
    and 'other' onto the dropped group, so dropping 'other' is that step.
    """
    projected = spread(prepare.project_reviews(reviews, extra_review_columns))
    tagged = projected.withColumn("tag", classify.text_aspect("text"))
    return sentiment.score_sentiment(tagged.filter(F.col("tag") != NO_ASPECT), lexicon)


def scored_reviews(products: DataFrame, reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Joined, tagged (not 'other') and scored reviews."""
    joined = prepare.join_reviews(prepare.clean_products(products), label_reviews(reviews, lexicon))
    return joined.select(*SCORED_COLUMNS)


def analysis_table(products: DataFrame, reviews: DataFrame, lexicon: DataFrame,
                   rules: DataFrame | list,
                   extra_review_columns: Sequence[str] = ()) -> DataFrame:
    """The analysis table: one row per joined, tagged, scored and categorised review.

    Duplicates are kept: a product listed twice contributes each review twice.
    ``extra_review_columns`` (for example ``timestamp``) are carried through.
    """
    products_c = categorized_products(products, rules).filter(F.col("new_main_category").isNotNull())
    labelled = label_reviews(reviews, lexicon, extra_review_columns)
    joined = prepare.join_reviews(products_c.drop("categories"), labelled)
    return joined.select(*ANALYSIS_COLUMNS, *extra_review_columns)


def aspect_category_rows(products: DataFrame, reviews: DataFrame,
                         rules: DataFrame | list) -> DataFrame:
    """Joined reviews with a kept aspect and a category; no lexicon needed."""
    products_c = categorized_products(products, rules).filter(F.col("new_main_category").isNotNull())
    tagged = classify.classify_aspect(prepare.project_reviews(reviews)).filter(F.col("tag") != NO_ASPECT)
    return prepare.join_reviews(products_c.select("parent_asin", "new_main_category"),
                                tagged.select("parent_asin", "tag"))


def stored_analysis(spark: SparkSession, root: str, renew: bool = False) -> DataFrame:
    """The analysis table of the tables in ``root``, with timestamps, labelled once for all reports.

    It is written when first asked for in an application, and again when an
    input table's files have changed or ``renew`` is set.
    """
    names = ("products", "reviews", "lexicon", "category_rules")
    state = "|".join(commits.fingerprint(spark, table_path(root, name)) for name in names)
    base = settings.job_dir(spark, "analysis", root, variant=f"{spark.sparkContext.applicationId}|{state}")
    if renew or not commits.latest(spark, base):
        folder = commits.new_folder(spark, base)
        analysis_table(*read_tables(spark, root, *names), extra_review_columns=("timestamp",)).write.parquet(folder)
        commits.commit(spark, folder)
    return spark.read.parquet(commits.latest(spark, base))


def label_files(spark: SparkSession, products_path: str, reviews_path: str, lexicon: DataFrame,
                rules: DataFrame | list, out: str) -> None:
    """Run the labelling job on downloaded folders of JSON Lines files, at any depth.

    Writes ``out``/analysis, and ``out``/rejected with the file name and number
    of every review line that is not one JSON object.
    """
    products = files.read_jsonl(spark, products_path, files.PRODUCT_FIELDS, recursive=True)
    reviews, rejected = files.read_jsonl_tolerant(spark, reviews_path)
    analysis_table(products, reviews, lexicon, rules).write.mode("overwrite").parquet(f"{out}/analysis")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
