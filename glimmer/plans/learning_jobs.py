"""Jobs that learn from the tables: ratings from text, a sentiment lexicon, fair product ratings and missing categories."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer import settings
from glimmer.operators import classify, fair_ratings, lexicons, prepare, product_categories, ratings, sentiment
from glimmer.plans import labelling
from glimmer.sources.tables import read_table, read_tables


def predict_rating_from_text(spark: SparkSession, root: str) -> DataFrame:
    """The rating that each review's text suggests.

    A fifth of the texts is held out.  The model and its error on them are
    kept in the job's folder; the predictions come from the stored model, as
    those of later reviews can.
    """
    out = settings.job_dir(spark, "predict_rating_from_text", root)
    reviews = read_table(spark, root, "reviews").select("parent_asin", "user_id", "timestamp", "rating", "text")
    reviews = labelling.spread(reviews).withColumn("held_out", ratings.held_out("text"))
    known = settings.materialize(reviews)
    learnt = known.where("NOT held_out")
    if learnt.where("rating IS NOT NULL").isEmpty():
        return known.withColumn("predicted_rating", F.lit(3.0))
    ratings.fit_ratings(learnt).write().overwrite().save(out + "/model")
    found = ratings.predict_ratings(known, PipelineModel.load(out + "/model"))
    found.write.mode("overwrite").parquet(out + "/reviews")
    found = spark.read.schema(found.schema).parquet(out + "/reviews")
    mean = learnt.agg(F.avg("rating")).first()[0]
    error = lambda guess: F.avg((F.col("rating") - guess) ** 2)
    found.where("held_out").agg(F.count("rating").alias("reviews"), error(F.col("predicted_rating")).alias("squared_error"),
                                error(F.lit(mean)).alias("squared_error_of_mean")).write.mode("overwrite").json(out + "/error")
    return found


def relabel_with_learned_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of every tagged review by a lexicon learnt from all star ratings, beside the given one's."""
    products, reviews, lexicon = read_tables(spark, root, "products", "reviews", "lexicon")
    out = settings.job_dir(spark, "relabel_with_learned_lexicon", root)
    lexicons.learn_lexicon(labelling.spread(reviews.select("text", "rating"))).write.mode("overwrite").parquet(out + "/lexicon")
    learnt = spark.read.parquet(out + "/lexicon").select("word", F.col("polarity").alias("p"), F.lit(None).cast("double").alias("f"))
    scored = labelling.scored_reviews(products, reviews, lexicon).select("parent_asin", "user_id", "text", "tag", "sentiment")
    found = lexicons.score_texts(scored, learnt, out="learned_polarity")
    return found.withColumn("learned_sentiment", sentiment.label("learned_polarity"))


def adjust_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every product's rating without its reviewers' harshness or generosity; the reviewers' offsets are written too."""
    out = settings.job_dir(spark, "adjust_product_ratings", root)
    products, reviewers = fair_ratings.fit_offsets(labelling.spread(read_table(spark, root, "reviews").select("parent_asin", "user_id", "rating")))
    reviewers.write.mode("overwrite").parquet(out + "/reviewers")
    return products


def won_back(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """(predicted_category, review_count): reviews of products that only the predictions give a category."""
    placed = products.where("new_main_category IS NOT NULL").select("parent_asin")
    gained = products.where(~F.col("has_path") & (F.col("predicted_category") != product_categories.NO_CATEGORY))
    gained = gained.select("parent_asin", "predicted_category").distinct().join(placed, "parent_asin", "left_anti")
    counts = reviews.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("n"))
    return gained.join(counts, "parent_asin").groupBy("predicted_category").agg(F.sum("n").alias("review_count"))


def predict_missing_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category that each product's wording suggests, for products without a category path above all.

    A fifth of the wordings with a known path is held out.  The job's folder
    keeps the model, its error on them, and how many reviews the predictions
    bring into the analysis.  With nothing to learn from, all get 'none'.
    """
    products, reviews, rules = read_tables(spark, root, "products", "reviews", "category_rules")
    out = settings.job_dir(spark, "predict_missing_categories", root)
    kept = classify.derive_category(prepare.filter_categories(prepare.repair_key(products)), rules)
    has_path = F.coalesce(F.size("categories") > 0, F.lit(False))
    known = settings.materialize(labelling.spread(kept.select("parent_asin", *product_categories.WORDING, "new_main_category", has_path.alias("has_path")))
                                 .withColumn("held_out", F.col("has_path") & product_categories.held_out())
                                 .withColumn("class", F.coalesce("new_main_category", F.lit(product_categories.NO_CATEGORY))))
    learnt = known.where("has_path AND NOT held_out")
    if learnt.isEmpty():
        found = known.withColumn("predicted_category", F.lit(product_categories.NO_CATEGORY))
    else:
        product_categories.fit_categories(learnt, "class").write().overwrite().save(out + "/model")
        found = settings.materialize(product_categories.predict_categories(known, PipelineModel.load(out + "/model")))
        commonest = learnt.groupBy("class").count().orderBy(F.desc("count"), "class").first()["class"]
        found.where("held_out").agg(
            F.count(F.lit(1)).alias("products"), F.count_if(F.col("predicted_category") != F.col("class")).alias("wrong"),
            F.count_if(F.col("class") != commonest).alias("wrong_by_commonest")).write.mode("overwrite").json(out + "/error")
    won_back(found, reviews).write.mode("overwrite").json(out + "/won_back")
    return found.select("parent_asin", F.col("title").alias("product_name"), "new_main_category", "held_out", "predicted_category")
