"""Star ratings learnt from review text.

A review is the set of its words and pairs of words, hashed to a fixed number
of features, and its rating is a linear function of them.  All steps are
MLlib's, so training is a distributed job and the model can be stored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glimmer.functions import text as texts
from glimmer.settings import materialize

FEATURES, PENALTY, ITERATIONS = 1 << 17, 0.003, 30
#: One text in this many is held out.
HELD_OUT = 5


def held_out(text: Column | str) -> Column:
    """True for a fixed part of all texts; copies of a text lie on the same side, and null counts as empty."""
    return F.pmod(F.xxhash64(texts.text_or_empty(text)), F.lit(HELD_OUT)) == 0


def with_features(reviews: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the words of each text and its pairs of neighbouring words."""
    words = texts.split_space(texts.normalize_text(texts.strip_html(text_column, " ")))
    count = F.greatest(F.size("_words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("_words", F.lit(1), count), F.slice("_words", F.lit(2), count), lambda a, b: F.concat_ws(" ", a, b))
    return reviews.withColumn("_words", words).withColumn("_words", F.concat("_words", pairs))


def fit_ratings(reviews: DataFrame, text_column: str = "text", rating_column: str = "rating") -> PipelineModel:
    """Learn ratings from all ``reviews`` that have one.

    Training reads the features several times, so they are stored once.
    """
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_counts")
    normalizer = Normalizer(inputCol="_counts", outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol="_rating", predictionCol="_predicted", regParam=PENALTY,
                                  maxIter=ITERATIONS, solver="l-bfgs", standardization=False)
    rated = reviews.select(F.col(text_column), F.col(rating_column).cast("double").alias("_rating")).dropna(subset=["_rating"])
    counted = materialize(hashing.transform(with_features(rated, text_column)).select("_counts", "_rating"))
    return PipelineModel([hashing, normalizer, regression.fit(normalizer.transform(counted))])


def predict_ratings(reviews: DataFrame, model: PipelineModel, text_column: str = "text") -> DataFrame:
    """Add ``predicted_rating``, from 1 to 5; a null text is rated like an empty one."""
    found = model.transform(with_features(reviews, text_column))
    within = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("_predicted")))
    return found.select(*reviews.columns, within.alias("predicted_rating"))
