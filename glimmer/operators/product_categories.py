"""Product categories learnt from product wording.

A product is the set of words, and pairs of neighbouring words, of its title,
features and description.  Training is MLlib's multinomial regression, a
distributed job whose model can be stored and used on later products.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glimmer.operators.ratings import HELD_OUT, with_features

#: The class of products that no category rule claims.
NO_CATEGORY = "none"
WORDING = ("title", "features", "description")
FEATURES, PENALTY, ITERATIONS = 1 << 16, 0.0003, 50


def held_out() -> Column:
    """True for a fixed part of all wordings; products with the same wording lie on the same side."""
    return F.pmod(F.xxhash64(*WORDING), F.lit(HELD_OUT)) == 0


def _worded(products: DataFrame) -> DataFrame:
    return with_features(products.withColumn("_wording", F.concat_ws(" ", *WORDING)), "_wording")


def fit_categories(products: DataFrame, class_column: str) -> PipelineModel:
    """Learn the classes of ``products``; there must be at least one, and none may lack a class."""
    index = StringIndexer(inputCol="_class", outputCol="_label").fit(products.select(F.col(class_column).alias("_class")))
    stages = [HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_counts"),
              Normalizer(inputCol="_counts", outputCol="_features"),
              LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_predicted", probabilityCol="", rawPredictionCol="_scores",
                                 regParam=PENALTY, maxIter=ITERATIONS, standardization=False),
              IndexToString(inputCol="_predicted", outputCol="_predicted_class", labels=index.labels)]
    known = index.transform(products.select(*WORDING, F.col(class_column).alias("_class")))
    return Pipeline(stages=stages).fit(_worded(known))


def predict_categories(products: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_category``; products with the same wording get the same one."""
    return model.transform(_worded(products)).select(*products.columns, F.col("_predicted_class").alias("predicted_category"))
