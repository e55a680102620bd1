"""Product ratings freed from how harsh or generous their reviewers are.

A rating is read as the mean of all ratings, plus an offset of its product,
plus an offset of its reviewer, plus chance.  The offsets are those that leave
the smallest squares, with a penalty on large ones, so a product with one
review stays near the mean.

Reviewers' offsets follow from the products', which leaves one equation for
each product.  Conjugate gradients solve them: every step sends one number
from each product to its reviewers and back, as two joins with partial sums.
Only three totals of a step reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glimmer.settings import materialize

#: What a squared offset costs beside a squared error, and how far a found offset may lie from the exact one.
PENALTY, TOLERANCE = 5.0, 1e-6


def _shared(cells: DataFrame, by: str, value: Column, penalty: float) -> DataFrame:
    """(by, share): the sum of ``value`` over each key's cells, divided by its number of ratings plus the penalty."""
    return cells.groupBy(by).agg((F.sum(value) / (F.sum("n") + penalty)).alias("share"))


def fit_offsets(reviews: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """The products (parent_asin, review_count, mean_rating, adjusted_rating) and reviewers (user_id, review_count, rating_offset).

    Rows without a product, reviewer or rating are ignored; repeated rows
    count.  Without any rows both results are empty.
    """
    rated = reviews.select("parent_asin", "user_id", F.col("rating").cast("double").alias("rating")).dropna()
    cells = materialize(rated.groupBy("parent_asin", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    mean = F.lit(cells.agg(F.sum("total") / F.sum("n")).first()[0]).cast("double")
    above = F.col("total") - mean * F.col("n")

    def taken(shares: DataFrame) -> DataFrame:
        """What the reviewers' shares take from each product."""
        return cells.join(shares, "user_id").groupBy("parent_asin").agg(F.sum(F.col("n") * F.col("share")).alias("taken"))

    products = cells.groupBy("parent_asin").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rest = above - F.col("taken")
    weight = F.col("n") + penalty
    state = materialize(products.join(taken(_shared(cells, "user_id", above, penalty)), "parent_asin")
                        .select("parent_asin", "n", "total", F.lit(0.0).alias("offset"), rest.alias("rest"), (rest / weight).alias("step")))
    squares = (F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / weight))
    left, size = state.agg(*squares).first()
    # No eigenvalue of the equations is below the penalty, so this bounds the error of every offset.
    while left is not None and left ** 0.5 > tolerance * penalty:
        steps = cells.join(state.select("parent_asin", "step"), "parent_asin")
        back = taken(_shared(steps, "user_id", F.col("n") * F.col("step"), penalty))
        moved = materialize(state.join(back, "parent_asin").withColumn("image", weight * F.col("step") - F.col("taken")).drop("taken"))
        length = size / moved.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        moved = moved.withColumn("offset", F.col("offset") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("image"))
        left, new_size = moved.agg(*squares).first()
        state = moved.withColumn("step", F.col("rest") / weight + new_size / size * F.col("step")).drop("image")
        size = new_size
    found = state.select("parent_asin", F.col("n").alias("review_count"), (F.col("total") / F.col("n")).alias("mean_rating"),
                         (mean + F.col("offset")).alias("adjusted_rating"))
    own = cells.join(state.select("parent_asin", "offset"), "parent_asin").groupBy("user_id").agg(
        F.sum("n").alias("review_count"), (F.sum(above - F.col("n") * F.col("offset")) / (F.sum("n") + penalty)).alias("rating_offset"))
    return found, own
