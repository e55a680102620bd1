"""Key repair, allow-list, the join and tag explosion on small made-up tables."""

from __future__ import annotations

from glimmer.operators import prepare
from glimmer.plans import labelling

PRODUCT_SCHEMA = ("parent_asin string, parent_asin_alt string, main_category string, title string, "
                  "price string, categories array<string>")
REVIEW_SCHEMA = ("parent_asin string, title string, text string, rating double, user_id string, "
                 "helpful_vote bigint, verified_purchase boolean")


def test_join_cases(spark):
    # Made-up products and reviews for the test.
    products = spark.createDataFrame([
        (None, "K1", "All Beauty", "only drifted key", "1.00", ["Skin Care"]),
        ("K2", None, "All Beauty", "listed twice", "2.00", ["Makeup"]),
        ("K2", None, "All Beauty", "listed twice", "2.50", ["Makeup"]),
        ("K3", None, "all beauty", "wrong case", "3.00", []),
        (None, None, "All Beauty", "no key", None, None),
    ], PRODUCT_SCHEMA)
    reviews = spark.createDataFrame([
        ("K1", "t", "good", 5.0, "u1", 0, True),
        ("K2", "t", "good", 4.0, "u2", 1, False),
        ("K3", "t", "good", 3.0, "u3", 2, True),
        (None, "t", "good", 1.0, "u4", 3, True),
        ("K9", "t", "good", 2.0, "u5", 4, True),
    ], REVIEW_SCHEMA)
    joined = labelling.joined_reviews(products, reviews)
    got = sorted((r.parent_asin, r.user_id, r.price) for r in joined.collect())
    assert got == [("K1", "u1", 1.0), ("K2", "u2", 2.0), ("K2", "u2", 2.5)]
    assert joined.columns == list(prepare.JOINED_COLUMNS)


def test_explode_tags(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None)], "id int, tag array<string>")
    assert sorted(r.id for r in prepare.explode_tags(df).collect()) == [1, 1]
    plain = spark.createDataFrame([(1, "a")], "id int, tag string")
    assert prepare.explode_tags(plain).count() == 1


def test_search_reviews_ignores_case_and_null(spark):
    df = spark.createDataFrame([("Packing", "Arrived QUICKLY"), ("Packing", None), ("Quality", "quickly")],
                               "tag string, text string")
    assert prepare.search_reviews(df, "quickly", tag="Packing").count() == 1
