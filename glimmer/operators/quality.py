"""Data-quality profiles of the inputs and of the labelling job.

Each report is one or two aggregations.  Where a report needs reviews
against products, reviews are first aggregated per product key (map-side
partial aggregation collapses even the most reviewed product to a handful
of rows) and only then joined, so the join never sees the raw skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.defaults import ALLOWED_MAIN_CATEGORIES, ASPECT_KEYWORDS, NO_ASPECT, OTHER_TAG_GROUP
from glimmer.operators import classify, prepare
from glimmer.plans import labelling

REVIEW_RECORD_COLUMNS = ("rating", "title", "text", "images", "asin", "parent_asin", "user_id",
                         "timestamp", "helpful_vote", "verified_purchase")


def main_category_profile(products: DataFrame) -> DataFrame:
    """Rows per raw main_category value (null included) and whether it is allowed."""
    counts = products.groupBy("main_category").agg(F.count(F.lit(1)).alias("product_rows"))
    allowed = F.coalesce(F.col("main_category").isin(list(ALLOWED_MAIN_CATEGORIES)), F.lit(False))
    return counts.withColumn("allowed", allowed)


def detail_key_counts(products: DataFrame) -> DataFrame:
    """Product rows whose details map holds each key (keys compared exactly)."""
    return (products.select(F.explode(F.map_keys("details")).alias("detail_key"))
            .groupBy("detail_key").agg(F.count(F.lit(1)).alias("product_rows")))


def duplicate_listings(products: DataFrame) -> DataFrame:
    """Keys held by two or more product rows, with total and allowed listing counts."""
    keyed = prepare.repair_key(products).filter(F.col("parent_asin").isNotNull())
    allowed = F.col("main_category").isin(list(ALLOWED_MAIN_CATEGORIES))
    counts = keyed.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_if(F.coalesce(allowed, F.lit(False))).alias("allowed_count"))
    return counts.filter(F.col("listing_count") >= 2)


def record_hash(columns) -> F.Column:
    """64-bit hash of a record; nulls are marked so (null, 'a') and ('a', null) differ."""
    return F.xxhash64(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in columns])


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Sets of two or more review rows equal in all ten columns (nulls equal).

    Two phases keep long texts out of the big shuffle: rows are first counted
    by a 64-bit record hash (8 bytes per row cross the network), and only rows
    whose hash repeats are grouped exactly on all ten columns, which also
    separates any hash collisions.
    """
    hashed = reviews.withColumn("_h", record_hash(REVIEW_RECORD_COLUMNS))
    repeated = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
                .filter(F.col("_c") >= 2).select("_h"))
    candidates = hashed.join(repeated, on="_h", how="left_semi")
    counts = candidates.groupBy(*REVIEW_RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (counts.filter(F.col("copies") >= 2)
            .select("parent_asin", "user_id", "timestamp", "rating", "title", "text", "copies"))


def unmatched_review_keys(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review product keys that match no product row key, with their review counts."""
    keys = prepare.repair_key(products).select("parent_asin").dropna().distinct()
    per_key = (reviews.filter(F.col("parent_asin").isNotNull())
               .groupBy("parent_asin").agg(F.count(F.lit(1)).alias("review_count")))
    return per_key.join(keys, on="parent_asin", how="left_anti")


def keyword_hit_counts(joined: DataFrame) -> DataFrame:
    """(aspect, keyword, review_count) for every aspect keyword, in one pass.

    All keyword tests are evaluated as conditional counts of a single
    aggregation and then unpivoted, so the rows are read once.
    """
    low = F.lower(F.col("text"))
    pairs = classify.aspect_keyword_table(ASPECT_KEYWORDS)
    aggs = [F.count_if(F.coalesce(F.instr(low, kw) > 0, F.lit(False))).alias(f"k{i}")
            for i, (_, kw) in enumerate(pairs)]
    wide = joined.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("aspect"), F.lit(kw).alias("keyword"), F.col(f"k{i}").alias("review_count"))
        for i, (a, kw) in enumerate(pairs)]))
    return wide.select(stacked.alias("s")).select("s.*")


def regrouped_tags(tagged: DataFrame) -> DataFrame:
    """One row per free-form tag that maps to an aspect group; tag replaced by the group."""
    cols = ["parent_asin", "user_id", "timestamp", "rating", "title", "text"]
    exploded = tagged.select(*cols, F.explode("tag").alias("tag"))
    grouped = classify.map_tag_group(exploded)
    return (prepare.drop_unclassified(grouped, other=OTHER_TAG_GROUP)
            .select(*cols, F.col("tag_group").alias("tag")))


def free_tag_counts(tagged: DataFrame) -> DataFrame:
    """Every raw tag element (null is its own value), its group and its frequency."""
    counts = (tagged.select(F.explode("tag").alias("tag"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count")))
    return counts.select("tag", classify.tag_group("tag").alias("tag_group"), "tag_count")


def rule_coverage(products: DataFrame, reviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Cleaned product rows and joined reviews claimed by each rule, plus the unclaimed row."""
    compiled = classify.load_category_rules(rules)
    cleaned = prepare.clean_products(products).withColumn(
        "rule_no", classify.category_rule_no("categories", compiled))
    per_key = (reviews.filter(F.col("parent_asin").isNotNull())
               .groupBy("parent_asin").agg(F.count(F.lit(1)).alias("_reviews")))
    claimed = (cleaned.join(per_key, on="parent_asin", how="left")
               .groupBy("rule_no")
               .agg(F.count(F.lit(1)).alias("product_rows"),
                    F.coalesce(F.sum("_reviews"), F.lit(0)).cast("bigint").alias("review_rows")))
    spark = products.sparkSession
    all_rules = rules.select(F.col("rule_no").cast("bigint"), "category").unionByName(
        spark.range(1).select(F.lit(None).cast("bigint").alias("rule_no"),
                              F.lit(None).cast("string").alias("category")))
    joined = all_rules.join(claimed, all_rules["rule_no"].eqNullSafe(claimed["rule_no"]), "left")
    return joined.select(all_rules["rule_no"], "category",
                         F.coalesce("product_rows", F.lit(0)).cast("bigint").alias("product_rows"),
                         F.coalesce("review_rows", F.lit(0)).cast("bigint").alias("review_rows"))


def labelling_funnel(products: DataFrame, reviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Row counts after each labelling stage, one row per stage.

    Cleaned products and reviews are counted per product key and joined once,
    so the join multiplies counts and not rows.
    """
    listed = labelling.categorized_products(products, rules).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("listings"), F.count("new_main_category").alias("placed"))
    tagged = labelling.spread(reviews.select("parent_asin", "text")).select(
        "parent_asin", (classify.aspect("text") != NO_ASPECT).alias("named"))
    written = tagged.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("named").alias("named"))
    both = listed.join(written, "parent_asin", "full").fillna(0, ["listings", "placed", "reviews", "named"])
    stages = [("products_allowed", F.col("listings")), ("reviews", F.col("reviews")), ("joined", F.col("listings") * F.col("reviews")),
              ("tagged", F.col("listings") * F.col("named")), ("analysed", F.col("placed") * F.col("named"))]
    sums = both.agg(*(F.coalesce(F.sum(rows), F.lit(0)).alias(name) for name, rows in stages))
    row = lambda no, name, rows: F.struct(F.lit(no).cast("int").alias("stage_no"), F.lit(name).alias("stage"), rows.alias("row_count"))
    return products.agg(F.count(F.lit(1)).alias("n")).select(row(1, "products", F.col("n")).alias("s")).select("s.*").union(
        sums.select(F.inline(F.array(*(row(no, name, F.col(name)) for no, (name, _) in enumerate(stages, 2))))))
