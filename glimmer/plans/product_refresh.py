"""An analysis table that follows the product crawls.

Each refresh compares the new crawl with the products that the table was made
from, and labels only the reviews of products that changed.  It adds one
folder with these products and their new rows; from then on the rows that the
products had before are void.  Folders become visible as a whole, so a run
that stops half-way leaves the table as it was.  One writer refreshes at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.operators import prepare
from glimmer.plans import labelling
from glimmer.settings import materialize
from glimmer.sources import commits

#: What a product row gives to the analysis rows of its reviews.
PRODUCT_FIELDS = ("product_name", "main_category", "price", "new_main_category")
#: Ends the name of a folder that replaces all before it.
WHOLE = "-whole"
_PRODUCTS = "parent_asin string, listings bigint, digest decimal(38,0)"


def _folders(spark: SparkSession, base: str) -> list[str]:
    """The folders that make up the table: the last whole one and the refreshes after it."""
    found = commits.committed(spark, base)
    return found[max((i for i, folder in enumerate(found) if folder.endswith(WHOLE)), default=0):]


def _by_refresh(spark: SparkSession, base: str, part: str) -> DataFrame | None:
    """One part of these folders, with the number of the ``refresh`` that wrote each row."""
    found = [spark.read.parquet(f"{folder}/{part}").withColumn("refresh", F.lit(i)) for i, folder in enumerate(_folders(spark, base))]
    return reduce(DataFrame.union, found) if found else None


def known_products(spark: SparkSession, base: str) -> DataFrame:
    """(parent_asin, listings, digest): the products as of the last refresh, with how often they are listed and a digest of that."""
    rows = _by_refresh(spark, base, "products")
    if rows is None:
        return spark.createDataFrame([], _PRODUCTS)
    last = rows.groupBy("parent_asin").agg(F.max_by(F.struct("listings", "digest"), "refresh").alias("last"))
    return last.select("parent_asin", "last.*")


def table_rows(spark: SparkSession, base: str) -> DataFrame:
    """The analysis table as of the last refresh."""
    rows = _by_refresh(spark, base, "rows")
    later = _by_refresh(spark, base, "products").where("refresh > 0").groupBy("parent_asin").agg(F.max("refresh").alias("last"))
    return rows.join(later, "parent_asin", "left").where("last IS NULL OR refresh = last").select(*labelling.ANALYSIS_COLUMNS)


def _digests(listed: DataFrame) -> DataFrame:
    """Each product's number of rows and a sum of their hashes, which tells any two sets of rows apart."""
    fields = [c for name in PRODUCT_FIELDS for c in (F.col(name).isNull(), F.col(name))]
    return listed.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("listings"), F.sum(F.xxhash64(*fields).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest"))


def refresh(spark: SparkSession, base: str, products: DataFrame, reviews: DataFrame, lexicon: DataFrame, rules: DataFrame | list) -> int:
    """Bring the table below ``base`` up to date with a crawl of all ``products``; the number of products that changed.

    The first refresh builds the table.  Only the reviews of changed products
    are read anew; review drops are not this job's work.
    """
    listed = labelling.categorized_products(products, rules).where("new_main_category IS NOT NULL AND parent_asin IS NOT NULL")
    listed = materialize(listed.select("parent_asin", *PRODUCT_FIELDS))
    old = known_products(spark, base).withColumnsRenamed({"listings": "old_listings", "digest": "old_digest"})
    both = _digests(listed).join(old, "parent_asin", "full").withColumns({name: F.coalesce(name, F.lit(0)) for name in ("listings", "old_listings")})
    changed = materialize(both.where("listings <> old_listings OR NOT digest <=> old_digest"))
    count = changed.count()
    if count or not commits.committed(spark, base):
        folder = commits.new_folder(spark, base)
        changed.select("parent_asin", "listings", "digest").write.parquet(f"{folder}/products")
        keys = changed.where("listings > 0").select("parent_asin")
        labelled = labelling.label_reviews(reviews.join(keys, "parent_asin", "left_semi"), lexicon)
        prepare.join_reviews(listed.join(keys, "parent_asin", "left_semi"), labelled).select(*labelling.ANALYSIS_COLUMNS).write.parquet(f"{folder}/rows")
        changed.agg(F.count_if(F.expr("old_listings = 0")).alias("entered"), F.count_if(F.expr("listings = 0")).alias("left"),
                    F.count_if(F.expr("listings > 0 AND old_listings > 0")).alias("altered")).write.json(f"{folder}/report")
        commits.commit(spark, folder)
    return count


def fold(spark: SparkSession, base: str) -> None:
    """Write the table anew as one folder, so that reading no longer passes over void rows; the rows stay the same.

    Worth its cost after many refreshes.  Older folders stay for readers that began earlier.
    """
    if len(_folders(spark, base)) > 1:
        folder = commits.new_folder(spark, base) + WHOLE
        known_products(spark, base).where("listings > 0").write.parquet(f"{folder}/products")
        table_rows(spark, base).write.parquet(f"{folder}/rows")
        commits.commit(spark, folder)
