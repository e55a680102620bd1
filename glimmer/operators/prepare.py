"""Product and review preparation: key repair, allow-list, projections, the join.

These are the first steps of the labelling job.  Each is a plain
DataFrame -> DataFrame function, so Catalyst pushes the allow-list filter
and the column pruning down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glimmer.defaults import ALLOWED_MAIN_CATEGORIES
from glimmer.functions.text import WS

PRODUCT_COLUMNS = ("parent_asin", "product_name", "main_category", "categories", "price")
REVIEW_COLUMNS = ("parent_asin", "title", "text", "rating", "user_id", "helpful_vote",
                  "verified_purchase")
JOINED_COLUMNS = ("parent_asin", "product_name", "main_category", "categories", "price",
                  "title", "text", "rating", "user_id", "helpful_vote", "verified_purchase")

# A plain price: digits with an optional dot and digits.
PLAIN_PRICE = r"^[0-9]+(\.[0-9]+)?$"


def repair_key(df: DataFrame, name: str = "parent_asin",
               aliases: Sequence[str] = ("parent_asin_alt", "parent Asin")) -> DataFrame:
    """Fill a null key from drifted spellings of the same field, then drop them."""
    present = [a for a in aliases if a in df.columns]
    if not present:
        return df
    return df.withColumn(name, F.coalesce(F.col(name), *[F.col(a) for a in present])).drop(*present)


def filter_categories(df: DataFrame, allowed: Iterable[str] = ALLOWED_MAIN_CATEGORIES,
                      column: str = "main_category") -> DataFrame:
    """Exact, case-sensitive allow-list; null never passes."""
    return df.filter(F.col(column).isin(list(allowed)))


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def parse_price(c: Column | str) -> Column:
    """Price text as a number when, trimmed, it is a plain number; else null."""
    c = F.col(c) if isinstance(c, str) else c
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_PRICE), t.try_cast("double"))


def is_price_reject(c: Column | str) -> Column:
    """True for price text that is present but not a plain number."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~trimmed(c).rlike(PLAIN_PRICE)


def project_products(df: DataFrame) -> DataFrame:
    """The five product fields later jobs use; title becomes product_name."""
    return df.select(
        "parent_asin",
        F.col("title").alias("product_name"),
        "main_category",
        "categories",
        parse_price("price").alias("price"),
    )


def clean_products(products: DataFrame,
                   allowed: Iterable[str] = ALLOWED_MAIN_CATEGORIES) -> DataFrame:
    """Repair the key, keep allowed store sections, project the five fields.

    Nothing is deduplicated: repeated and relisted products stay repeated.
    """
    return project_products(filter_categories(repair_key(products), allowed))


def project_reviews(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Review fields carried into the join (plus any ``extra`` ones)."""
    return df.select(*REVIEW_COLUMNS, *extra)


def join_reviews(products: DataFrame, reviews: DataFrame, on: str = "parent_asin") -> DataFrame:
    """Inner equi-join of reviews to product rows.

    Null and unmatched keys drop out; a product listed twice makes each of
    its reviews appear twice.  The strategy is left to Spark: AQE turns it
    into a broadcast join when the product side measures small at run time,
    and otherwise splits the partitions of heavily reviewed products.
    """
    return products.join(reviews, on=on, how="inner")


def explode_tags(df: DataFrame, column: str = "tag") -> DataFrame:
    """One row per array element; null and empty arrays vanish.

    A column that is already a string is left unchanged.
    """
    from pyspark.sql.types import ArrayType
    if not isinstance(df.schema[column].dataType, ArrayType):
        return df
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(column).alias(column)).select(*df.columns)


def drop_unclassified(df: DataFrame, group_column: str = "tag_group",
                      other: str = "Other") -> DataFrame:
    """Drop rows whose group is the catch-all value."""
    return df.filter(F.col(group_column) != other)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exclude rows with a null grouping key."""
    return df.dropna(subset=list(keys))


def search_reviews(df: DataFrame, pattern: str, text_column: str = "text",
                   **equals: object) -> DataFrame:
    """Rows equal to every ``equals`` value whose text matches ``pattern``.

    The pattern is a regular expression matched anywhere, ignoring case with
    Unicode case folding; null text never matches.
    """
    cond = F.col(text_column).rlike("(?iu)" + pattern)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)
