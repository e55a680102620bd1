"""An analysis table that grows by dropped review files.

The table is a row of committed folders: the first holds the reviews it was
built from, and each later one the rows of some drops together with the names
of their files.  Rows and names become visible in one step, so a run that
stops half-way neither loses nor repeats a file.  One writer adds at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer import settings
from glimmer.defaults import GROUP_KEYS
from glimmer.plans import labelling
from glimmer.plans.reports import as_category
from glimmer.sources import commits, files
from glimmer.sources.tables import read_tables, table_path


def start_table(spark: SparkSession, base: str, analysis: DataFrame) -> None:
    """Make ``analysis`` the first part of the table below ``base``, unless it has one."""
    if not commits.committed(spark, base):
        _add(spark, base, analysis, spark.createDataFrame([], "file_name string"))


def _add(spark: SparkSession, base: str, rows: DataFrame, names: DataFrame) -> None:
    folder = commits.new_folder(spark, base)
    rows.select(*labelling.ANALYSIS_COLUMNS).write.parquet(f"{folder}/rows")
    names.write.parquet(f"{folder}/files")
    commits.commit(spark, folder)


def table_rows(spark: SparkSession, base: str) -> DataFrame:
    """The whole table; ``dropped`` tells rows of drops from those it was built with."""
    first, *drops = commits.committed(spark, base)
    built = spark.read.parquet(f"{first}/rows").withColumn("dropped", F.lit(False))
    return built.union(spark.read.parquet(*(f"{d}/rows" for d in drops)).withColumn("dropped", F.lit(True))) if drops else built


def added_files(spark: SparkSession, base: str) -> DataFrame:
    """The names of all files that were added (file_name)."""
    return spark.read.parquet(*(f"{folder}/files" for folder in commits.committed(spark, base)))


def append_drops(spark: SparkSession, base: str, lines: DataFrame, products: DataFrame, lexicon: DataFrame, rules: DataFrame) -> None:
    """Label the reviews of new files in ``lines`` (file_name, line_no, line) and add them to the table.

    A file that was added before is passed over, whatever it holds now.  Rows
    already in the table stay as they are.
    """
    new = lines.join(added_files(spark, base), "file_name", "left_anti")
    names = settings.materialize(new.select("file_name").distinct())
    if not names.isEmpty():
        reviews = files.accepted_reviews(files.parse_review_lines(new), keep=())
        _add(spark, base, labelling.analysis_table(products, reviews, lexicon, rules), names)


def growth(table: DataFrame) -> DataFrame:
    """How each group grew: (category, tag, sentiment, old_count, added_count, review_count)."""
    return as_category(table.groupBy(*GROUP_KEYS).agg(
        F.count_if(~F.col("dropped")).alias("old_count"), F.count_if("dropped").alias("added_count"),
        F.count(F.lit(1)).alias("review_count")))


def append_review_drops(spark: SparkSession, root: str) -> DataFrame:
    """Add the dropped review files to the analysis table of the crawled reviews; how each group grew."""
    products, lexicon, rules, lines = read_tables(spark, root, "products", "lexicon", "category_rules", "review_lines")
    state = "|".join(commits.fingerprint(spark, table_path(root, name)) for name in ("products", "reviews", "lexicon", "category_rules"))
    base = settings.job_dir(spark, "append_review_drops", root, variant=state)
    start_table(spark, base, labelling.stored_analysis(spark, root))
    append_drops(spark, base, lines, products, lexicon, rules)
    return growth(table_rows(spark, base))
