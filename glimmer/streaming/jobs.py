"""Structured Streaming versions of the labelling jobs.

Reviews (or raw review lines) are read as a file stream; products, lexicon
and category rules are static tables.  Every query keeps its progress in a
checkpoint folder under the job's output folder, so a restart after a stop
resumes from the last committed micro-batch:

- appended rows go to a file sink, whose commit log makes the output
  exactly-once (readers see only committed batches);
- running aggregates keep their state in the checkpoint and emit updated
  groups per micro-batch; these, and the current versions of reviews, go to
  merged tables (see ``merged``), which pass over a replayed batch.

No watermark is set on the counts: every review counts however late it
arrives, and the state is bounded by the number of groups (or days x
categories), not by the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer import __version__, settings
from glimmer.defaults import GROUP_KEYS
from glimmer.functions import json_fields
from glimmer.operators import prepare
from glimmer.plans import labelling
from glimmer.sources.files import parse_review_lines
from glimmer.sources.tables import read_table, table_path
from glimmer.streaming import merged


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream with the table's own schema (no inference)."""
    schema = read_table(spark, root, name).schema
    path = table_path(root, name)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single-file table: stream its folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def labelled_stream(spark: SparkSession, root: str, extra_review_columns: tuple[str, ...] = ()) -> DataFrame:
    """Streaming analysis rows: each arriving review is tagged, scored, joined and categorised."""
    reviews = table_stream(spark, root, "reviews")
    products = read_table(spark, root, "products")
    lexicon = read_table(spark, root, "lexicon")
    rules = read_table(spark, root, "category_rules")
    products_c = (labelling.categorized_products(products, rules)
                  .filter(F.col("new_main_category").isNotNull()).drop("categories"))
    labelled = labelling.label_reviews(reviews, lexicon, extra_review_columns)
    joined = prepare.join_reviews(products_c, labelled)
    return joined.select(*labelling.ANALYSIS_COLUMNS, *extra_review_columns)


def _stream_dir(spark: SparkSession, job: str, root: str, stream: DataFrame) -> str:
    """Job folder keyed also by library version and output schema, so a changed
    query starts a fresh checkpoint instead of resuming incompatible state."""
    return settings.job_dir(spark, job, root, variant=f"{__version__}|{stream.schema.simpleString()}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_label_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Label streamed reviews into an append-only analysis table (exactly-once file sink)."""
    stream = labelled_stream(spark, root)
    out = _stream_dir(spark, "stream_label_reviews", root, stream)
    q = (stream.writeStream.format("parquet")
         .option("path", out + "/table").option("checkpointLocation", out + "/_checkpoint")
         .outputMode("append").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(out + "/table").select(*labelling.ANALYSIS_COLUMNS)


def _running_counts(spark: SparkSession, root: str, job: str, stream: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of all that has arrived.  They only grow, so the highest count written for a key is the current one."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("review_count"))
    highest = lambda rows: rows.groupBy(*keys).agg(F.max("review_count").alias("review_count"))
    return merged.run(counts, _stream_dir(spark, job, root, counts), highest, mode="update")


def stream_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running review counts per category, aspect and sentiment over the review stream."""
    counts = _running_counts(spark, root, "stream_group_counts", labelled_stream(spark, root), list(GROUP_KEYS))
    return counts.select(F.col("new_main_category").alias("category"), "tag", "sentiment",
                         F.col("review_count").cast("bigint"))


def stream_daily_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running review counts per UTC day and category; late reviews update their own day."""
    stream = labelled_stream(spark, root, extra_review_columns=("timestamp",))
    days = stream.select(
        F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int")).alias("day"),
        F.col("new_main_category").alias("category"))
    counts = _running_counts(spark, root, "stream_daily_review_counts", days, ["day", "category"])
    return counts.select("day", "category", F.col("review_count").cast("bigint"))


def _line_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed raw lines, each marked accepted or rejected and typed as in batch ingestion."""
    parsed = parse_review_lines(table_stream(spark, root, "review_lines"))
    return parsed.select(
        F.when(F.col("_obj").isNotNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "file_name", "line_no",
        F.when(F.col("_obj").isNull(), F.col("line")).alias("line"),
        *json_fields.review_fields(F.col("_obj")))


def stream_ingest_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parse streamed raw lines; accepted rows and rejects land per micro-batch, exactly once."""
    table = _line_stream(spark, root)
    out = _stream_dir(spark, "stream_ingest_review_lines", root, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("status").parquet(f"{out}/batches/batch_id={batch_id}"))

    q = (table.writeStream.foreachBatch(write).option("checkpointLocation", out + "/_checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return (spark.read.parquet(out + "/batches").filter(F.col("status") == "accepted")
            .select("file_name", "line_no", *json_fields.REVIEW_COLUMNS))


def stream_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine written by ``stream_ingest_review_lines`` (run it first)."""
    out = _stream_dir(spark, "stream_ingest_review_lines", root, _line_stream(spark, root))
    return (spark.read.parquet(out + "/batches").filter(F.col("status") == "rejected")
            .select("file_name", "line_no", "line"))


REVIEW_KEY = ("user_id", "asin", "timestamp")
#: A review's current version has the most votes; these decide in turn, nulls lowest.
VERSION_ORDER = ("helpful_vote", "text", "title", "rating", "parent_asin")


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per review from rows that stand for some of its ``versions`` each."""
    return rows.groupBy(*REVIEW_KEY).agg(F.max("current").alias("current"), F.sum("versions").alias("versions"))


def stream_current_reviews(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One current row per review while crawled reviews stream in; a version counts however late it arrives.

    No streaming state is kept: versions meet in the merged table, so memory
    does not grow with the reviews.
    """
    stream = table_stream(spark, root, "reviews", max_files_per_trigger).select(
        *REVIEW_KEY, F.struct(*VERSION_ORDER).alias("current"), F.lit(1).cast("bigint").alias("versions"))
    found = merged.run(stream, _stream_dir(spark, "stream_current_reviews", root, stream), current_versions)
    return found.select(*REVIEW_KEY, *(f"current.{name}" for name in ("parent_asin", "rating", "title", "text", "helpful_vote")), "versions")
