"""File readers and writers: JSON Lines, CSV reports, line shards, JSON arrays.

Writers go through Spark's commit protocol, so a failed or stopped job
leaves no partial files visible to readers, and ``overwrite`` replaces the
previous output.  Dynamic partition overwrite replaces only the partitions
a job writes, which makes the per-category split safely re-runnable.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glimmer.functions import json_fields
from glimmer.settings import materialize
from glimmer.functions.text import group_slug


# ---------------------------------------------------------------- JSON Lines

#: The fields of raw product files that the labelling job uses; some crawls spell the key differently.
PRODUCT_FIELDS = ("parent_asin string, `parent Asin` string, main_category string, title string, "
                  "price string, categories array<string>")

def read_jsonl(spark: SparkSession, path: str, schema: StructType | str | None = None,
               recursive: bool = False) -> DataFrame:
    """Read a JSON Lines file or folder; with ``schema`` no inference pass runs.

    Absent fields are null and extra ones are ignored.  ``recursive`` also
    reads plain (non key=value) subfolders.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def write_jsonl(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite a JSON Lines dataset.

    ``files=1`` compacts the output into one file.  It repartitions rather
    than coalesces, so the work upstream keeps its parallelism and only the
    final write is a single task.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_csv_report(df: DataFrame, path: str, files: int | None = 1) -> None:
    """CSV with a header; array columns are flattened to ', '-joined strings."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), ", ").alias(field.name))
        else:
            cols.append(F.col(field.name))
    out = df.select(*cols)
    out = out.repartition(files) if files else out
    out.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)


def write_csv_by_group(df: DataFrame, path: str, keys: Sequence[str], order: Sequence,
                       columns: Sequence[str], slug_column: str = "group") -> None:
    """One CSV per group, in a folder named by the group's slug, rows in ``order``.

    All groups are written by one job: rows are hash-partitioned by group
    and sorted inside each partition, so every group lands in one ordered file.
    """
    slug = group_slug(*keys)
    out = (df.withColumn(slug_column, slug)
           .repartition(slug_column)
           .sortWithinPartitions(slug_column, *order)
           .select(slug_column, *columns))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(slug_column).option("header", "true").option("escape", '"').csv(path))


# ---------------------------------------------------------------- raw lines

def read_raw_lines(spark: SparkSession, path: str, glob: str = "*.jsonl") -> DataFrame:
    """Raw line files as (file_name, line_no, line), one row per line, lines verbatim.

    Files are read as ordinary splittable text, so a large file is spread
    over many tasks.  Exact 0-based line numbers come from the splits: a
    split's lines are consecutive rows of one task, so a line's index inside
    its split is its row id minus the split's first row id, and a running sum
    of line counts over a file's earlier splits (a small per-split table)
    gives the split's first line number.
    """
    raw = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    splits = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(splits, on=["_path", "_block"])
            .select("file_name", (F.col("_start") + F.col("_id") - F.col("_first")).cast("bigint").alias("line_no"),
                    "line"))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Split raw lines into accepted review rows and rejects.

    Returns ``(file_name, line_no, line, _obj)`` where ``_obj`` is the parsed
    object (VARIANT) or null for a rejected line; callers select what they need.
    An object may repeat a key, whose last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lines.withColumn("_obj", json_fields.parse_object(F.col("line")))


def accepted_reviews(parsed: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Typed review rows of the accepted lines."""
    return (parsed.filter(F.col("_obj").isNotNull())
            .select(*keep, *json_fields.review_fields(F.col("_obj"))))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """file_name, line_no and line of every rejected line."""
    return parsed.filter(F.col("_obj").isNull()).select("file_name", "line_no", "line")


def read_jsonl_tolerant(spark: SparkSession, path: str, glob: str = "*.json*") -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines files strictly: (review rows, rejected lines).

    Rows carry file_name and line_no with the declared review fields; every
    line that is not exactly one JSON object (blank lines included) is
    returned as a reject with its file name, line number and text.
    """
    parsed = parse_review_lines(read_raw_lines(spark, path, glob))
    return accepted_reviews(parsed), rejected_lines(parsed)


def shard_lines(lines: DataFrame, path: str, max_lines: int = 200_000,
                order: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Split lines into shards of ``max_lines`` consecutive lines, in ``order``.

    A line's global position is its file's offset (a running sum over the
    small per-file count table) plus its position in the file.  When every
    file's line numbers run 0..n-1 (checked on the per-file table) the line
    number is that position, so no step gathers a file's lines in one task,
    however large the file; otherwise lines are ranked within their file.
    Each shard is written by one task, in order, as ``<path>/shard=<n>/``.
    Returns (shard, first_line, line_count).
    """
    file_col, line_col = order
    per_file = lines.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"),
                                           F.min(line_col).alias("_lo"), F.max(line_col).alias("_hi"))
    per_file = materialize(per_file)
    gapless = per_file.filter((F.col("_lo") != 0) | (F.col("_hi") != F.col("_n") - 1)).limit(1).count() == 0
    if gapless:
        ranked = lines.withColumn("_rank", F.col(line_col).cast("bigint"))
    else:
        ranked = lines.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(file_col).orderBy(line_col)) - 1)
    offsets = per_file.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy(file_col)
                                    .rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select(file_col, F.coalesce("_offset", F.lit(0)).alias("_offset"))
    positioned = (ranked.join(offsets, on=file_col)
                  .withColumn("_pos", F.col("_offset") + F.col("_rank"))
                  .withColumn("shard", F.floor(F.col("_pos") / max_lines).cast("bigint")))
    (positioned.repartition("shard").sortWithinPartitions("shard", "_pos")
     .select("shard", F.col("line").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", 0)
     .partitionBy("shard").text(path))
    return (positioned.groupBy("shard")
            .agg(F.min("_pos").alias("first_line"), F.count(F.lit(1)).alias("line_count")))


def name_partition_files(spark: SparkSession, path: str, column: str, values: Sequence[object],
                         name: str) -> list[str]:
    """Move the single data file of each ``<column>=<value>`` folder to ``name.format(value)``.

    Only folders this library has just written are touched: each holds one
    file because its rows were written by one task, and the emptied folder
    (made by that same write) is removed.  An existing file of the target
    name is never replaced.  This is metadata work on the driver, one rename
    per folder.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    root = hpath(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    # Spark escapes some characters of a value in its folder's name.
    folders = {unquote(st.getPath().getName().partition("=")[2]): st.getPath() for st in fs.listStatus(root)
               if st.getPath().getName().startswith(f"{column}=")}
    names = []
    for value in values:
        if str(value) not in folders:
            raise FileNotFoundError(f"{path} has no folder for {column} {value!r}")
        folder = folders[str(value)]
        files = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")]
        target = hpath(root, name.format(value))
        if fs.exists(target):
            raise FileExistsError(f"{target.toString()} already exists; write the folder afresh first")
        if len(files) != 1:
            raise ValueError(f"{folder.toString()} holds {len(files)} files, not one")
        if not fs.rename(files[0], target):
            raise OSError(f"could not rename {files[0].toString()} to {target.toString()}")
        fs.delete(folder, True)
        names.append(name.format(value))
    return names


# ---------------------------------------------------------------- JSON arrays

def write_json_arrays(records: DataFrame, path: str, bytes_per_file: int = 256_000_000,
                      record_column: str = "record", key: Sequence[str] = ("file_name", "line_no")) -> None:
    """Write JSON records as files that each hold one JSON array, with one record to a line.

    Records are dealt out to files of about ``bytes_per_file`` by a hash of
    their ``key``, and written in its order.  Each file is streamed and never
    held in memory; ``read_array_lines`` reads one with several tasks.
    """
    size = records.agg(F.sum(F.octet_length(record_column))).first()[0] or 0
    buckets = size // bytes_per_file + 1
    # Between a record's tokens a line break is white space; within its texts it is escaped.
    record = F.translate(F.col(record_column), "\r\n", "  ")
    bucketed = records.select(F.pmod(F.xxhash64(*key), F.lit(buckets)).alias("bucket"), *key, record.alias("_record"))
    own = Window.partitionBy("bucket").orderBy(*key)
    line = F.concat(F.when(F.row_number().over(own) == 1, "[").otherwise(","), F.col("_record"),
                    F.when(F.lead(F.lit(1)).over(own).isNull(), "]").otherwise(""))
    (bucketed.repartition(buckets, "bucket").select("bucket", line.alias("value")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").option("maxRecordsPerFile", 0).partitionBy("bucket").text(path))


def read_array_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files of ``write_json_arrays``, of any size; one row per element, as VARIANT ``_obj``."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    # A record is an object, so a bracket at the end of its line belongs to the array.
    return lines.select(F.parse_json(F.regexp_replace("value", r"^[\[,]|\]$", "")).alias("_obj"))


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array; one row per element, as VARIANT ``_obj``.

    Any layout will do, but each file is read whole by one task and may hold
    16 MB.  A file that is not one JSON array fails the read.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    elements = files.select(F.explode(F.variant_get(F.parse_json("value"), "$", "array<variant>"))
                            .alias("_obj"))
    return elements.filter(F.schema_of_variant("_obj").startswith("OBJECT"))


# ---------------------------------------------------------------- category split

def write_by_category(df: DataFrame, path: str, key: str = "new_main_category", stored: bool = False) -> list[str]:
    """One dataset per non-null category, in folders named by the category with '_' for spaces.

    The rows are computed once, unless ``df`` is ``stored`` already; each folder
    is then replaced by all its rows in as many files as they need, so a rerun
    after a stop repairs every folder.  Categories whose names differ only in
    '_' and space share one.  Returns the folder names.
    """
    rows = df.filter(F.col(key).isNotNull())
    rows = rows if stored else materialize(rows)
    folder = F.replace(F.col(key), F.lit(" "), F.lit("_"))
    folders = sorted(r[0] for r in rows.select(folder).distinct().collect())
    for name in folders:
        rows.filter(folder == name).write.mode("overwrite").parquet(f"{path}/{name}")
    return folders


def read_by_category(spark: SparkSession, path: str, folders: Sequence[str], schema: StructType) -> DataFrame:
    """The named category datasets back as one table, with the folder name as ``folder``."""
    if not folders:
        return spark.createDataFrame([], schema).withColumn("folder", F.lit(None).cast("string"))
    rows = spark.read.schema(schema).parquet(*(f"{path}/{f}" for f in folders))
    return rows.withColumn("folder", F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1))
