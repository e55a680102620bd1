"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, table_root), gets the documents that the one
before it kept, and returns them with the same columns; the last returns the
packed pieces.  ``run`` writes every stage's result to the shared working
folder as Parquet, so a lost executor costs a stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.llm.decontaminate import find_leaks
from glimmer.llm.language_id import fit_languages, identify_languages
from glimmer.llm.ngram_join import similar_texts
from glimmer.llm.packing import pack_documents
from glimmer.llm.secret_scan import find_secrets, mask_secrets
from glimmer.settings import work_root
from glimmer.sources.tables import read_table


#: A text of this many characters has no language if its likeliest one gets a smaller share; prose has 0.5 or more.
TELLING_CHARS, LEAST_SHARE = 100, 0.45


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, whatever their ids; the rows are stored, so it stays the same."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Drop documents in which no language can be told: no text, none with letters, or nothing like one of the languages."""
    found = identify_languages(docs.select(F.struct("*").alias("_doc")), fit_languages(docs), "_doc.text")
    told = F.col("score") >= F.when(F.length("_doc.text") >= TELLING_CHARS, LEAST_SHARE).otherwise(0.0)
    return found.where((F.col("lang_pred") != "und") & told).select("_doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates."""
    rows = numbered(docs)
    others = similar_texts(rows, id_column="_row").where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = numbered(docs)
    leaks = find_leaks(rows, read_table(spark, table_root, "benchmark"), id_column="_row").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Replace credentials in the texts by a mask; every document stays."""
    masked = mask_secrets(find_secrets(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_root: str) -> DataFrame:
    """Apply all stages to the documents table; the packed pieces."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, table_root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, table_root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
