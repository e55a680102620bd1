"""Reading the input tables.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Parquet carries
its schema, so no inference pass runs, and Catalyst pushes filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Several input tables, in the order named."""
    return [read_table(spark, root, n) for n in names]
